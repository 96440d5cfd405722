-- uses: stage_landed_readings, ingest_reissued_files
-- All staged rows and all re-issued rows, side by side.
SELECT * FROM stage_landed_readings
UNION ALL
SELECT * EXCLUDE (file_name, line_no) FROM ingest_reissued_files
