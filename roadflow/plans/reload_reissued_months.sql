-- uses: stage_landed_readings, ingest_reissued_files
-- Staged months with every re-issued month replaced by its parsed re-issue.
WITH reissued AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(file_name, 'traffic_density_([0-9]{6})', 1) AS INTEGER) AS batch
    FROM feed_lines
)
SELECT date_time, year, month, hour, latitude, longitude, geohash, minimum_speed, maximum_speed,
       average_speed, number_of_vehicles, batch
FROM stage_landed_readings
WHERE batch IS NULL OR batch NOT IN (SELECT batch FROM reissued WHERE batch IS NOT NULL)
UNION ALL
SELECT date_time, year, month, hour, latitude, longitude, geohash, minimum_speed, maximum_speed,
       average_speed, number_of_vehicles, batch
FROM ingest_reissued_files
