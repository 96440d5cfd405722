-- uses: dedupe_readings
-- Per file: rows, distinct rows, repeats and the most copies of one row.
SELECT SOURCE_FILE AS source_file, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeated, CAST(max(copies) AS BIGINT) AS max_copies
FROM dedupe_readings
GROUP BY SOURCE_FILE
