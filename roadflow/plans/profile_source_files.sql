-- Per file and field: rows, nulls and distinct non-null values.
SELECT SOURCE_FILE AS source_file, field, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null, count(DISTINCT value) AS n_distinct
FROM (
    SELECT SOURCE_FILE, 'DATE_TIME' AS field, CAST(DATE_TIME AS VARCHAR) AS value FROM readings
    UNION ALL SELECT SOURCE_FILE, 'LONGITUDE' AS field, CAST(LONGITUDE AS VARCHAR) AS value FROM readings
    UNION ALL SELECT SOURCE_FILE, 'LATITUDE' AS field, CAST(LATITUDE AS VARCHAR) AS value FROM readings
    UNION ALL SELECT SOURCE_FILE, 'GEOHASH' AS field, CAST(GEOHASH AS VARCHAR) AS value FROM readings
    UNION ALL SELECT SOURCE_FILE, 'MINIMUM_SPEED' AS field, CAST(MINIMUM_SPEED AS VARCHAR) AS value FROM readings
    UNION ALL SELECT SOURCE_FILE, 'MAXIMUM_SPEED' AS field, CAST(MAXIMUM_SPEED AS VARCHAR) AS value FROM readings
    UNION ALL SELECT SOURCE_FILE, 'AVERAGE_SPEED' AS field, CAST(AVERAGE_SPEED AS VARCHAR) AS value FROM readings
    UNION ALL SELECT SOURCE_FILE, 'NUMBER_OF_VEHICLES' AS field, CAST(NUMBER_OF_VEHICLES AS VARCHAR) AS value FROM readings)
GROUP BY SOURCE_FILE, field
