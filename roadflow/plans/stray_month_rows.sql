-- Readings filed under another month than their timestamp's.
SELECT source_file, file_batch, data_batch, count(*) AS n_rows FROM (
    SELECT SOURCE_FILE AS source_file,
           TRY_CAST(regexp_extract(SOURCE_FILE, 'traffic_density_([0-9]{6})', 1) AS INTEGER) AS file_batch,
           CAST(year(DATE_TIME) * 100 + month(DATE_TIME) AS INTEGER) AS data_batch
    FROM readings WHERE DATE_TIME IS NOT NULL)
WHERE file_batch IS DISTINCT FROM data_batch
GROUP BY source_file, file_batch, data_batch
