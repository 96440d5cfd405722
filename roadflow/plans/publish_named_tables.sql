-- uses: publish_reports
-- Row counts of the five tables, read by their catalog names.
SELECT 'dataset.' || table_name AS table_name, 'parquet' AS format, row_count FROM publish_reports
