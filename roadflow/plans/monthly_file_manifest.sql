-- Expected monthly files for 2020-2022 with the rows each has loaded.
WITH grid AS (
    SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
           'traffic_density_' || CAST(y AS VARCHAR) || lpad(CAST(m AS VARCHAR), 2, '0') || '.csv' AS file_name,
           CAST(y * 100 + m AS INTEGER) AS batch
    FROM range(2020, 2023) t1(y), range(1, 13) t2(m)
), loaded AS (
    SELECT SOURCE_FILE AS file_name, count(*) AS n FROM readings GROUP BY SOURCE_FILE
)
SELECT g.year, g.month, g.file_name, g.batch, CAST(coalesce(l.n, 0) AS BIGINT) AS loaded_rows
FROM grid g LEFT JOIN loaded l ON l.file_name = g.file_name
