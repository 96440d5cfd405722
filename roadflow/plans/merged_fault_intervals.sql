-- Overlapping or touching fault reports merged per site.
WITH faults AS (
    SELECT geohash, report_id, fault_from, coalesce(fault_to, TIMESTAMP '2023-01-01 00:00:00') AS fault_to,
           upper(trim(fault_code)) AS code
    FROM fault_reports
    WHERE coalesce(fault_to, TIMESTAMP '2023-01-01 00:00:00') > fault_from
), marked AS (
    SELECT *, CASE WHEN max(fault_to) OVER (PARTITION BY geohash ORDER BY fault_from, fault_to, report_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= fault_from THEN 0 ELSE 1 END AS s
    FROM faults
), grouped AS (
    SELECT *, sum(s) OVER (PARTITION BY geohash ORDER BY fault_from, fault_to, report_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM marked
)
SELECT geohash, min(fault_from) AS fault_from, max(fault_to) AS fault_to, count(*) AS n_reports,
       list_sort(list_distinct(list(code))) AS codes
FROM grouped GROUP BY geohash, g
