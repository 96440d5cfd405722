-- Readings per fault report during the fault and in the week before.
WITH faults AS (
    SELECT report_id, geohash, upper(trim(fault_code)) AS code, fault_from,
           coalesce(fault_to, TIMESTAMP '2023-01-01 00:00:00') AS fault_to
    FROM fault_reports
    WHERE coalesce(fault_to, TIMESTAMP '2023-01-01 00:00:00') > fault_from
)
SELECT f.report_id, f.geohash, f.code,
       count(r.DATE_TIME) FILTER (WHERE r.DATE_TIME >= f.fault_from AND r.DATE_TIME < f.fault_to) AS n_during,
       avg(r.NUMBER_OF_VEHICLES) FILTER (WHERE r.DATE_TIME >= f.fault_from AND r.DATE_TIME < f.fault_to) AS avg_vehicles_during,
       count(r.DATE_TIME) FILTER (WHERE r.DATE_TIME >= f.fault_from - INTERVAL 7 DAYS AND r.DATE_TIME < f.fault_from) AS n_before,
       avg(r.NUMBER_OF_VEHICLES) FILTER (WHERE r.DATE_TIME >= f.fault_from - INTERVAL 7 DAYS AND r.DATE_TIME < f.fault_from) AS avg_vehicles_before
FROM faults f
LEFT JOIN readings r ON r.GEOHASH = f.geohash AND r.DATE_TIME IS NOT NULL
GROUP BY f.report_id, f.geohash, f.code
