-- Every hour of every site and loaded month, looked up in the readings and the fault reports.
WITH seen AS (
    SELECT DISTINCT lower(regexp_replace(GEOHASH, '^\s+|\s+$', '', 'g')) AS geohash, date_trunc('hour', DATE_TIME) AS h
    FROM readings WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL
), months AS (
    SELECT DISTINCT strptime(regexp_extract(SOURCE_FILE, 'traffic_density_([0-9]{6})', 1) || '01', '%Y%m%d') AS m FROM readings
), site_hours AS (
    SELECT geohash, m, unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
    FROM (SELECT geohash, min(h) AS first_hour FROM seen GROUP BY geohash) CROSS JOIN months WHERE m + INTERVAL 1 MONTH > first_hour
), faults AS (
    SELECT lower(regexp_replace(geohash, '^\s+|\s+$', '', 'g')) AS geohash, fault_from,
           coalesce(fault_to, TIMESTAMP '2023-01-01 00:00:00') AS fault_to FROM fault_reports
), judged AS (
    SELECT s.geohash, s.m, s.h, r.h IS NOT NULL AS reported
    FROM site_hours s LEFT JOIN seen r ON r.geohash = s.geohash AND r.h = s.h
    WHERE s.h >= (SELECT min(h) FROM seen f WHERE f.geohash = s.geohash)
), covered AS (
    SELECT DISTINCT j.geohash, j.h FROM judged j JOIN faults f ON f.geohash = j.geohash AND j.h >= f.fault_from AND j.h < f.fault_to
    WHERE NOT j.reported
)
SELECT j.geohash, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, count(*) AS hours,
       count(*) FILTER (reported) AS hours_reported, count(*) FILTER (c.h IS NOT NULL) AS fault_hours,
       count(*) FILTER (NOT reported AND c.h IS NULL) AS unexplained_hours
FROM judged j LEFT JOIN covered c ON c.geohash = j.geohash AND c.h = j.h
GROUP BY j.geohash, m
