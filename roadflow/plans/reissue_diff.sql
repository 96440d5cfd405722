-- uses: stage_landed_readings, ingest_reissued_files
-- Equal rows are paired by number first, then what is left of each site and hour.
WITH batches AS (
    SELECT DISTINCT CAST(regexp_extract(file_name, 'traffic_density_([0-9]{6})', 1) AS INTEGER) AS batch FROM feed_lines
), o AS (
    SELECT *, row_number() OVER (PARTITION BY batch, date_time, geohash, latitude, longitude, minimum_speed, maximum_speed, average_speed, number_of_vehicles) AS nth
    FROM stage_landed_readings WHERE batch IN (SELECT batch FROM batches) AND geohash IS DISTINCT FROM 'GEOHASH'
), n AS (
    SELECT *, row_number() OVER (PARTITION BY batch, date_time, geohash, latitude, longitude, minimum_speed, maximum_speed, average_speed, number_of_vehicles) AS nth
    FROM ingest_reissued_files
), paired AS (
    SELECT coalesce(o.batch, n.batch) AS batch, o.batch IS NOT NULL AS in_old, n.batch IS NOT NULL AS in_new,
           lower(regexp_replace(coalesce(o.geohash, n.geohash), '^\s+|\s+$', '', 'g')) AS site,
           date_trunc('hour', coalesce(o.date_time, n.date_time)) AS hour
    FROM o FULL JOIN n ON o.batch = n.batch AND o.nth = n.nth
     AND o.date_time IS NOT DISTINCT FROM n.date_time AND o.geohash IS NOT DISTINCT FROM n.geohash
     AND o.latitude IS NOT DISTINCT FROM n.latitude AND o.longitude IS NOT DISTINCT FROM n.longitude
     AND o.minimum_speed IS NOT DISTINCT FROM n.minimum_speed AND o.maximum_speed IS NOT DISTINCT FROM n.maximum_speed
     AND o.average_speed IS NOT DISTINCT FROM n.average_speed AND o.number_of_vehicles IS NOT DISTINCT FROM n.number_of_vehicles
), hours AS (
    SELECT batch, count(*) FILTER (in_old AND in_new) AS unchanged,
           count(*) FILTER (in_old AND NOT in_new) AS only_old, count(*) FILTER (in_new AND NOT in_old) AS only_new
    FROM paired GROUP BY batch, site, hour
), sums AS (
    SELECT batch, sum(unchanged) AS unchanged, sum(least(only_old, only_new)) AS changed,
           sum(greatest(only_old - only_new, 0)) AS removed, sum(greatest(only_new - only_old, 0)) AS added
    FROM hours GROUP BY batch
)
SELECT b.batch, CAST(coalesce(unchanged + changed + removed, 0) AS BIGINT) AS old_rows,
       CAST(coalesce(unchanged + changed + added, 0) AS BIGINT) AS new_rows,
       CAST(coalesce(unchanged, 0) AS BIGINT) AS unchanged, CAST(coalesce(changed, 0) AS BIGINT) AS changed,
       CAST(coalesce(removed, 0) AS BIGINT) AS removed, CAST(coalesce(added, 0) AS BIGINT) AS added
FROM batches b LEFT JOIN sums s ON s.batch = b.batch
WHERE b.batch IS NOT NULL
