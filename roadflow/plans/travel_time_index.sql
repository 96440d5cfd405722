-- uses: enrich_readings
-- Delay against each site's free-flow speed, weighted by vehicles.
WITH ranked AS (
    SELECT GEOHASH AS geohash, AVERAGE_SPEED AS speed, row_number() OVER (PARTITION BY GEOHASH ORDER BY AVERAGE_SPEED) AS i,
           count(*) OVER (PARTITION BY GEOHASH) AS n
    FROM readings WHERE AVERAGE_SPEED > 0 AND GEOHASH IS NOT NULL
), free AS (
    SELECT geohash, speed AS free_flow FROM ranked WHERE i = (n * 85 + 99) // 100
)
SELECT e.district, e.year, e.month, count(*) AS n_readings, CAST(sum(e.number_of_vehicles) AS BIGINT) AS vehicles,
       CASE WHEN sum(e.number_of_vehicles) > 0 THEN
           sum(greatest(f.free_flow / e.average_speed, 1) * e.number_of_vehicles) / sum(e.number_of_vehicles) END AS travel_time_index
FROM enrich_readings e JOIN free f ON f.geohash = e.geohash
WHERE e.date_time IS NOT NULL AND e.average_speed > 0 AND e.number_of_vehicles BETWEEN 0 AND 20000
GROUP BY e.district, e.year, e.month
