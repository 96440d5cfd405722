-- Vehicles per site and reported hour, and over the trailing 24 hours.
WITH hourly AS (
    SELECT GEOHASH AS geohash, DATE_TIME AS date_time,
           CAST(coalesce(sum(NUMBER_OF_VEHICLES), 0) AS BIGINT) AS vehicles_hour, count(*) AS n
    FROM readings WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL GROUP BY ALL
)
SELECT geohash, date_time, vehicles_hour,
       CAST(sum(vehicles_hour) OVER w AS BIGINT) AS vehicles_24h,
       CAST(sum(n) OVER w AS BIGINT) AS readings_24h
FROM hourly
WINDOW w AS (PARTITION BY geohash ORDER BY date_time RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
