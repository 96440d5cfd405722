-- Weekday and weekend days put together from the mean of each hour of the day.
WITH rows AS (
    SELECT DISTINCT * REPLACE (lower(regexp_replace(GEOHASH, '^\s+|\s+$', '', 'g')) AS GEOHASH) FROM (SELECT * EXCLUDE (SOURCE_FILE) FROM readings)
    WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL AND NUMBER_OF_VEHICLES BETWEEN 0 AND 20000
), hours AS (
    SELECT GEOHASH AS geohash, date_trunc('hour', DATE_TIME) AS h, sum(NUMBER_OF_VEHICLES) AS volume FROM rows GROUP BY ALL
), means AS (
    SELECT geohash, year(h) AS year, dayofweek(h) IN (0, 6) AS weekend, hour(h) AS hod, count(*) AS n, avg(volume) AS volume
    FROM hours GROUP BY ALL
), days AS (
    SELECT geohash, year, sum(n) AS n,
           CASE WHEN count(*) FILTER (NOT weekend) = 24 THEN sum(volume) FILTER (NOT weekend) END AS weekday_volume,
           CASE WHEN count(*) FILTER (weekend) = 24 THEN sum(volume) FILTER (weekend) END AS weekend_volume
    FROM means GROUP BY geohash, year
)
SELECT geohash, CAST(year AS INTEGER) AS year, CAST(n AS BIGINT) AS hours_counted, weekday_volume, weekend_volume,
       (5 * weekday_volume + 2 * weekend_volume) / 7 AS aadt
FROM days
