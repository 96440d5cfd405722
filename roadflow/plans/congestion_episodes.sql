-- Runs of consecutive hours with mean speed under 30 km/h per site.
WITH hourly AS (
    SELECT GEOHASH AS geohash, DATE_TIME AS date_time, avg(AVERAGE_SPEED) AS speed
    FROM readings WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL AND AVERAGE_SPEED >= 0
    GROUP BY ALL
), congested AS (
    SELECT *, epoch(date_time) - 3600 * row_number() OVER (PARTITION BY geohash ORDER BY date_time) AS run
    FROM hourly WHERE speed < 30
)
SELECT geohash, min(date_time) AS start_hour, max(date_time) AS end_hour,
       CAST(count(*) AS INTEGER) AS hours, min(speed) AS lowest_speed
FROM congested GROUP BY geohash, run
