-- Hours reported per site and its longest run of missing hours.
WITH hours AS (
    SELECT DISTINCT GEOHASH AS geohash, DATE_TIME AS date_time
    FROM readings WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL
), gaps AS (
    SELECT *, (epoch(date_time) - epoch(lag(date_time) OVER w)) / 3600 - 1 AS gap,
           lag(date_time) OVER w + INTERVAL 1 HOUR AS gap_start
    FROM hours WINDOW w AS (PARTITION BY geohash ORDER BY date_time)
), best AS (
    SELECT geohash, gap, gap_start,
           row_number() OVER (PARTITION BY geohash ORDER BY gap DESC, gap_start) AS r
    FROM gaps WHERE gap > 0
)
SELECT h.geohash, min(h.date_time) AS first_hour, max(h.date_time) AS last_hour,
       count(*) AS hours_present,
       CAST(coalesce(any_value(b.gap), 0) AS BIGINT) AS longest_gap_hours,
       any_value(b.gap_start) AS gap_start
FROM hours h LEFT JOIN best b ON b.geohash = h.geohash AND b.r = 1
GROUP BY h.geohash
