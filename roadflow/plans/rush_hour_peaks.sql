-- Each site's busiest and quietest hour of day.
WITH per_hour AS (
    SELECT GEOHASH AS geohash, CAST(hour(DATE_TIME) AS INTEGER) AS hod, avg(NUMBER_OF_VEHICLES) AS mean
    FROM readings
    WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL AND NUMBER_OF_VEHICLES IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY mean DESC, hod) AS pr,
              row_number() OVER (PARTITION BY geohash ORDER BY mean ASC, hod) AS qr,
              count(*) OVER (PARTITION BY geohash) AS hs
    FROM per_hour
)
SELECT p.geohash, p.hod AS peak_hour, p.mean AS peak_avg, q.hod AS quiet_hour, q.mean AS quiet_avg,
       CAST(p.hs AS INTEGER) AS hours_seen
FROM ranked p JOIN ranked q ON q.geohash = p.geohash AND q.qr = 1
WHERE p.pr = 1
