-- uses: live_parse_messages
-- Sessions of messages whose event hours are at most three hours apart.
WITH ordered AS (
    SELECT geohash, date_time,
           CASE WHEN date_time - lag(date_time) OVER (PARTITION BY geohash ORDER BY date_time) <= INTERVAL 3 HOURS
                THEN 0 ELSE 1 END AS s
    FROM live_parse_messages WHERE geohash IS NOT NULL AND date_time IS NOT NULL
), numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY geohash ORDER BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM ordered
)
SELECT geohash, min(date_time) AS session_start, max(date_time) + INTERVAL 1 HOUR AS session_end,
       count(*) AS messages
FROM numbered GROUP BY geohash, g
