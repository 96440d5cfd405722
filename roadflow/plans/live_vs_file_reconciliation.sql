-- uses: live_parse_messages
-- Live messages against the December 2022 file readings per site and hour.
WITH live AS (
    SELECT geohash, date_time, count(*) AS live_msgs, CAST(sum(number_of_vehicles) AS BIGINT) AS live_vehicles
    FROM live_parse_messages WHERE geohash IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL
), file AS (
    SELECT GEOHASH AS geohash, DATE_TIME AS date_time, count(*) AS file_rows,
           CAST(sum(NUMBER_OF_VEHICLES) AS BIGINT) AS file_vehicles
    FROM readings WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL
      AND year(DATE_TIME) = 2022 AND month(DATE_TIME) = 12 GROUP BY ALL
)
SELECT coalesce(l.geohash, f.geohash) AS geohash, coalesce(l.date_time, f.date_time) AS date_time,
       coalesce(l.live_msgs, 0) AS live_msgs, coalesce(f.file_rows, 0) AS file_rows,
       l.live_vehicles, f.file_vehicles,
       CASE WHEN coalesce(f.file_rows, 0) = 0 THEN 'live_only' WHEN coalesce(l.live_msgs, 0) = 0 THEN 'file_only'
            WHEN l.live_msgs = f.file_rows AND l.live_vehicles IS NOT DISTINCT FROM f.file_vehicles THEN 'equal'
            ELSE 'different' END AS status
FROM live l FULL JOIN file f ON f.geohash = l.geohash AND f.date_time = l.date_time
