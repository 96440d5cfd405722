-- uses: live_parse_messages
-- Live messages at less than half of the usual speed of their site and hour of day.
WITH usual AS (
    SELECT GEOHASH AS geohash, hour(DATE_TIME) AS hod, avg(AVERAGE_SPEED) AS usual_speed
    FROM readings WHERE DATE_TIME < TIMESTAMP '2022-12-01 00:00:00' AND AVERAGE_SPEED > 0 AND GEOHASH IS NOT NULL GROUP BY ALL
)
SELECT m.msg_id, m.geohash, m.date_time, m.average_speed, u.usual_speed
FROM live_parse_messages m JOIN usual u ON u.geohash = m.geohash AND u.hod = hour(m.date_time)
WHERE m.average_speed > 0 AND m.average_speed < u.usual_speed / 2
