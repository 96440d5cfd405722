-- uses: live_parse_messages
-- Messages, vehicles and mean speed per site and event hour.
SELECT geohash, date_trunc('hour', date_time) AS window_start, count(*) AS messages,
       CAST(sum(number_of_vehicles) AS BIGINT) AS vehicles, avg(average_speed) AS avg_average_speed
FROM live_parse_messages
WHERE geohash IS NOT NULL AND date_time IS NOT NULL
GROUP BY ALL
