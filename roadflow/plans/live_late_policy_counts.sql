-- uses: live_parse_messages
-- Hourly site counts accepting messages up to two hours after the hour closes.
SELECT geohash, window_start,
       count(*) FILTER (WHERE received_at <= window_start + INTERVAL 3 HOURS) AS accepted,
       count(*) FILTER (WHERE received_at > window_start + INTERVAL 3 HOURS) AS late,
       CAST(sum(number_of_vehicles) FILTER (WHERE received_at <= window_start + INTERVAL 3 HOURS) AS BIGINT) AS vehicles
FROM (SELECT *, date_trunc('hour', date_time) AS window_start FROM live_parse_messages
      WHERE geohash IS NOT NULL AND date_time IS NOT NULL)
GROUP BY geohash, window_start
