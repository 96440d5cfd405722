-- uses: live_parse_messages
-- How late live messages arrive, per event day.
WITH d AS (
    SELECT CAST(date_time AS DATE) AS day,
           (epoch_us(received_at) - epoch_us(date_trunc('hour', date_time) + INTERVAL 1 HOUR)) / 1e6 AS delay
    FROM live_parse_messages WHERE date_time IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay) AS pos, count(*) OVER (PARTITION BY day) AS n FROM d
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE delay > 7200) AS late,
       count(*) FILTER (WHERE delay < 0) AS early, max(delay) AS max_delay_s,
       max(delay) FILTER (WHERE pos = CAST(ceil(n / 2) AS BIGINT)) AS median_delay_s
FROM r GROUP BY day
