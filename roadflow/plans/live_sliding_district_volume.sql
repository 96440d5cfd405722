-- uses: live_parse_messages, tag_site_districts
-- Vehicles per district in three-hour windows sliding by one hour.
SELECT t.district, w.window_start, count(*) AS messages, CAST(sum(m.number_of_vehicles) AS BIGINT) AS vehicles
FROM live_parse_messages m
JOIN tag_site_districts t ON t.geohash = m.geohash
CROSS JOIN LATERAL (SELECT date_trunc('hour', m.date_time) - INTERVAL (k) HOUR AS window_start
                    FROM range(3) r(k)) w
WHERE m.date_time IS NOT NULL
GROUP BY t.district, w.window_start
