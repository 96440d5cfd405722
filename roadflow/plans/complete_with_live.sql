-- uses: stage_landed_readings, live_parse_messages
-- Staged readings, and the live messages of site-hours that no file holds.
SELECT *, CAST(NULL AS BIGINT) AS msg_id FROM stage_landed_readings
UNION ALL
SELECT date_time, CAST(year(date_time) AS INTEGER), CAST(month(date_time) AS INTEGER), CAST(hour(date_time) AS INTEGER),
       CAST(latitude AS FLOAT), CAST(longitude AS FLOAT), geohash, minimum_speed, maximum_speed, average_speed,
       number_of_vehicles, CAST(year(date_time) * 100 + month(date_time) AS INTEGER), msg_id
FROM live_parse_messages m
WHERE geohash IS NOT NULL AND date_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stage_landed_readings r
    WHERE lower(regexp_replace(r.geohash, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(m.geohash, '^\s+|\s+$', '', 'g'))
      AND date_trunc('hour', r.date_time) = date_trunc('hour', m.date_time))
