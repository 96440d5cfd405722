-- uses: live_parse_messages
-- Each site's latest message by event time.
SELECT geohash, date_time, msg_id, received_at, number_of_vehicles, average_speed FROM (
    SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY date_time DESC, received_at DESC, msg_id DESC) AS r
    FROM live_parse_messages WHERE geohash IS NOT NULL AND date_time IS NOT NULL)
WHERE r = 1
