-- Messages whose payload is not a JSON object, one per message id.
SELECT DISTINCT msg_id, received_at, geohash, payload
FROM live_readings
WHERE NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
