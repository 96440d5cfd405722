-- Typed readings from the live feed's valid JSON payloads, one per message id.
WITH m AS (
    SELECT DISTINCT msg_id, received_at, payload FROM live_readings
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
)
SELECT msg_id, received_at,
       CASE WHEN regexp_full_match(payload->>'$.date_time', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(replace(payload->>'$.date_time', 'T', ' ') AS TIMESTAMP) END AS date_time,
       payload->>'$.geohash' AS geohash,
       TRY_CAST(payload->>'$.latitude' AS DOUBLE) AS latitude,
       TRY_CAST(payload->>'$.longitude' AS DOUBLE) AS longitude,
       CASE WHEN regexp_full_match(payload->>'$.minimum_speed', '-?[0-9]+') THEN TRY_CAST(payload->>'$.minimum_speed' AS INTEGER) END AS minimum_speed,
       CASE WHEN regexp_full_match(payload->>'$.maximum_speed', '-?[0-9]+') THEN TRY_CAST(payload->>'$.maximum_speed' AS INTEGER) END AS maximum_speed,
       CASE WHEN regexp_full_match(payload->>'$.average_speed', '-?[0-9]+') THEN TRY_CAST(payload->>'$.average_speed' AS INTEGER) END AS average_speed,
       CASE WHEN regexp_full_match(payload->>'$.number_of_vehicles', '-?[0-9]+') THEN TRY_CAST(payload->>'$.number_of_vehicles' AS INTEGER) END AS number_of_vehicles
FROM m
