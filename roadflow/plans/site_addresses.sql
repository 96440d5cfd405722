-- First answer of each site's latest usable geocoder response.
WITH usable AS (
    SELECT geohash, request_id, requested_at, results[1].formatted_address AS location,
           row_number() OVER (PARTITION BY geohash ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM geocodes
    WHERE status = 'OK' AND len(results) > 0
), asked AS (
    SELECT geohash, count(*) AS n_requests FROM geocodes GROUP BY geohash
)
SELECT u.geohash, u.request_id, u.requested_at, u.location, a.n_requests
FROM usable u JOIN asked a ON a.geohash = u.geohash
WHERE u.rn = 1
