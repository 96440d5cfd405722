-- Address versions per site from successive usable geocoder answers.
WITH answers AS (
    SELECT geohash, requested_at, request_id, results[1].formatted_address AS location
    FROM geocodes WHERE status = 'OK' AND len(results) > 0
), marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1
                     OR (lag(location) OVER w) IS DISTINCT FROM location THEN 1 ELSE 0 END AS s
    FROM answers
    WINDOW w AS (PARTITION BY geohash ORDER BY requested_at, request_id)
), numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY geohash ORDER BY requested_at, request_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM marked
), versions AS (
    SELECT geohash, v, min(requested_at) AS valid_from, any_value(location) AS location,
           count(*) AS answers
    FROM numbered GROUP BY geohash, v
)
SELECT geohash, valid_from,
       lead(valid_from) OVER (PARTITION BY geohash ORDER BY valid_from) AS valid_to,
       location,
       lead(valid_from) OVER (PARTITION BY geohash ORDER BY valid_from) IS NULL AS is_current,
       answers
FROM versions
