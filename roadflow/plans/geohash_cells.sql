-- The cell bounds of every canonical six-character geohash in the readings.
WITH keys AS (
    SELECT DISTINCT GEOHASH AS g FROM readings
    WHERE regexp_full_match(GEOHASH, '[0123456789bcdefghjkmnpqrstuvwxyz]{6}')
), bits AS (
    SELECT g, list_sum([CAST(instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(g, i + 1, 1)) - 1 AS BIGINT)
                        << (5 * (5 - i)) FOR i IN range(6)]) AS v
    FROM keys
), idx AS (
    SELECT g,
           list_sum([((v >> (29 - 2 * k)) & 1) << (14 - k) FOR k IN range(15)]) AS lon_i,
           list_sum([((v >> (28 - 2 * k)) & 1) << (14 - k) FOR k IN range(15)]) AS lat_i
    FROM bits
)
SELECT g AS geohash,
       -90.0 + lat_i * (180.0 / 32768) AS lat_min,
       -90.0 + (lat_i + 1) * (180.0 / 32768) AS lat_max,
       -180.0 + lon_i * (360.0 / 32768) AS lon_min,
       -180.0 + (lon_i + 1) * (360.0 / 32768) AS lon_max
FROM idx
