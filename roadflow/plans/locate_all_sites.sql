-- uses: site_addresses
-- Each site cell against every cell with a recorded address.
WITH sites AS (
    SELECT DISTINCT GEOHASH AS geohash, lower(regexp_replace(GEOHASH, '^\s+|\s+$', '', 'g')) AS cell FROM readings
), known AS (
    SELECT geohash AS cell, location FROM site_addresses
    WHERE location IS NOT NULL AND regexp_full_match(geohash, '[0123456789bcdefghjkmnpqrstuvwxyz]{6}')
), cells AS (
    SELECT cell FROM sites WHERE regexp_full_match(cell, '[0123456789bcdefghjkmnpqrstuvwxyz]{6}') UNION SELECT cell FROM known
), bits AS (
    SELECT cell, list_sum([CAST(instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(cell, i + 1, 1)) - 1 AS BIGINT)
                           << (5 * (5 - i)) FOR i IN range(6)]) AS v FROM cells
), centres AS (
    SELECT cell, radians(-90.0 + (list_sum([((v >> (28 - 2 * k)) & 1) << (14 - k) FOR k IN range(15)]) + 0.5) * (180.0 / 32768)) AS lat,
           radians(-180.0 + (list_sum([((v >> (29 - 2 * k)) & 1) << (14 - k) FOR k IN range(15)]) + 0.5) * (360.0 / 32768)) AS lon
    FROM bits
), pairs AS (
    SELECT a.cell, b.cell AS address_cell,
           2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM centres a CROSS JOIN centres b WHERE b.cell IN (SELECT cell FROM known) AND a.cell IN (SELECT cell FROM sites)
), nearest AS (
    SELECT p.cell, min(struct_pack(address_cell, distance_km)) AS best
    FROM pairs p JOIN (SELECT cell, min(distance_km) AS least FROM pairs GROUP BY cell) m ON m.cell = p.cell
    WHERE p.distance_km < m.least + 1e-6 GROUP BY p.cell
)
SELECT s.geohash, n.best.address_cell AS address_cell, k.location, n.best.distance_km AS distance_km
FROM sites s JOIN cells c ON c.cell = s.cell LEFT JOIN nearest n ON n.cell = s.cell LEFT JOIN known k ON k.cell = n.best.address_cell
