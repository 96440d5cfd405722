-- uses: site_centroids, site_addresses
-- District tags matched on folded text: no case, accents, form or spacing differences.
SELECT d.district, c.geohash, c.coordinates, a.location
FROM site_centroids c
JOIN site_addresses a ON a.geohash = c.geohash
JOIN districts d ON contains(
        regexp_replace(replace(lower(strip_accents(a.location)), 'ı', 'i'), '\s+', ' ', 'g'),
        regexp_replace(replace(lower(strip_accents(d.district)), 'ı', 'i'), '\s+', ' ', 'g'))
WHERE c.geohash IS NOT NULL AND c.coordinates IS NOT NULL AND a.location IS NOT NULL
