-- uses: site_centroids, site_addresses
-- Sites paired with every district whose full text occurs in the address.
SELECT d.district, c.geohash, c.coordinates, a.location
FROM site_centroids c
JOIN site_addresses a ON a.geohash = c.geohash
JOIN districts d ON contains(a.location, d.district)
WHERE c.geohash IS NOT NULL AND c.coordinates IS NOT NULL AND a.location IS NOT NULL
