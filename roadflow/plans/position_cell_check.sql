-- uses: geohash_cells
-- Per file: readings checked against their cell, outside it, and fitting once swapped.
SELECT r.SOURCE_FILE AS source_file,
       count(c.geohash) FILTER (WHERE r.LATITUDE IS NOT NULL AND r.LONGITUDE IS NOT NULL) AS checked,
       count(c.geohash) FILTER (WHERE r.LATITUDE IS NOT NULL AND r.LONGITUDE IS NOT NULL
           AND NOT (r.LATITUDE BETWEEN c.lat_min AND c.lat_max AND r.LONGITUDE BETWEEN c.lon_min AND c.lon_max)) AS outside,
       count(c.geohash) FILTER (WHERE r.LATITUDE IS NOT NULL AND r.LONGITUDE IS NOT NULL
           AND NOT (r.LATITUDE BETWEEN c.lat_min AND c.lat_max AND r.LONGITUDE BETWEEN c.lon_min AND c.lon_max)
           AND (r.LONGITUDE BETWEEN c.lat_min AND c.lat_max AND r.LATITUDE BETWEEN c.lon_min AND c.lon_max)) AS swapped_fit
FROM readings r LEFT JOIN geohash_cells c ON c.geohash = r.GEOHASH
GROUP BY r.SOURCE_FILE
