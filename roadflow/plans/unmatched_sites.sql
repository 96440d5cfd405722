-- uses: site_centroids, site_addresses, tag_site_districts
-- Sites that enrichment loses or duplicates, with the first reason.
WITH per_site AS (
    SELECT GEOHASH AS geohash, count(*) AS readings FROM readings WHERE GEOHASH IS NOT NULL GROUP BY GEOHASH
), matched AS (
    SELECT geohash, count(*) AS n FROM tag_site_districts GROUP BY geohash
), labelled AS (
    SELECT p.geohash, p.readings, c.coordinates, a.geohash AS addr_key, a.location,
           coalesce(m.n, 0) AS n
    FROM per_site p
    LEFT JOIN site_centroids c ON c.geohash = p.geohash
    LEFT JOIN site_addresses a ON a.geohash = p.geohash
    LEFT JOIN matched m ON m.geohash = p.geohash
)
SELECT geohash,
       CASE WHEN coordinates IS NULL THEN 'no_coordinates'
            WHEN addr_key IS NULL THEN 'no_address'
            WHEN location IS NULL THEN 'null_address'
            WHEN n = 0 THEN 'no_district'
            ELSE 'many_districts' END AS reason,
       readings,
       CAST(CASE WHEN coordinates IS NOT NULL AND addr_key IS NOT NULL AND location IS NOT NULL AND n >= 2
                 THEN n ELSE 0 END AS INTEGER) AS districts
FROM labelled
WHERE n <> 1
