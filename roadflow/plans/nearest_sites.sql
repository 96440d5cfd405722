-- uses: site_centroids
-- The five nearest other sites of each site by great-circle distance.
WITH s AS (SELECT geohash, latitude, longitude FROM site_centroids
           WHERE geohash IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
    SELECT a.geohash, b.geohash AS neighbour,
           2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM s a JOIN s b ON a.geohash <> b.geohash
)
SELECT geohash, CAST(rank AS INTEGER) AS rank, neighbour, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY distance_km, neighbour) AS rank FROM d)
WHERE rank <= 5
