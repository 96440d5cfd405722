-- Nearest-rank 10th, 50th and 90th percentiles of average speed per site.
WITH ranked AS (
    SELECT GEOHASH AS geohash, AVERAGE_SPEED AS v,
           row_number() OVER (PARTITION BY GEOHASH ORDER BY AVERAGE_SPEED) AS pos,
           count(*) OVER (PARTITION BY GEOHASH) AS n
    FROM readings WHERE GEOHASH IS NOT NULL AND AVERAGE_SPEED >= 0
)
SELECT geohash, n,
       max(v) FILTER (WHERE pos = (n * 10 + 99) // 100) AS p10,
       max(v) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50,
       max(v) FILTER (WHERE pos = (n * 90 + 99) // 100) AS p90
FROM ranked GROUP BY geohash, n
