-- uses: enrich_readings
-- Readings per district in 10 km/h bands of average speed.
SELECT district, band_start, n, n / sum(n) OVER (PARTITION BY district) AS share
FROM (SELECT district, CAST(floor(average_speed / 10) * 10 AS INTEGER) AS band_start, count(*) AS n
      FROM enrich_readings WHERE average_speed >= 0 GROUP BY ALL)
