-- uses: enrich_readings
-- Each district's share of the vehicles counted per year and month.
SELECT year, month, district, vehicles,
       CASE WHEN sum(vehicles) OVER (PARTITION BY year, month) <> 0
            THEN vehicles / sum(vehicles) OVER (PARTITION BY year, month) END AS share
FROM (SELECT year, month, district, CAST(sum(number_of_vehicles) AS BIGINT) AS vehicles
      FROM enrich_readings
      WHERE year IS NOT NULL AND month IS NOT NULL AND number_of_vehicles IS NOT NULL
      GROUP BY year, month, district)
