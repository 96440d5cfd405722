-- uses: enrich_readings
-- The ten sites of each district with the highest mean vehicle count.
SELECT district, CAST(rank AS INTEGER) AS rank, coordinates, location, avg_number_of_vehicles, n_readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY avg_number_of_vehicles DESC,
                                 coordinates ASC, location ASC) AS rank
    FROM (SELECT district, coordinates, location, avg(number_of_vehicles) AS avg_number_of_vehicles,
                 count(*) AS n_readings
          FROM enrich_readings GROUP BY district, coordinates, location)
    WHERE avg_number_of_vehicles IS NOT NULL)
WHERE rank <= 10
