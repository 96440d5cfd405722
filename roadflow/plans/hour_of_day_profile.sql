-- uses: enrich_readings
-- Readings and the four averages per year and hour of day.
SELECT year, hour, count(*) AS n_readings,
       avg(number_of_vehicles) AS avg_number_of_vehicles,
       avg(minimum_speed) AS avg_minimum_speed_km_h,
       avg(maximum_speed) AS avg_maximum_speed_km_h,
       avg(average_speed) AS avg_average_speed_km_h
FROM enrich_readings
GROUP BY year, hour
