-- uses: enrich_readings
-- The four averages per district, month and year.
SELECT district, month, year,
       avg(number_of_vehicles) AS avg_number_of_vehicles,
       avg(minimum_speed) AS avg_minimum_speed_km_h,
       avg(maximum_speed) AS avg_maximum_speed_km_h,
       avg(average_speed) AS avg_average_speed_km_h
FROM enrich_readings
GROUP BY district, month, year
