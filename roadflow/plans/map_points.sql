-- uses: enrich_readings
-- One point per tagged site and district with overall averages.
SELECT coordinates, district, location, count(*) AS n_readings,
       avg(number_of_vehicles) AS avg_number_of_vehicles,
       avg(minimum_speed) AS avg_minimum_speed_km_h,
       avg(maximum_speed) AS avg_maximum_speed_km_h,
       avg(average_speed) AS avg_average_speed_km_h
FROM enrich_readings
GROUP BY coordinates, district, location
