-- uses: enrich_readings, merged_fault_intervals
-- The district-month report without readings taken during a site's fault.
SELECT district, month, year, count(*) AS n_readings,
       avg(number_of_vehicles) AS avg_number_of_vehicles,
       avg(minimum_speed) AS avg_minimum_speed_km_h,
       avg(maximum_speed) AS avg_maximum_speed_km_h,
       avg(average_speed) AS avg_average_speed_km_h
FROM enrich_readings e
WHERE NOT EXISTS (SELECT 1 FROM merged_fault_intervals m
                  WHERE m.geohash = e.geohash AND e.date_time >= m.fault_from AND e.date_time < m.fault_to)
GROUP BY district, month, year
