-- uses: enrich_readings
-- Hourly volume and speed per district for weekdays and weekends.
SELECT district, CASE WHEN dayofweek(date_time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       hour, count(*) AS n_readings, avg(number_of_vehicles) AS avg_number_of_vehicles,
       avg(average_speed) AS avg_average_speed_km_h
FROM enrich_readings
WHERE date_time IS NOT NULL
GROUP BY ALL
