-- uses: enrich_readings
-- District-month figures with subtotals at five coarser levels.
SELECT CASE grouping(district, year, month)
           WHEN 0 THEN 'district_month' WHEN 1 THEN 'district_year' WHEN 3 THEN 'district'
           WHEN 4 THEN 'month' WHEN 5 THEN 'year' WHEN 7 THEN 'all' END AS level,
       district, year, month,
       count(*) AS n_readings,
       avg(number_of_vehicles) AS avg_number_of_vehicles,
       avg(minimum_speed) AS avg_minimum_speed_km_h,
       avg(maximum_speed) AS avg_maximum_speed_km_h,
       avg(average_speed) AS avg_average_speed_km_h
FROM enrich_readings
GROUP BY GROUPING SETS ((district, year, month), (district, year), (district), (year, month), (year), ())
