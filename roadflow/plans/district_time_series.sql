-- uses: report_district_monthly
-- Monthly district series with the first day of the month as period.
SELECT district, make_date(year, month, 1) AS period,
       avg_number_of_vehicles, avg_minimum_speed_km_h, avg_maximum_speed_km_h, avg_average_speed_km_h
FROM report_district_monthly
WHERE year IS NOT NULL AND month IS NOT NULL
ORDER BY district, period
