-- uses: report_district_monthly
-- Districts ranked each month by average speed, fastest first.
SELECT year, month, district, avg_average_speed_km_h,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY avg_average_speed_km_h DESC) AS INTEGER) AS speed_rank
FROM report_district_monthly
WHERE year IS NOT NULL AND month IS NOT NULL AND avg_average_speed_km_h IS NOT NULL
