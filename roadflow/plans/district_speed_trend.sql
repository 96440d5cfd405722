-- uses: report_district_monthly
SELECT district, n_months, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope_km_h_per_month,
       CASE WHEN abs(slope) < 1e-9 THEN FALSE ELSE slope < 0 END AS slowing
FROM (SELECT district, count(*) AS n_months,
             CASE WHEN count(*) > 1
                  THEN regr_slope(avg_average_speed_km_h, 12 * (year - 2000) + month) END AS slope
      FROM report_district_monthly
      WHERE year IS NOT NULL AND month IS NOT NULL AND avg_average_speed_km_h IS NOT NULL
      GROUP BY district)
