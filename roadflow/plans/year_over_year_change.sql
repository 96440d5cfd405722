-- uses: report_district_monthly
-- Change in average vehicles from the same month a year earlier.
SELECT c.district, c.year, c.month, c.avg_number_of_vehicles, p.avg_number_of_vehicles AS prev_year_avg,
       CASE WHEN p.avg_number_of_vehicles <> 0
            THEN (c.avg_number_of_vehicles - p.avg_number_of_vehicles) / p.avg_number_of_vehicles END AS pct_change
FROM report_district_monthly c
LEFT JOIN report_district_monthly p
  ON p.district = c.district AND p.month = c.month AND p.year = c.year - 1
WHERE c.year IS NOT NULL AND c.month IS NOT NULL
