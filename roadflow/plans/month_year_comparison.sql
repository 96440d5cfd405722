-- uses: report_overall_monthly
-- Average vehicles per calendar month, one column per year.
SELECT month,
       max(CASE WHEN year = 2020 THEN avg_number_of_vehicles END) AS y2020,
       max(CASE WHEN year = 2021 THEN avg_number_of_vehicles END) AS y2021,
       max(CASE WHEN year = 2022 THEN avg_number_of_vehicles END) AS y2022
FROM report_overall_monthly
WHERE month IS NOT NULL
GROUP BY month
