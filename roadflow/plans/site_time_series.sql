-- uses: report_site_hourly
-- The site-hourly report for every label, sorted for plotting.
SELECT *
FROM report_site_hourly
ORDER BY coordinates NULLS FIRST, district NULLS FIRST, year NULLS FIRST, month NULLS FIRST, hour NULLS FIRST
