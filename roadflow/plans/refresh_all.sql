-- uses: reload_reissued_months, site_addresses
-- Row counts of the five published tables computed over the merged months.
WITH sites AS (
    SELECT geohash,
           CAST(avg(CAST(latitude AS DOUBLE)) AS VARCHAR) || ',' || CAST(avg(CAST(longitude AS DOUBLE)) AS VARCHAR) AS coordinates
    FROM reload_reissued_months GROUP BY geohash
), tagged AS (
    SELECT d.district, s.geohash, s.coordinates, a.location
    FROM sites s JOIN site_addresses a ON a.geohash = s.geohash
    JOIN districts d ON contains(a.location, d.district)
    WHERE s.geohash IS NOT NULL AND s.coordinates IS NOT NULL AND a.location IS NOT NULL
), enriched AS (
    SELECT m.*, t.district, t.coordinates, t.location
    FROM reload_reissued_months m JOIN tagged t ON t.geohash = m.geohash
)
SELECT 'reports_full' AS table_name, count(*) AS row_count FROM enriched
UNION ALL SELECT 'reports_avg', count(*) FROM (SELECT 1 FROM enriched GROUP BY coordinates, district, location, hour, month, year)
UNION ALL SELECT 'reports_district', count(*) FROM (SELECT 1 FROM enriched GROUP BY district, month, year)
UNION ALL SELECT 'reports_location', count(*) FROM (SELECT 1 FROM enriched GROUP BY location)
UNION ALL SELECT 'reports_overall', count(*) FROM (SELECT 1 FROM enriched GROUP BY year, month)
