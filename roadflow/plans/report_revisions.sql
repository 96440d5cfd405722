-- uses: enrich_readings, reload_reissued_months, site_addresses
-- District-month figures of the loaded months against those of the merged months.
WITH sites AS (
    SELECT geohash FROM reload_reissued_months GROUP BY geohash HAVING avg(latitude) IS NOT NULL AND avg(longitude) IS NOT NULL
), versions AS (
    SELECT district, year, month, 'old' AS v, number_of_vehicles AS n, average_speed AS s FROM enrich_readings
    UNION ALL
    SELECT d.district, m.year, m.month, 'new', m.number_of_vehicles, m.average_speed
    FROM reload_reissued_months m JOIN sites ON sites.geohash = m.geohash JOIN site_addresses a ON a.geohash = m.geohash
    JOIN districts d ON contains(a.location, d.district)
), figures AS (
    SELECT district, year, month,
           count(*) FILTER (v = 'old') AS old_readings, count(*) FILTER (v = 'new') AS new_readings,
           avg(n) FILTER (v = 'old') AS old_avg_vehicles, avg(n) FILTER (v = 'new') AS new_avg_vehicles,
           avg(s) FILTER (v = 'old') AS old_avg_speed, avg(s) FILTER (v = 'new') AS new_avg_speed,
           [sum(n) FILTER (v = 'old'), count(n) FILTER (v = 'old'), sum(s) FILTER (v = 'old'), count(s) FILTER (v = 'old')] AS o,
           [sum(n) FILTER (v = 'new'), count(n) FILTER (v = 'new'), sum(s) FILTER (v = 'new'), count(s) FILTER (v = 'new')] AS w
    FROM versions GROUP BY district, year, month
)
SELECT * EXCLUDE (o, w) FROM figures WHERE old_readings <> new_readings OR o IS DISTINCT FROM w
