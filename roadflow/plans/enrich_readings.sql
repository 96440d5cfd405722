-- uses: tag_site_districts
-- Every reading of a tagged site, once per district the site matched.
SELECT r.DATE_TIME AS date_time,
       CAST(year(r.DATE_TIME) AS INTEGER) AS year,
       CAST(month(r.DATE_TIME) AS INTEGER) AS month,
       CAST(hour(r.DATE_TIME) AS INTEGER) AS hour,
       r.GEOHASH AS geohash,
       r.MINIMUM_SPEED AS minimum_speed,
       r.MAXIMUM_SPEED AS maximum_speed,
       r.AVERAGE_SPEED AS average_speed,
       r.NUMBER_OF_VEHICLES AS number_of_vehicles,
       t.district, t.coordinates, t.location
FROM readings r
JOIN tag_site_districts t ON r.GEOHASH = t.geohash
