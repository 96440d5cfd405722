-- Loaded readings in staged form with the batch of their source file.
SELECT DATE_TIME AS date_time,
       CAST(year(DATE_TIME) AS INTEGER) AS year,
       CAST(month(DATE_TIME) AS INTEGER) AS month,
       CAST(hour(DATE_TIME) AS INTEGER) AS hour,
       LATITUDE AS latitude, LONGITUDE AS longitude, GEOHASH AS geohash,
       MINIMUM_SPEED AS minimum_speed, MAXIMUM_SPEED AS maximum_speed,
       AVERAGE_SPEED AS average_speed, NUMBER_OF_VEHICLES AS number_of_vehicles,
       CAST(regexp_extract(SOURCE_FILE, 'traffic_density_([0-9]{6})', 1) AS INTEGER) AS batch
FROM readings
