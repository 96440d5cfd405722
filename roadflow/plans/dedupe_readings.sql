-- One row per distinct reading with its number of copies.
SELECT DATE_TIME, LONGITUDE, LATITUDE, GEOHASH, MINIMUM_SPEED, MAXIMUM_SPEED, AVERAGE_SPEED,
       NUMBER_OF_VEHICLES, SOURCE_FILE, count(*) AS copies
FROM readings
GROUP BY ALL
