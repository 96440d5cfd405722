-- uses: quarantine_bad_readings
-- Passing readings once each with the speed bounds put in order.
WITH passing AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM readings
        EXCEPT ALL
        SELECT DATE_TIME, LONGITUDE, LATITUDE, GEOHASH, MINIMUM_SPEED, MAXIMUM_SPEED,
               AVERAGE_SPEED, NUMBER_OF_VEHICLES, SOURCE_FILE FROM quarantine_bad_readings)
)
SELECT DATE_TIME AS date_time, LATITUDE AS latitude, LONGITUDE AS longitude, GEOHASH AS geohash,
       CASE WHEN MINIMUM_SPEED IS NOT NULL AND MAXIMUM_SPEED IS NOT NULL
            THEN least(MINIMUM_SPEED, MAXIMUM_SPEED) ELSE MINIMUM_SPEED END AS minimum_speed,
       CASE WHEN MINIMUM_SPEED IS NOT NULL AND MAXIMUM_SPEED IS NOT NULL
            THEN greatest(MINIMUM_SPEED, MAXIMUM_SPEED) ELSE MAXIMUM_SPEED END AS maximum_speed,
       AVERAGE_SPEED AS average_speed, NUMBER_OF_VEHICLES AS number_of_vehicles,
       SOURCE_FILE AS source_file
FROM passing
