-- Every non-null site key with first and last reading and activity counts.
SELECT GEOHASH AS geohash, min(DATE_TIME) AS first_seen, max(DATE_TIME) AS last_seen,
       count(*) AS n_readings, count(DISTINCT DATE_TIME) AS n_hours,
       count(DISTINCT SOURCE_FILE) AS n_files,
       count(*) FILTER (WHERE NUMBER_OF_VEHICLES IS NULL) AS n_null_vehicles
FROM readings
WHERE GEOHASH IS NOT NULL
GROUP BY GEOHASH
