-- uses: feed_bound
-- Typed staged rows of every data line of the re-issued files.
SELECT file_name, line_no, date_time,
       CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month,
       CAST(hour(date_time) AS INTEGER) AS hour,
       latitude, longitude, geohash, minimum_speed, maximum_speed, average_speed, number_of_vehicles,
       CAST(regexp_extract(file_name, 'traffic_density_([0-9]{6})', 1) AS INTEGER) AS batch
FROM (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(f_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(replace(f_dt, 'T', ' ') AS TIMESTAMP) END AS date_time,
           CASE WHEN regexp_full_match(f_lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f_lat AS FLOAT) END AS latitude,
           CASE WHEN regexp_full_match(f_lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f_lon AS FLOAT) END AS longitude,
           CASE WHEN f_gh <> '' THEN f_gh END AS geohash,
           CASE WHEN regexp_full_match(f_min, '[+-]?[0-9]+') THEN TRY_CAST(f_min AS INTEGER) END AS minimum_speed,
           CASE WHEN regexp_full_match(f_max, '[+-]?[0-9]+') THEN TRY_CAST(f_max AS INTEGER) END AS maximum_speed,
           CASE WHEN regexp_full_match(f_avg, '[+-]?[0-9]+') THEN TRY_CAST(f_avg AS INTEGER) END AS average_speed,
           CASE WHEN regexp_full_match(f_veh, '[+-]?[0-9]+') THEN TRY_CAST(f_veh AS INTEGER) END AS number_of_vehicles
    FROM feed_bound)
