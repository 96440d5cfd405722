-- Mean position per exact geohash text and its 'lat,lon' label.
SELECT GEOHASH AS geohash,
       avg(CAST(LATITUDE AS DOUBLE)) AS latitude,
       avg(CAST(LONGITUDE AS DOUBLE)) AS longitude,
       CAST(avg(CAST(LATITUDE AS DOUBLE)) AS VARCHAR) || ',' ||
       CAST(avg(CAST(LONGITUDE AS DOUBLE)) AS VARCHAR) AS coordinates,
       count(*) AS n_readings
FROM readings
GROUP BY GEOHASH
