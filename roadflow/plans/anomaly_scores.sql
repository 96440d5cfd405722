-- Readings far from their site's usual count at that hour, by robust z-score.
WITH rows AS (
    SELECT GEOHASH AS geohash, DATE_TIME AS date_time, NUMBER_OF_VEHICLES AS v, hour(DATE_TIME) AS hod
    FROM readings
    WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL AND NUMBER_OF_VEHICLES BETWEEN 0 AND 20000
), med AS (
    SELECT geohash, hod, median(v) AS median FROM rows GROUP BY ALL
), mad AS (
    SELECT r.geohash, r.hod, median(abs(r.v - m.median)) AS mad
    FROM rows r JOIN med m USING (geohash, hod) GROUP BY ALL
)
SELECT geohash, date_time, number_of_vehicles, median, mad, z FROM (
    SELECT r.geohash, r.date_time, r.v AS number_of_vehicles, CAST(m.median AS DOUBLE) AS median,
           CAST(d.mad AS DOUBLE) AS mad, (r.v - m.median) / (1.4826 * d.mad) AS z
    FROM rows r JOIN med m USING (geohash, hod) JOIN mad d USING (geohash, hod)
    WHERE d.mad > 0)
WHERE abs(z) > 5
