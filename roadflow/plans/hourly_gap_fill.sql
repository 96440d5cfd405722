-- Every hour of each site's span with short gaps interpolated.
WITH hourly AS (
    SELECT GEOHASH AS geohash, DATE_TIME AS date_time, avg(NUMBER_OF_VEHICLES) AS value
    FROM readings WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT geohash, unnest(generate_series(min(date_time), max(date_time), INTERVAL 1 HOUR)) AS date_time
    FROM hourly GROUP BY geohash
), full_grid AS (
    SELECT g.geohash, g.date_time, h.value, h.date_time IS NOT NULL AS present
    FROM grid g LEFT JOIN hourly h ON h.geohash = g.geohash AND h.date_time = g.date_time
), marked AS (
    SELECT *,
           max(CASE WHEN present THEN date_time END) OVER (PARTITION BY geohash ORDER BY date_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_t,
           min(CASE WHEN present THEN date_time END) OVER (PARTITION BY geohash ORDER BY date_time
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_t
    FROM full_grid
), valued AS (
    SELECT m.*, p.value AS p_v, n.value AS n_v
    FROM marked m
    LEFT JOIN hourly p ON p.geohash = m.geohash AND p.date_time = m.p_t
    LEFT JOIN hourly n ON n.geohash = m.geohash AND n.date_time = m.n_t
)
SELECT geohash, date_time,
       CASE WHEN present THEN value
            WHEN p_t IS NOT NULL AND n_t IS NOT NULL AND (epoch(n_t) - epoch(p_t)) / 3600 - 1 <= 3
                 AND p_v IS NOT NULL AND n_v IS NOT NULL
            THEN p_v + (n_v - p_v) * (epoch(date_time) - epoch(p_t)) / (epoch(n_t) - epoch(p_t)) END AS vehicles,
       coalesce(NOT present AND p_t IS NOT NULL AND n_t IS NOT NULL AND (epoch(n_t) - epoch(p_t)) / 3600 - 1 <= 3
                AND p_v IS NOT NULL AND n_v IS NOT NULL, false) AS filled
FROM valued
