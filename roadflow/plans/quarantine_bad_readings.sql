-- uses: geohash_cells
-- Readings failing a validity check, labelled with the first check failed.
SELECT * FROM (
    SELECT r.*,
           CASE WHEN r.GEOHASH = 'GEOHASH' THEN 'header_artifact'
                WHEN r.GEOHASH IS NULL THEN 'no_geohash'
                WHEN NOT regexp_full_match(r.GEOHASH, '[0123456789bcdefghjkmnpqrstuvwxyz]{6}') THEN 'bad_geohash'
                WHEN r.DATE_TIME IS NULL THEN 'no_time'
                WHEN CAST(year(r.DATE_TIME) * 100 + month(r.DATE_TIME) AS INTEGER) IS DISTINCT FROM
                     TRY_CAST(regexp_extract(r.SOURCE_FILE, 'traffic_density_([0-9]{6})', 1) AS INTEGER) THEN 'wrong_file'
                WHEN r.LATITUDE IS NULL OR r.LONGITUDE IS NULL THEN 'no_position'
                WHEN NOT (r.LATITUDE BETWEEN c.lat_min AND c.lat_max AND r.LONGITUDE BETWEEN c.lon_min AND c.lon_max) THEN 'cell_mismatch'
                WHEN (r.MINIMUM_SPEED NOT BETWEEN 0 AND 250) OR (r.MAXIMUM_SPEED NOT BETWEEN 0 AND 250)
                  OR (r.AVERAGE_SPEED NOT BETWEEN 0 AND 250) OR (r.NUMBER_OF_VEHICLES NOT BETWEEN 0 AND 20000) THEN 'out_of_range'
           END AS reason
    FROM readings r LEFT JOIN geohash_cells c ON c.geohash = r.GEOHASH
) WHERE reason IS NOT NULL
