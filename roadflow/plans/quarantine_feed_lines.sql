-- uses: feed_bound
-- Data lines that cannot be loaded cleanly, with the first reason.
SELECT file_name, line_no, reason, line FROM (
    SELECT file_name, line_no, line,
           CASE WHEN n_fields <> 8 THEN 'field_count'
                WHEN f_dt IS NULL OR f_dt = ''
                  OR NOT regexp_full_match(f_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'bad_timestamp'
                WHEN f_gh IS NULL OR f_gh = '' THEN 'no_geohash'
                WHEN (f_lat <> '' AND NOT regexp_full_match(f_lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                  OR (f_lon <> '' AND NOT regexp_full_match(f_lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                  OR (f_min <> '' AND TRY_CAST(CASE WHEN regexp_full_match(f_min, '[+-]?[0-9]+') THEN f_min END AS INTEGER) IS NULL)
                  OR (f_max <> '' AND TRY_CAST(CASE WHEN regexp_full_match(f_max, '[+-]?[0-9]+') THEN f_max END AS INTEGER) IS NULL)
                  OR (f_avg <> '' AND TRY_CAST(CASE WHEN regexp_full_match(f_avg, '[+-]?[0-9]+') THEN f_avg END AS INTEGER) IS NULL)
                  OR (f_veh <> '' AND TRY_CAST(CASE WHEN regexp_full_match(f_veh, '[+-]?[0-9]+') THEN f_veh END AS INTEGER) IS NULL)
                THEN 'bad_number' END AS reason
    FROM feed_bound)
WHERE reason IS NOT NULL
