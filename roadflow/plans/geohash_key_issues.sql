-- Non-canonical site keys with their canonical candidate.
WITH keys AS (
    SELECT GEOHASH AS geohash, count(*) AS n_rows FROM readings WHERE GEOHASH IS NOT NULL GROUP BY GEOHASH
), issues AS (
    SELECT geohash, lower(regexp_replace(geohash, '^\s+|\s+$', '', 'g')) AS candidate, n_rows
    FROM keys WHERE NOT regexp_full_match(geohash, '[0123456789bcdefghjkmnpqrstuvwxyz]{6}')
)
SELECT i.geohash, i.candidate,
       regexp_full_match(i.candidate, '[0123456789bcdefghjkmnpqrstuvwxyz]{6}') AS candidate_valid,
       i.candidate IN (SELECT geohash FROM keys) AS candidate_seen,
       i.n_rows
FROM issues i
