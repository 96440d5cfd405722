-- Data lines of the re-issued files with each field bound by the file's header.
WITH cleaned AS (
    SELECT file_name, line_no, line, text,
           list_transform(string_split(text, ','), lambda f: trim(f, ' "')) AS fields
    FROM (
        SELECT file_name, line_no, line,
               CASE WHEN ends_with(nb, chr(13)) THEN substr(nb, 1, length(nb) - 1) ELSE nb END AS text
        FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS nb
              FROM feed_lines))
), kinds AS (
    SELECT *, CASE WHEN text = '' THEN 'empty' WHEN starts_with(text, '#') THEN 'comment'
                   WHEN fields[1] = 'DATE_TIME' THEN 'header' ELSE 'data' END AS kind
    FROM cleaned
), headers AS (
    SELECT file_name, arg_min(fields, line_no) AS hf FROM kinds WHERE kind = 'header' GROUP BY file_name
), positioned AS (
    SELECT k.file_name, k.line_no, k.line, k.fields, len(k.fields) AS n_fields,
           CASE WHEN h.hf IS NULL THEN 1 ELSE coalesce(list_position(h.hf, 'DATE_TIME'), 0) END AS p_dt,
           CASE WHEN h.hf IS NULL THEN 2 ELSE coalesce(list_position(h.hf, 'LONGITUDE'), 0) END AS p_lon,
           CASE WHEN h.hf IS NULL THEN 3 ELSE coalesce(list_position(h.hf, 'LATITUDE'), 0) END AS p_lat,
           CASE WHEN h.hf IS NULL THEN 4 ELSE coalesce(list_position(h.hf, 'GEOHASH'), 0) END AS p_gh,
           CASE WHEN h.hf IS NULL THEN 5 ELSE coalesce(list_position(h.hf, 'MINIMUM_SPEED'), 0) END AS p_min,
           CASE WHEN h.hf IS NULL THEN 6 ELSE coalesce(list_position(h.hf, 'MAXIMUM_SPEED'), 0) END AS p_max,
           CASE WHEN h.hf IS NULL THEN 7 ELSE coalesce(list_position(h.hf, 'AVERAGE_SPEED'), 0) END AS p_avg,
           CASE WHEN h.hf IS NULL THEN 8 ELSE coalesce(list_position(h.hf, 'NUMBER_OF_VEHICLES'), 0) END AS p_veh
    FROM kinds k LEFT JOIN headers h ON h.file_name = k.file_name
    WHERE k.kind = 'data'
)
SELECT file_name, line_no, line, n_fields,
       CASE WHEN p_dt > 0 THEN fields[p_dt] END AS f_dt,
       CASE WHEN p_lon > 0 THEN fields[p_lon] END AS f_lon,
       CASE WHEN p_lat > 0 THEN fields[p_lat] END AS f_lat,
       CASE WHEN p_gh > 0 THEN fields[p_gh] END AS f_gh,
       CASE WHEN p_min > 0 THEN fields[p_min] END AS f_min,
       CASE WHEN p_max > 0 THEN fields[p_max] END AS f_max,
       CASE WHEN p_avg > 0 THEN fields[p_avg] END AS f_avg,
       CASE WHEN p_veh > 0 THEN fields[p_veh] END AS f_veh
FROM positioned
