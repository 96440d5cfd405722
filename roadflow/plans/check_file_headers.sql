-- Per re-issued file: byte-order mark, header, order, line endings and line counts.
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
), per_file AS (
    SELECT file_name,
           coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
           bool_or(ends_with(line, chr(13))) AS crlf,
           count(*) FILTER (WHERE kind = 'data') AS data_lines,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           arg_min(fields, line_no) FILTER (WHERE kind = 'header') AS hf
    FROM kinds GROUP BY file_name
)
SELECT file_name, has_bom, hf IS NOT NULL AS has_header, array_to_string(hf, ',') AS header,
       coalesce(list_position(hf, 'LATITUDE') < list_position(hf, 'LONGITUDE'), false) AS swapped,
       crlf, data_lines, first_line_no, last_line_no
FROM per_file
