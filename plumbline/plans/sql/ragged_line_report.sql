WITH t AS (
  SELECT version_id, line_no,
         ends_with(line, chr(13)) AS crlf,
         line_no = 1 AND starts_with(line, chr(65279)) AS bom,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM inbox_lines
),
f AS (
  SELECT *, length(text) AS chars,
         length(regexp_replace(regexp_replace(text, '"[^"]*"', '', 'g'), '".*$', ''))
           - length(replace(regexp_replace(regexp_replace(text, '"[^"]*"', '', 'g'), '".*$', ''), ',', '')) + 1 AS fields
  FROM t
),
h AS (SELECT version_id, min(fields) AS header_fields FROM f WHERE line_no = 1 GROUP BY version_id)
SELECT f.version_id, count(*) AS lines, count(*) FILTER (WHERE chars = 0) AS blank_lines,
       CAST(any_value(h.header_fields) AS INTEGER) AS header_fields,
       count(*) FILTER (WHERE chars > 0 AND line_no > 1 AND fields <> h.header_fields) AS ragged_lines,
       CAST(max(chars) AS INTEGER) AS max_line_chars, bool_or(crlf) AS crlf, bool_or(bom) AS bom
FROM f LEFT JOIN h USING (version_id) GROUP BY f.version_id
