WITH l AS (SELECT DISTINCT version_id, object_key, last_modified FROM inbox_objects),
h AS (
  SELECT version_id,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header
  FROM inbox_lines WHERE line_no = 1
)
SELECT split_part(object_key, '/', 2) AS feed, header, count(*) AS files,
       min(last_modified) AS first_seen, max(last_modified) AS last_seen
FROM h JOIN l USING (version_id) GROUP BY ALL
