WITH r AS (SELECT DISTINCT * FROM stored_reports),
p AS (
  SELECT * FROM r
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day,
       split_part(regexp_extract(json_extract_string(body, '$.job_info.s3_path'), '^s3://[^/]*/(.*)$', 1), '/', 2) AS feed,
       count(*) AS reports,
       sum(CAST(json_extract(body, '$.summary.rows') AS BIGINT)) AS total_rows,
       avg(CAST(json_extract(body, '$.summary.missing.missing_percentage') AS DOUBLE)) AS avg_missing_percentage,
       avg(CAST(json_extract(body, '$.summary.duplicates.duplicate_percentage') AS DOUBLE)) AS avg_duplicate_percentage
FROM p GROUP BY ALL
