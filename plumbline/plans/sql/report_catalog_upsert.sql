WITH r AS (SELECT DISTINCT * FROM stored_reports),
p AS (
  SELECT * FROM r
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
c AS (
  SELECT json_extract_string(body, '$.job_info.s3_path') AS s3_path, report_key, run_id, written_at,
         CAST(json_extract(body, '$.summary.rows') AS BIGINT) AS rows,
         CAST(json_extract(body, '$.summary.missing.missing_percentage') AS DOUBLE) AS missing_percentage
  FROM p
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY s3_path ORDER BY written_at DESC, report_key DESC) AS rk,
         count(DISTINCT report_key) OVER (PARTITION BY s3_path) AS reports_seen
  FROM c WHERE s3_path IS NOT NULL
)
SELECT s3_path, run_id, report_key, written_at, rows, missing_percentage, reports_seen FROM k WHERE rk = 1
