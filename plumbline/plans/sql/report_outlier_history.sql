WITH r AS (SELECT DISTINCT * FROM stored_reports),
p AS (
  SELECT * FROM r
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
e AS (
  SELECT report_key, run_id, json_extract_string(body, '$.job_info.s3_path') AS s3_path,
         body, unnest(range(CAST(json_array_length(body, '$.outliers') AS BIGINT))) AS i
  FROM p WHERE json_type(body, '$.outliers') = 'ARRAY'
)
SELECT report_key, CAST(i + 1 AS INTEGER) AS position, run_id, s3_path,
       json_extract_string(body, '$.outliers[' || i || '].column') AS "column",
       CAST(json_extract(body, '$.outliers[' || i || '].num_outliers') AS BIGINT) AS num_outliers,
       CAST(json_extract(body, '$.outliers[' || i || '].min_outlier') AS DOUBLE) AS min_outlier,
       CAST(json_extract(body, '$.outliers[' || i || '].max_outlier') AS DOUBLE) AS max_outlier
FROM e
