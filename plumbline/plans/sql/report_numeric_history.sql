WITH r AS (SELECT DISTINCT * FROM stored_reports),
p AS (
  SELECT * FROM r
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
e AS (
  SELECT report_key, run_id,
         json_extract_string(body, '$.job_info.s3_path') AS s3_path,
         json_extract_string(body, '$.job_info.processed_at') AS processed_at,
         body, unnest(range(CAST(json_array_length(body, '$.numeric_stats') AS BIGINT))) AS i
  FROM p WHERE json_type(body, '$.numeric_stats') = 'ARRAY'
)
SELECT report_key, CAST(i + 1 AS INTEGER) AS position, run_id, s3_path, processed_at,
       json_extract_string(body, '$.numeric_stats[' || i || '].column') AS "column",
       CAST(json_extract(body, '$.numeric_stats[' || i || '].null_count') AS BIGINT) AS null_count,
       CAST(json_extract(body, '$.numeric_stats[' || i || '].mean') AS DOUBLE) AS mean,
       CAST(json_extract(body, '$.numeric_stats[' || i || '].stddev') AS DOUBLE) AS stddev,
       CAST(json_extract(body, '$.numeric_stats[' || i || '].min') AS DOUBLE) AS "min",
       CAST(json_extract(body, '$.numeric_stats[' || i || '].max') AS DOUBLE) AS "max",
       CAST(json_extract(body, '$.numeric_stats[' || i || '].median') AS DOUBLE) AS median,
       CAST(json_extract(body, '$.numeric_stats[' || i || '].skew') AS DOUBLE) AS skew,
       CAST(json_extract(body, '$.numeric_stats[' || i || '].kurtosis') AS DOUBLE) AS kurtosis
FROM e
