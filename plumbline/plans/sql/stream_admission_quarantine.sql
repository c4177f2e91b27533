WITH ev AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.Records') = 'ARRAY'
                                              AND json_array_length(body, '$.Records') > 0 ELSE false END AS usable
  FROM inbox_events
),
r AS (
  SELECT message_id, attempt, body, unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i
  FROM ev WHERE usable
),
x AS (
  SELECT message_id, attempt, CAST(i AS INTEGER) AS record_index,
         json_extract_string(body, '$.Records[' || i || '].eventName') AS event_name,
         json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(body, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS key,
         json_extract_string(body, '$.Records[' || i || '].s3.object.versionId') AS version
  FROM r
),
l AS (SELECT DISTINCT * FROM inbox_objects),
newest AS (
  SELECT bucket, object_key AS key, size,
         row_number() OVER (PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC) AS rk
  FROM l
),
sized AS (
  SELECT x.*, CASE WHEN bv.version_id IS NOT NULL THEN bv.size ELSE nw.size END AS length
  FROM x
  LEFT JOIN l bv ON bv.version_id = x.version
  LEFT JOIN newest nw ON nw.bucket = x.bucket AND nw.key = x.key AND nw.rk = 1
  WHERE starts_with(x.event_name, 'ObjectCreated:')
),
judged AS (
  SELECT *, CASE WHEN NOT ends_with(key, '.csv') THEN 'not_csv' WHEN length IS NULL OR length = 0 THEN 'empty' END AS reason
  FROM sized
)
SELECT message_id, attempt, record_index, bucket, key, 's3://' || bucket || '/' || key AS path, length,
       CAST(CASE WHEN reason IS NULL THEN 200 ELSE 400 END AS INTEGER) AS status_code, reason,
       CASE WHEN reason IS NULL THEN 'dispatch' ELSE 'quarantine' END AS sink
FROM judged
UNION ALL
SELECT message_id, attempt, NULL, NULL, NULL, NULL, NULL, NULL, 'no_records', 'quarantine'
FROM ev WHERE NOT usable
