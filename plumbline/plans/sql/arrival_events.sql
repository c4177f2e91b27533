WITH e AS (
  SELECT * FROM inbox_events
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.Records') = 'ARRAY' ELSE false END
),
r AS (
  SELECT message_id, attempt, received_at, body,
         unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i
  FROM e
),
x AS (
  SELECT message_id, attempt, received_at, CAST(i AS INTEGER) AS record_index,
         json_extract_string(body, '$.Records[' || i || '].eventName') AS event_name,
         try_strptime(json_extract_string(body, '$.Records[' || i || '].eventTime'), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time,
         json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(body, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS key,
         CAST(json_extract(body, '$.Records[' || i || '].s3.object.size') AS BIGINT) AS size
  FROM r
)
SELECT message_id, attempt, record_index, received_at, event_name, event_time, bucket, key, size,
       's3://' || bucket || '/' || key AS path
FROM x
