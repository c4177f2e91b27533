WITH e AS (
  SELECT * FROM inbox_events
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.Records') = 'ARRAY' ELSE false END
),
r AS (
  SELECT body, unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i FROM e
),
x AS (
  SELECT json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(body, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS key,
         json_extract_string(body, '$.Records[' || i || '].eventName') AS last_event,
         try_strptime(json_extract_string(body, '$.Records[' || i || '].eventTime'), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_event_time,
         CAST(json_extract(body, '$.Records[' || i || '].s3.object.size') AS BIGINT) AS event_size,
         ltrim(upper(json_extract_string(body, '$.Records[' || i || '].s3.object.sequencer')), '0') AS digits
  FROM r
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY length(digits) DESC, digits DESC,
                                 last_event DESC, last_event_time DESC, event_size DESC NULLS LAST) AS rk
  FROM x WHERE digits IS NOT NULL
)
SELECT bucket, key, last_event, last_event_time, starts_with(last_event, 'ObjectCreated:') AS "exists",
       CASE WHEN starts_with(last_event, 'ObjectCreated:') THEN event_size END AS size
FROM k WHERE rk = 1
