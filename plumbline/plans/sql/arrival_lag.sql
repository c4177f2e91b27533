WITH f AS (
  SELECT message_id, arg_min(body, attempt) AS body, min(received_at) AS first_received
  FROM inbox_events GROUP BY message_id
),
e AS (
  SELECT * FROM f
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.Records') = 'ARRAY' ELSE false END
),
r AS (
  SELECT message_id, first_received, body,
         unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i
  FROM e
),
x AS (
  SELECT message_id, first_received, CAST(i AS INTEGER) AS record_index,
         json_extract_string(body, '$.Records[' || i || '].eventName') AS event_name,
         try_strptime(json_extract_string(body, '$.Records[' || i || '].eventTime'), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time,
         json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(body, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS key
  FROM r
),
lags AS (
  SELECT CAST(event_time AS DATE) AS day,
         (epoch_us(timezone('UTC', first_received)) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM x WHERE starts_with(event_name, 'ObjectCreated:') AND event_time IS NOT NULL
)
SELECT day, count(*) AS records, quantile_disc(lag, 0.5) AS p50_seconds, quantile_disc(lag, 0.95) AS p95_seconds,
       max(lag) AS max_seconds, count(*) FILTER (WHERE lag > 3600) AS late_records
FROM lags GROUP BY day
