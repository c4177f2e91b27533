WITH g AS (
  SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
         count(DISTINCT body) = 1 AS same_body, arg_min(body, attempt) AS fb
  FROM inbox_events GROUP BY message_id HAVING count(*) >= 2
)
SELECT message_id, deliveries, first_received, last_received, same_body,
       CASE WHEN json_valid(fb) THEN CASE WHEN json_type(fb) = 'OBJECT' AND json_type(fb, '$.Records') = 'ARRAY'
            THEN CAST(json_array_length(fb, '$.Records') AS INTEGER) END END AS records
FROM g
