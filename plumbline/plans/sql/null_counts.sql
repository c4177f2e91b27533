SELECT 1 AS position, 'source_key' AS "column", count(*) FILTER (WHERE source_key IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 2 AS position, 'source_version' AS "column", count(*) FILTER (WHERE source_version IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 3 AS position, 'row_index' AS "column", count(*) FILTER (WHERE row_index IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 4 AS position, 'customer_id' AS "column", count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 5 AS position, 'given_name' AS "column", count(*) FILTER (WHERE given_name IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 6 AS position, 'family_name' AS "column", count(*) FILTER (WHERE family_name IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 7 AS position, 'company' AS "column", count(*) FILTER (WHERE company IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 8 AS position, 'city' AS "column", count(*) FILTER (WHERE city IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 9 AS position, 'country' AS "column", count(*) FILTER (WHERE country IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 10 AS position, 'phone' AS "column", count(*) FILTER (WHERE phone IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 11 AS position, 'email' AS "column", count(*) FILTER (WHERE email IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 12 AS position, 'subscribed_on' AS "column", count(*) FILTER (WHERE subscribed_on IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 13 AS position, 'last_seen_at' AS "column", count(*) FILTER (WHERE last_seen_at IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 14 AS position, 'credit_limit' AS "column", count(*) FILTER (WHERE credit_limit IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 15 AS position, 'orders_count' AS "column", count(*) FILTER (WHERE orders_count IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 16 AS position, 'lifetime_value' AS "column", count(*) FILTER (WHERE lifetime_value IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 17 AS position, 'is_active' AS "column", count(*) FILTER (WHERE is_active IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 18 AS position, 'notes' AS "column", count(*) FILTER (WHERE notes IS NULL) AS null_count FROM customer_rows
UNION ALL SELECT 19 AS position, 'website' AS "column", count(*) FILTER (WHERE website IS NULL) AS null_count FROM customer_rows
ORDER BY position
