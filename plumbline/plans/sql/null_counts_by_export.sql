SELECT source_version, 1 AS position, 'source_key' AS "column", count(*) AS rows, count(*) FILTER (WHERE source_key IS NULL) AS null_count, count(*) FILTER (WHERE source_key IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 2 AS position, 'source_version' AS "column", count(*) AS rows, count(*) FILTER (WHERE source_version IS NULL) AS null_count, count(*) FILTER (WHERE source_version IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 3 AS position, 'row_index' AS "column", count(*) AS rows, count(*) FILTER (WHERE row_index IS NULL) AS null_count, count(*) FILTER (WHERE row_index IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 4 AS position, 'customer_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 5 AS position, 'given_name' AS "column", count(*) AS rows, count(*) FILTER (WHERE given_name IS NULL) AS null_count, count(*) FILTER (WHERE given_name IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 6 AS position, 'family_name' AS "column", count(*) AS rows, count(*) FILTER (WHERE family_name IS NULL) AS null_count, count(*) FILTER (WHERE family_name IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 7 AS position, 'company' AS "column", count(*) AS rows, count(*) FILTER (WHERE company IS NULL) AS null_count, count(*) FILTER (WHERE company IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 8 AS position, 'city' AS "column", count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE city IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 9 AS position, 'country' AS "column", count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) FILTER (WHERE country IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 10 AS position, 'phone' AS "column", count(*) AS rows, count(*) FILTER (WHERE phone IS NULL) AS null_count, count(*) FILTER (WHERE phone IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 11 AS position, 'email' AS "column", count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS null_count, count(*) FILTER (WHERE email IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 12 AS position, 'subscribed_on' AS "column", count(*) AS rows, count(*) FILTER (WHERE subscribed_on IS NULL) AS null_count, count(*) FILTER (WHERE subscribed_on IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 13 AS position, 'last_seen_at' AS "column", count(*) AS rows, count(*) FILTER (WHERE last_seen_at IS NULL) AS null_count, count(*) FILTER (WHERE last_seen_at IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 14 AS position, 'credit_limit' AS "column", count(*) AS rows, count(*) FILTER (WHERE credit_limit IS NULL) AS null_count, count(*) FILTER (WHERE credit_limit IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 15 AS position, 'orders_count' AS "column", count(*) AS rows, count(*) FILTER (WHERE orders_count IS NULL) AS null_count, count(*) FILTER (WHERE orders_count IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 16 AS position, 'lifetime_value' AS "column", count(*) AS rows, count(*) FILTER (WHERE lifetime_value IS NULL) AS null_count, count(*) FILTER (WHERE lifetime_value IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 17 AS position, 'is_active' AS "column", count(*) AS rows, count(*) FILTER (WHERE is_active IS NULL) AS null_count, count(*) FILTER (WHERE is_active IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 18 AS position, 'notes' AS "column", count(*) AS rows, count(*) FILTER (WHERE notes IS NULL) AS null_count, count(*) FILTER (WHERE notes IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
UNION ALL SELECT source_version, 19 AS position, 'website' AS "column", count(*) AS rows, count(*) FILTER (WHERE website IS NULL) AS null_count, count(*) FILTER (WHERE website IS NULL) / count(*) AS null_share FROM customer_rows GROUP BY source_version
ORDER BY source_version, position
