WITH m AS (SELECT count(*) AS rows, count(*) FILTER (WHERE source_key IS NULL) + count(*) FILTER (WHERE source_version IS NULL) + count(*) FILTER (WHERE row_index IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE given_name IS NULL) + count(*) FILTER (WHERE family_name IS NULL) + count(*) FILTER (WHERE company IS NULL) + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE subscribed_on IS NULL) + count(*) FILTER (WHERE last_seen_at IS NULL) + count(*) FILTER (WHERE credit_limit IS NULL) + count(*) FILTER (WHERE orders_count IS NULL) + count(*) FILTER (WHERE lifetime_value IS NULL) + count(*) FILTER (WHERE is_active IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE website IS NULL) AS total_missing_cells FROM customer_rows)
SELECT total_missing_cells,
       coalesce(round_even(100.0 * total_missing_cells / nullif(rows * 19, 0), 1), 0.0) AS missing_percentage
FROM m
