WITH m AS (SELECT source_version, min(source_key) AS source_key, count(*) AS rows, count(*) FILTER (WHERE source_key IS NULL) + count(*) FILTER (WHERE source_version IS NULL) + count(*) FILTER (WHERE row_index IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE given_name IS NULL) + count(*) FILTER (WHERE family_name IS NULL) + count(*) FILTER (WHERE company IS NULL) + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE subscribed_on IS NULL) + count(*) FILTER (WHERE last_seen_at IS NULL) + count(*) FILTER (WHERE credit_limit IS NULL) + count(*) FILTER (WHERE orders_count IS NULL) + count(*) FILTER (WHERE lifetime_value IS NULL) + count(*) FILTER (WHERE is_active IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE website IS NULL) AS total_missing_cells
           FROM customer_rows GROUP BY source_version),
g AS (SELECT source_version, count(*) AS c FROM customer_rows GROUP BY source_key, source_version, row_index, customer_id, given_name, family_name, company, city, country, phone, email, subscribed_on, last_seen_at, credit_limit, orders_count, lifetime_value, is_active, notes, website),
d AS (SELECT source_version, sum(c - 1) AS total_duplicates FROM g GROUP BY source_version)
SELECT source_version, source_key, rows, 19 AS columns, total_duplicates,
       round_even(100.0 * total_duplicates / rows, 1) AS duplicate_percentage,
       total_missing_cells,
       round_even(100.0 * total_missing_cells / (rows * 19), 1) AS missing_percentage
FROM m JOIN d USING (source_version) ORDER BY source_version
