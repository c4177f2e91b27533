WITH g AS (SELECT source_version, count(*) AS c FROM customer_rows GROUP BY source_key, source_version, row_index, customer_id, given_name, family_name, company, city, country, phone, email, subscribed_on, last_seen_at, credit_limit, orders_count, lifetime_value, is_active, notes, website)
SELECT source_version, sum(c) AS rows, sum(c - 1) AS total_duplicates,
       round_even(100.0 * sum(c - 1) / sum(c), 1) AS duplicate_percentage
FROM g GROUP BY source_version ORDER BY source_version
