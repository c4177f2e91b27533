WITH g AS (SELECT count(*) AS c FROM customer_rows GROUP BY source_key, source_version, row_index, customer_id, given_name, family_name, company, city, country, phone, email, subscribed_on, last_seen_at, credit_limit, orders_count, lifetime_value, is_active, notes, website)
SELECT coalesce(sum(c - 1), 0) AS total_duplicates,
       coalesce(round_even(100.0 * sum(c - 1) / nullif(sum(c), 0), 1), 0.0) AS duplicate_percentage
FROM g
