WITH w AS (SELECT source_version, count(*) AS c FROM customer_rows GROUP BY source_key, source_version, row_index, customer_id, given_name, family_name, company, city, country, phone, email, subscribed_on, last_seen_at, credit_limit, orders_count, lifetime_value, is_active, notes, website),
wd AS (SELECT source_version, sum(c) - count(*) AS exact_repeats FROM w GROUP BY source_version),
i AS (SELECT source_version, min(source_key) AS source_key, count(*) AS rows, count(DISTINCT row_index) AS distinct_indices,
             max(row_index) AS max_index,
             count(DISTINCT row_index) FILTER (WHERE row_index >= 1) AS in_range
      FROM customer_rows GROUP BY source_version)
SELECT source_version, source_key, rows, distinct_indices, max_index,
       greatest(max_index - in_range, 0) AS missing_indices,
       rows - distinct_indices AS repeated_rows, exact_repeats
FROM i JOIN wd USING (source_version) ORDER BY source_version
