WITH t AS (
  SELECT 1 AS position, 'source_key' AS "column", source_key AS value FROM customer_rows
  UNION ALL SELECT 2, 'source_version', source_version FROM customer_rows
  UNION ALL SELECT 5, 'given_name', given_name FROM customer_rows
  UNION ALL SELECT 6, 'family_name', family_name FROM customer_rows
  UNION ALL SELECT 7, 'company', company FROM customer_rows
  UNION ALL SELECT 8, 'city', city FROM customer_rows
  UNION ALL SELECT 9, 'country', country FROM customer_rows
  UNION ALL SELECT 10, 'phone', phone FROM customer_rows
  UNION ALL SELECT 11, 'email', email FROM customer_rows
  UNION ALL SELECT 12, 'subscribed_on', strftime(subscribed_on, '%Y-%m-%d') FROM customer_rows
  UNION ALL SELECT 13, 'last_seen_at',
    regexp_replace(regexp_replace(strftime(timezone('UTC', last_seen_at), '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '')
    FROM customer_rows
  UNION ALL SELECT 17, 'is_active', CASE WHEN is_active THEN 'true' WHEN NOT is_active THEN 'false' END FROM customer_rows
  UNION ALL SELECT 18, 'notes', notes FROM customer_rows
  UNION ALL SELECT 19, 'website', website FROM customer_rows
),
f AS (SELECT position, "column", value, count(*) AS cnt FROM t GROUP BY position, "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY cnt DESC, value ASC NULLS LAST) AS rk FROM f)
SELECT "column", CAST(rk AS INTEGER) AS rank, value, cnt AS count FROM r WHERE rk <= 5 ORDER BY position, rk
