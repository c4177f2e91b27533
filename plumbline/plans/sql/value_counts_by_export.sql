WITH t AS (
  SELECT source_version, 1 AS position, 'source_key' AS "column", source_key AS value FROM customer_rows
  UNION ALL SELECT source_version, 2, 'source_version', source_version FROM customer_rows
  UNION ALL SELECT source_version, 5, 'given_name', given_name FROM customer_rows
  UNION ALL SELECT source_version, 6, 'family_name', family_name FROM customer_rows
  UNION ALL SELECT source_version, 7, 'company', company FROM customer_rows
  UNION ALL SELECT source_version, 8, 'city', city FROM customer_rows
  UNION ALL SELECT source_version, 9, 'country', country FROM customer_rows
  UNION ALL SELECT source_version, 10, 'phone', phone FROM customer_rows
  UNION ALL SELECT source_version, 11, 'email', email FROM customer_rows
  UNION ALL SELECT source_version, 12, 'subscribed_on', strftime(subscribed_on, '%Y-%m-%d') FROM customer_rows
  UNION ALL SELECT source_version, 13, 'last_seen_at',
    regexp_replace(regexp_replace(strftime(timezone('UTC', last_seen_at), '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '')
    FROM customer_rows
  UNION ALL SELECT source_version, 17, 'is_active', CASE WHEN is_active THEN 'true' WHEN NOT is_active THEN 'false' END FROM customer_rows
  UNION ALL SELECT source_version, 18, 'notes', notes FROM customer_rows
  UNION ALL SELECT source_version, 19, 'website', website FROM customer_rows
),
f AS (SELECT source_version, position, "column", value, count(*) AS cnt FROM t GROUP BY source_version, position, "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY source_version, position ORDER BY cnt DESC, value ASC NULLS LAST) AS rk FROM f)
SELECT source_version, "column", CAST(rk AS INTEGER) AS rank, value, cnt AS count FROM r WHERE rk <= 5 ORDER BY source_version, position, rk
