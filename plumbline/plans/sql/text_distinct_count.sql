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
  UNION ALL SELECT 18, 'notes', notes FROM customer_rows
  UNION ALL SELECT 19, 'website', website FROM customer_rows
),
f AS (SELECT position, "column", value, count(*) AS cnt FROM t GROUP BY position, "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY cnt DESC, value ASC NULLS LAST) AS rk FROM f),
s AS (
  SELECT position, "column",
         coalesce(sum(cnt) FILTER (WHERE value IS NULL), 0) AS null_count,
         count(value) AS distinct_count,
         CAST(min(length(value)) AS INTEGER) AS min_length,
         CAST(max(length(value)) AS INTEGER) AS max_length,
         max(value) FILTER (WHERE rk = 1) AS most_occurred
  FROM r GROUP BY position, "column"
)
SELECT position, "column", distinct_count FROM s ORDER BY position
