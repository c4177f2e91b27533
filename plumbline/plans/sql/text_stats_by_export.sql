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
  UNION ALL SELECT source_version, 18, 'notes', notes FROM customer_rows
  UNION ALL SELECT source_version, 19, 'website', website FROM customer_rows
),
f AS (SELECT source_version, position, "column", value, count(*) AS cnt FROM t GROUP BY source_version, position, "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY source_version, position ORDER BY cnt DESC, value ASC NULLS LAST) AS rk FROM f),
s AS (
  SELECT source_version, position, "column",
         coalesce(sum(cnt) FILTER (WHERE value IS NULL), 0) AS null_count,
         count(value) AS distinct_count,
         CAST(min(length(value)) AS INTEGER) AS min_length,
         CAST(max(length(value)) AS INTEGER) AS max_length,
         max(value) FILTER (WHERE rk = 1) AS most_occurred
  FROM r GROUP BY source_version, position, "column"
)
SELECT source_version, position, "column", null_count, distinct_count, min_length, max_length, most_occurred FROM s ORDER BY source_version, position
