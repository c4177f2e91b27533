WITH v AS (
  SELECT 3 AS position, 'row_index' AS "column", CAST(row_index AS DOUBLE) AS x FROM customer_rows
  UNION ALL SELECT 4, 'customer_id', CAST(customer_id AS DOUBLE) FROM customer_rows
  UNION ALL SELECT 14, 'credit_limit', CAST(credit_limit AS DOUBLE) FROM customer_rows
  UNION ALL SELECT 15, 'orders_count', CAST(orders_count AS DOUBLE) FROM customer_rows
  UNION ALL SELECT 16, 'lifetime_value', CAST(lifetime_value AS DOUBLE) FROM customer_rows
),
q AS (
  SELECT position, "column", quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3
  FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY position, "column"
)
SELECT position, "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM q ORDER BY position
