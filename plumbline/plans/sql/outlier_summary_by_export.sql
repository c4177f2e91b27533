WITH v AS (
  SELECT source_version, 3 AS position, 'row_index' AS "column", CAST(row_index AS DOUBLE) AS x FROM customer_rows
  UNION ALL SELECT source_version, 4, 'customer_id', CAST(customer_id AS DOUBLE) FROM customer_rows
  UNION ALL SELECT source_version, 14, 'credit_limit', CAST(credit_limit AS DOUBLE) FROM customer_rows
  UNION ALL SELECT source_version, 15, 'orders_count', CAST(orders_count AS DOUBLE) FROM customer_rows
  UNION ALL SELECT source_version, 16, 'lifetime_value', CAST(lifetime_value AS DOUBLE) FROM customer_rows
),
q AS (
  SELECT source_version, position, quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3
  FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY source_version, position
),
f AS (SELECT source_version, position, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
o AS (SELECT v.source_version, v.position, v."column", f.q1, f.q3, v.x FROM v JOIN f USING (source_version, position) WHERE v.x < f.lower OR v.x > f.upper OR isnan(v.x))
SELECT source_version, position, "column", min(q1) AS q1, min(q3) AS q3, count(*) AS num_outliers, round(min(x), 1) + 0.0 AS min_outlier, round(max(x), 1) + 0.0 AS max_outlier
FROM o GROUP BY source_version, position, "column" ORDER BY source_version, position
