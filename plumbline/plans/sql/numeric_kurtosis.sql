WITH v AS (
  SELECT 3 AS position, 'row_index' AS "column", CAST(row_index AS DOUBLE) AS x FROM customer_rows
  UNION ALL SELECT 4, 'customer_id', CAST(customer_id AS DOUBLE) FROM customer_rows
  UNION ALL SELECT 14, 'credit_limit', CAST(credit_limit AS DOUBLE) FROM customer_rows
  UNION ALL SELECT 15, 'orders_count', CAST(orders_count AS DOUBLE) FROM customer_rows
  UNION ALL SELECT 16, 'lifetime_value', CAST(lifetime_value AS DOUBLE) FROM customer_rows
),
m AS (
  SELECT position, "column",
         count(*) FILTER (WHERE x IS NULL) AS null_count,
         count(x) AS n,
         avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx,
         quantile_disc(x, 0.5) AS med,
         coalesce(bool_or(isnan(x)), false) AS has_nan
  FROM v GROUP BY position, "column"
),
c AS (
  SELECT v.position,
         avg(power(x - m.mean, 2)) AS m2, avg(power(x - m.mean, 3)) AS m3, avg(power(x - m.mean, 4)) AS m4
  FROM v JOIN m USING (position)
  WHERE x IS NOT NULL AND NOT m.has_nan
  GROUP BY v.position
),
s AS (
  SELECT m.position, m."column", m.null_count,
         round(m.mean, 1) + 0.0 AS mean,
         round(m.sd, 1) + 0.0 AS stddev,
         round(m.mn, 1) + 0.0 AS "min",
         round(m.mx, 1) + 0.0 AS "max",
         round(m.med, 1) + 0.0 AS median,
         CASE WHEN m.has_nan THEN 'NaN'::DOUBLE WHEN c.m2 = 0 OR c.m2 IS NULL THEN NULL
              ELSE round(c.m3 / pow(c.m2, 1.5), 1) + 0.0 END AS skew,
         CASE WHEN m.has_nan THEN 'NaN'::DOUBLE WHEN c.m2 = 0 OR c.m2 IS NULL THEN NULL
              ELSE round(c.m4 / (c.m2 * c.m2) - 3.0, 1) + 0.0 END AS kurtosis
  FROM m LEFT JOIN c USING (position)
)
SELECT position, "column", kurtosis FROM s ORDER BY position
