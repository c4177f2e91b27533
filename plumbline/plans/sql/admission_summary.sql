WITH l AS (SELECT DISTINCT * FROM inbox_objects),
j AS (
  SELECT *, CASE WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv'
                 WHEN size IS NULL OR size = 0 THEN 'empty' END AS reason
  FROM l
)
SELECT bucket, CAST(CASE WHEN reason IS NULL THEN 200 ELSE 400 END AS INTEGER) AS status_code, reason,
       count(*) AS objects, sum(coalesce(size, 0)) AS bytes
FROM j GROUP BY ALL
