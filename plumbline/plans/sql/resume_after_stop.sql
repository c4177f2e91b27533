WITH l AS (SELECT DISTINCT * FROM inbox_objects),
admitted AS (
  SELECT version_id, 's3://' || bucket || '/' || object_key AS path, size, last_modified
  FROM l WHERE ends_with(object_key, '.csv') AND size > 0
),
run_paths AS (SELECT DISTINCT run_id, s3_path AS path FROM run_log WHERE state = 'STARTING' AND s3_path IS NOT NULL),
rows AS (SELECT p.path, r.* FROM run_log r JOIN run_paths p USING (run_id)),
latest AS (
  SELECT path, state,
         row_number() OVER (PARTITION BY path ORDER BY state_at DESC, logged_at DESC, state DESC, detail DESC NULLS LAST) AS rk
  FROM rows
),
per_path AS (
  SELECT path, bool_or(state = 'SUCCEEDED') AS succeeded, count(DISTINCT run_id) AS prior_runs FROM rows GROUP BY path
)
SELECT a.version_id, a.path, a.size, a.last_modified, coalesce(p.prior_runs, 0) AS prior_runs, lt.state AS last_state
FROM admitted a
LEFT JOIN per_path p USING (path)
LEFT JOIN latest lt ON lt.path = a.path AND lt.rk = 1
WHERE NOT coalesce(p.succeeded, false)
