WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY state_at DESC, logged_at DESC, state DESC, detail DESC NULLS LAST) AS rk
  FROM run_log
),
runs AS (
  SELECT r.run_id,
         max(l.s3_path) AS s3_path,
         min(l.state_at) FILTER (WHERE l.state = 'STARTING') AS started_at
  FROM (SELECT DISTINCT run_id FROM run_log) r JOIN run_log l USING (run_id)
  GROUP BY r.run_id
),
cur AS (
  SELECT runs.run_id, runs.s3_path, c.state, c.detail, c.state_at, runs.started_at,
         CASE WHEN c.state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED') THEN c.state_at END AS ended_at
  FROM runs JOIN ranked c ON c.run_id = runs.run_id AND c.rk = 1
),
s AS (
  SELECT run_id, s3_path, state, detail, started_at, ended_at, ended_at IS NULL AS is_open,
         (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS duration_seconds, state_at
  FROM cur
)
SELECT run_id, s3_path, state, detail, started_at, ended_at, is_open, duration_seconds FROM s
