SELECT 'inbox_objects' AS table_name, m.rows, 7 AS columns, coalesce(d.total_duplicates, 0) AS total_duplicates,
       coalesce(round_even(100.0 * d.total_duplicates / nullif(m.rows, 0), 1), 0.0) AS duplicate_percentage,
       m.total_missing_cells,
       coalesce(round_even(100.0 * m.total_missing_cells / nullif(m.rows * 7, 0), 1), 0.0) AS missing_percentage
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE version_id IS NULL) + count(*) FILTER (WHERE bucket IS NULL) + count(*) FILTER (WHERE object_key IS NULL) + count(*) FILTER (WHERE size IS NULL) + count(*) FILTER (WHERE last_modified IS NULL) + count(*) FILTER (WHERE etag IS NULL) + count(*) FILTER (WHERE storage_class IS NULL) AS total_missing_cells FROM inbox_objects) m,
     (SELECT sum(c - 1) AS total_duplicates FROM (SELECT count(*) AS c FROM inbox_objects GROUP BY version_id, bucket, object_key, size, last_modified, etag, storage_class)) d
UNION ALL
SELECT 'inbox_events' AS table_name, m.rows, 4 AS columns, coalesce(d.total_duplicates, 0) AS total_duplicates,
       coalesce(round_even(100.0 * d.total_duplicates / nullif(m.rows, 0), 1), 0.0) AS duplicate_percentage,
       m.total_missing_cells,
       coalesce(round_even(100.0 * m.total_missing_cells / nullif(m.rows * 4, 0), 1), 0.0) AS missing_percentage
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE message_id IS NULL) + count(*) FILTER (WHERE received_at IS NULL) + count(*) FILTER (WHERE attempt IS NULL) + count(*) FILTER (WHERE body IS NULL) AS total_missing_cells FROM inbox_events) m,
     (SELECT sum(c - 1) AS total_duplicates FROM (SELECT count(*) AS c FROM inbox_events GROUP BY message_id, received_at, attempt, body)) d
UNION ALL
SELECT 'inbox_lines' AS table_name, m.rows, 3 AS columns, coalesce(d.total_duplicates, 0) AS total_duplicates,
       coalesce(round_even(100.0 * d.total_duplicates / nullif(m.rows, 0), 1), 0.0) AS duplicate_percentage,
       m.total_missing_cells,
       coalesce(round_even(100.0 * m.total_missing_cells / nullif(m.rows * 3, 0), 1), 0.0) AS missing_percentage
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE version_id IS NULL) + count(*) FILTER (WHERE line_no IS NULL) + count(*) FILTER (WHERE line IS NULL) AS total_missing_cells FROM inbox_lines) m,
     (SELECT sum(c - 1) AS total_duplicates FROM (SELECT count(*) AS c FROM inbox_lines GROUP BY version_id, line_no, line)) d
UNION ALL
SELECT 'customer_rows' AS table_name, m.rows, 19 AS columns, coalesce(d.total_duplicates, 0) AS total_duplicates,
       coalesce(round_even(100.0 * d.total_duplicates / nullif(m.rows, 0), 1), 0.0) AS duplicate_percentage,
       m.total_missing_cells,
       coalesce(round_even(100.0 * m.total_missing_cells / nullif(m.rows * 19, 0), 1), 0.0) AS missing_percentage
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE source_key IS NULL) + count(*) FILTER (WHERE source_version IS NULL) + count(*) FILTER (WHERE row_index IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE given_name IS NULL) + count(*) FILTER (WHERE family_name IS NULL) + count(*) FILTER (WHERE company IS NULL) + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE subscribed_on IS NULL) + count(*) FILTER (WHERE last_seen_at IS NULL) + count(*) FILTER (WHERE credit_limit IS NULL) + count(*) FILTER (WHERE orders_count IS NULL) + count(*) FILTER (WHERE lifetime_value IS NULL) + count(*) FILTER (WHERE is_active IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE website IS NULL) AS total_missing_cells FROM customer_rows) m,
     (SELECT sum(c - 1) AS total_duplicates FROM (SELECT count(*) AS c FROM customer_rows GROUP BY source_key, source_version, row_index, customer_id, given_name, family_name, company, city, country, phone, email, subscribed_on, last_seen_at, credit_limit, orders_count, lifetime_value, is_active, notes, website)) d
UNION ALL
SELECT 'run_log' AS table_name, m.rows, 6 AS columns, coalesce(d.total_duplicates, 0) AS total_duplicates,
       coalesce(round_even(100.0 * d.total_duplicates / nullif(m.rows, 0), 1), 0.0) AS duplicate_percentage,
       m.total_missing_cells,
       coalesce(round_even(100.0 * m.total_missing_cells / nullif(m.rows * 6, 0), 1), 0.0) AS missing_percentage
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) + count(*) FILTER (WHERE state IS NULL) + count(*) FILTER (WHERE state_at IS NULL) + count(*) FILTER (WHERE logged_at IS NULL) + count(*) FILTER (WHERE s3_path IS NULL) + count(*) FILTER (WHERE detail IS NULL) AS total_missing_cells FROM run_log) m,
     (SELECT sum(c - 1) AS total_duplicates FROM (SELECT count(*) AS c FROM run_log GROUP BY run_id, state, state_at, logged_at, s3_path, detail)) d
UNION ALL
SELECT 'stored_reports' AS table_name, m.rows, 5 AS columns, coalesce(d.total_duplicates, 0) AS total_duplicates,
       coalesce(round_even(100.0 * d.total_duplicates / nullif(m.rows, 0), 1), 0.0) AS duplicate_percentage,
       m.total_missing_cells,
       coalesce(round_even(100.0 * m.total_missing_cells / nullif(m.rows * 5, 0), 1), 0.0) AS missing_percentage
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE report_key IS NULL) + count(*) FILTER (WHERE bucket IS NULL) + count(*) FILTER (WHERE run_id IS NULL) + count(*) FILTER (WHERE written_at IS NULL) + count(*) FILTER (WHERE body IS NULL) AS total_missing_cells FROM stored_reports) m,
     (SELECT sum(c - 1) AS total_duplicates FROM (SELECT count(*) AS c FROM stored_reports GROUP BY report_key, bucket, run_id, written_at, body)) d
