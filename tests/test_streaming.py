"""Streaming jobs stop and resume from their checkpoints without losing or repeating data."""

import datetime as dt
import os
import shutil
import tempfile

from plumbline.operators import frequencies, table
from plumbline.streaming import counts, runs


def write_part(spark, rows, schema, folder, name):
    """Add one Parquet file to a table folder, as a loader appending a file would."""
    staging = tempfile.mkdtemp(prefix="plumbline-part-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


SCHEMA = "a string, b int, c boolean"


def test_null_and_value_counts_resume_after_a_stop(spark, tmp_dir):
    root = os.path.join(tmp_dir, "zone")
    folder = os.path.join(root, "customer_rows.parquet")
    os.makedirs(folder)
    first = [("x", 1, True), (None, None, None), ("y", 2, False)]
    # "z" is absent from the first part and becomes the most frequent value later.
    second = [("z", 3, True)] * 4 + [("x", None, None)]
    work_n, work_v = os.path.join(tmp_dir, "n"), os.path.join(tmp_dir, "v")
    write_part(spark, first, SCHEMA, folder, "part-1")
    counts.update_null_counts(spark, root, work_n)
    counts.update_value_counts(spark, root, work_v)
    write_part(spark, second, SCHEMA, folder, "part-2")
    counts.update_null_counts(spark, root, work_n)
    counts.update_null_counts(spark, root, work_n)  # nothing new: counts must not move
    counts.update_value_counts(spark, root, work_v)
    whole = spark.createDataFrame(first + second, SCHEMA)
    got = sorted(tuple(r) for r in counts.read_null_counts(spark, work_n).collect())
    want = sorted(tuple(r) for r in table.null_counts(whole).select("position", "column", "rows", "null_count").collect())
    assert got == want
    got = sorted(tuple(r) for r in counts.read_value_counts(spark, work_v).collect())
    want = sorted(tuple(r) for r in frequencies.value_counts(whole).select("column", "rank", "value", "count").collect())
    assert got == want
    assert ("a", 1, "z", 4) in got


def test_late_state_rows_still_update_a_run(spark, tmp_dir):
    root = os.path.join(tmp_dir, "zone")
    folder = os.path.join(root, "run_log.parquet")
    os.makedirs(folder)
    schema = "run_id string, state string, state_at timestamp, logged_at timestamp, s3_path string, detail string"
    def t(h):
        return dt.datetime(2026, 5, 3, h)

    write_part(spark, [("r", "STARTING", t(1), t(1), "s3://b/k.csv", None), ("r", "RUNNING", t(2), t(2), None, None)], schema, folder, "p1")
    work = os.path.join(tmp_dir, "w")
    runs.update_run_states(spark, root, work)
    assert runs.read_run_states(spark, work).first()["state"] == "RUNNING"
    # The terminal row arrives a day late, after an unrelated newer log row.
    write_part(spark, [("r", "SUCCEEDED", t(3), t(23), None, None)], schema, folder, "p2")
    runs.update_run_states(spark, root, work)
    (r,) = runs.read_run_states(spark, work).collect()
    assert (r["state"], r["is_open"], r["duration_seconds"]) == ("SUCCEEDED", False, 7200.0)
