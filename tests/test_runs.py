"""Run states from a made-up scheduler log with late, repeated and missing rows."""

import datetime as dt

from plumbline.plans.runs import latest_states


def t(h, m=0):
    return dt.datetime(2026, 5, 3, h, m)


def test_latest_state_survives_late_and_repeated_rows(spark):
    log = spark.createDataFrame(
        [
            ("r1", "STARTING", t(1), t(1), "s3://b/k.csv", None),
            ("r1", "RUNNING", t(1, 5), t(1, 5), None, None),
            ("r1", "SUCCEEDED", t(1, 20), t(9), None, None),  # logged hours late
            ("r1", "SUCCEEDED", t(1, 20), t(9), None, None),  # repeated
            ("r2", "STARTING", t(2), t(2), "s3://b/j.csv", None),  # never finished, no RUNNING
            ("r3", "RUNNING", t(3), t(3), None, None),
            ("r3", "FAILED", t(3, 1), t(3, 2), None, "boom"),
        ],
        "run_id string, state string, state_at timestamp, logged_at timestamp, s3_path string, detail string",
    )
    got = {r["run_id"]: r for r in latest_states(log).collect()}
    assert got["r1"]["state"] == "SUCCEEDED" and got["r1"]["duration_seconds"] == 1200.0
    assert got["r1"]["is_open"] is False
    assert got["r2"]["state"] == "STARTING" and got["r2"]["is_open"] is True
    assert got["r3"]["started_at"] is None and got["r3"]["duration_seconds"] is None
    assert got["r3"]["detail"] == "boom"


def test_feed_freshness_counts_waiting_files(spark, tmp_dir):
    from plumbline.plans.runs import feed_freshness

    listing = spark.createDataFrame(
        [
            ("v1", "b", "incoming/meter/a.csv", 10, t(1)),
            ("v2", "b", "incoming/meter/b.csv", 10, t(5)),
            ("v3", "b", "incoming/meter/c.txt", 10, t(6)),
            ("v4", "b", "incoming/survey/d.csv", 0, t(7)),
        ],
        "version_id string, bucket string, object_key string, size bigint, last_modified timestamp",
    )
    log = spark.createDataFrame(
        [
            ("r1", "STARTING", t(2), t(2), "s3://b/incoming/meter/a.csv", None),
            ("r1", "SUCCEEDED", t(3), t(3), None, None),
        ],
        "run_id string, state string, state_at timestamp, logged_at timestamp, s3_path string, detail string",
    )
    listing.write.parquet(f"{tmp_dir}/inbox_objects.parquet")
    log.write.parquet(f"{tmp_dir}/run_log.parquet")
    got = {r["feed"]: r for r in feed_freshness(spark, tmp_dir).collect()}
    meter = got["meter"]
    assert (meter["admitted_files"], meter["profiled_files"], meter["waiting_files"]) == (2, 1, 1)
    assert meter["oldest_waiting"] == t(5) and meter["last_profiled"] == t(3)
    assert meter["hours_behind"] == 2.0
    assert "survey" not in got
