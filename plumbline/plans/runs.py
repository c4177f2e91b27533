"""Profiling runs from the scheduler's state log.

The log repeats rows, logs terminal states twice, misses RUNNING rows and
records some rows hours or days late.  A run's current row is the one with
the greatest ``state_at``, ties going to the greatest ``logged_at``, so late
rows still count and repeated rows change nothing.  Every job is one
aggregate keyed by run id (partially combined before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import paths
from plumbline.functions.text import seconds_between, utc_date, utc_iso
from plumbline.sources.landing import RUN_LOG, listing, read_table

FINAL_STATES = ("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED")
RESTARTABLE_STATES = ("STARTING", "RUNNING", "STOPPING", "STOPPED")


def current_row_order() -> Column:
    return F.struct("state_at", "logged_at", "state", "detail")


def run_state_aggregates() -> list[Column]:
    """Aggregates giving a run's current row, input path and start time."""
    return [
        F.max_by(F.struct("state", "detail", "state_at"), current_row_order()).alias("_current"),
        F.max("s3_path").alias("s3_path"),
        F.min(F.when(F.col("state") == "STARTING", F.col("state_at"))).alias("started_at"),
    ]


def finish_run_states(agg: DataFrame) -> DataFrame:
    """run_id, s3_path, state, detail, started_at, ended_at, is_open, duration_seconds."""
    state = F.col("_current.state")
    ended = F.when(state.isin(*FINAL_STATES), F.col("_current.state_at"))
    return agg.select(
        "run_id",
        "s3_path",
        state.alias("state"),
        F.col("_current.detail").alias("detail"),
        "started_at",
        ended.alias("ended_at"),
    ).select(
        "*",
        F.col("ended_at").isNull().alias("is_open"),
        seconds_between(F.col("ended_at"), F.col("started_at")).alias("duration_seconds"),
    )


def latest_states(log: DataFrame) -> DataFrame:
    return finish_run_states(log.groupBy("run_id").agg(*run_state_aggregates()))


def run_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every profiling run despite repeated, late and missing log rows."""
    return latest_states(read_table(spark, root, RUN_LOG))


def run_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Profiling runs per start day and final state, with their mean duration."""
    runs = latest_states(read_table(spark, root, RUN_LOG)).where(F.col("started_at").isNotNull())
    return runs.groupBy(utc_date(F.col("started_at")).alias("day"), "state").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.avg("duration_seconds").alias("mean_duration_seconds"),
    )


def runs_to_restart(spark: SparkSession, root: str) -> DataFrame:
    """Runs left open or stopped, and whether their input is still in the listing."""
    log = read_table(spark, root, RUN_LOG)
    runs = log.groupBy("run_id").agg(
        F.max_by(F.struct("state", "state_at"), current_row_order()).alias("_current"),
        F.max("s3_path").alias("s3_path"),
    ).where(F.col("_current.state").isin(*RESTARTABLE_STATES))
    listed = (
        listing(spark, root)
        .select(paths.s3_path(F.col("bucket"), F.col("object_key")).alias("s3_path"))
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    return runs.join(listed, "s3_path", "left").select(
        "run_id",
        "s3_path",
        F.col("_current.state").alias("state"),
        F.col("_current.state_at").alias("state_at"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("input_listed"),
    )


def not_yet_succeeded(listed: DataFrame, log: DataFrame) -> DataFrame:
    """Admitted listed versions whose path has no SUCCEEDED run.

    Columns: version_id, bucket, object_key, path, size, last_modified,
    prior_runs (distinct runs of the path) and last_state (state of the
    path's latest log row, NULL without runs).
    """
    run_paths = (
        log.where((F.col("state") == "STARTING") & F.col("s3_path").isNotNull())
        .select("run_id", F.col("s3_path").alias("path"))
        .distinct()
    )
    per_path = (
        log.join(run_paths, "run_id")
        .groupBy("path")
        .agg(
            F.max(F.col("state") == "SUCCEEDED").alias("_succeeded"),
            F.count_distinct("run_id").cast("long").alias("prior_runs"),
            F.max_by("state", current_row_order()).alias("last_state"),
        )
    )
    admitted = listed.where(F.col("object_key").endswith(".csv") & (F.col("size") > 0)).select(
        "version_id",
        "bucket",
        "object_key",
        paths.s3_path(F.col("bucket"), F.col("object_key")).alias("path"),
        "size",
        "last_modified",
    )
    joined = admitted.join(per_path, "path", "left")
    return joined.where(~F.coalesce(F.col("_succeeded"), F.lit(False))).select(
        "version_id",
        "bucket",
        "object_key",
        "path",
        "size",
        "last_modified",
        F.coalesce(F.col("prior_runs"), F.lit(0)).cast("long").alias("prior_runs"),
        "last_state",
    )


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Admitted stored files with no succeeded run of their path: the work to resume."""
    todo = not_yet_succeeded(listing(spark, root), read_table(spark, root, RUN_LOG))
    return todo.select("version_id", "path", "size", "last_modified", "prior_runs", "last_state")


def job_info(spark: SparkSession, root: str) -> DataFrame:
    """The report's job_info section for every run with an input path.

    processed_at is the UTC time the query runs, one value for all runs.
    """
    runs = (
        read_table(spark, root, RUN_LOG)
        .where(F.col("s3_path").isNotNull())
        .groupBy("run_id")
        .agg(F.min("s3_path").alias("s3_path"))
    )
    return runs.select(
        "run_id",
        paths.file_name(F.col("s3_path")).alias("file_name"),
        paths.bucket_of(F.col("s3_path")).alias("bucket"),
        "s3_path",
        utc_iso(F.current_timestamp()).alias("processed_at"),
    )


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per landed feed: when its last admitted file arrived, when a run of the feed last
    succeeded, and how many admitted files still wait for a successful profile.

    A feed is the second segment of an ``incoming/<feed>/...`` key.  Columns:
    feed, admitted_files, last_arrival, profiled_files, waiting_files,
    oldest_waiting, last_profiled, hours_behind (last arrival minus last success).
    """
    log = read_table(spark, root, RUN_LOG)
    listed = listing(spark, root).where(F.col("object_key").startswith("incoming/"))
    waiting = not_yet_succeeded(listed, log).select("version_id", F.lit(True).alias("_waiting"))
    admitted = listed.where(F.col("object_key").endswith(".csv") & (F.col("size") > 0))
    per_feed = (
        admitted.join(waiting, "version_id", "left")
        .groupBy(paths.feed_of_key(F.col("object_key")).alias("feed"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("admitted_files"),
            F.max("last_modified").alias("last_arrival"),
            F.count_if(F.col("_waiting").isNull()).cast("long").alias("profiled_files"),
            F.count_if(F.col("_waiting")).cast("long").alias("waiting_files"),
            F.min(F.when(F.col("_waiting"), F.col("last_modified"))).alias("oldest_waiting"),
        )
    )
    run_feeds = (
        log.where((F.col("state") == "STARTING") & F.col("s3_path").isNotNull())
        .select("run_id", paths.feed_of_key(paths.key_of(F.col("s3_path"))).alias("feed"))
        .distinct()
    )
    succeeded = (
        log.where(F.col("state") == "SUCCEEDED")
        .join(run_feeds, "run_id")
        .groupBy("feed")
        .agg(F.max("state_at").alias("last_profiled"))
    )
    joined = per_feed.join(succeeded, "feed", "full")
    return joined.select(
        "feed",
        F.coalesce(F.col("admitted_files"), F.lit(0)).cast("long").alias("admitted_files"),
        "last_arrival",
        F.coalesce(F.col("profiled_files"), F.lit(0)).cast("long").alias("profiled_files"),
        F.coalesce(F.col("waiting_files"), F.lit(0)).cast("long").alias("waiting_files"),
        "oldest_waiting",
        "last_profiled",
        (seconds_between(F.col("last_arrival"), F.col("last_profiled")) / F.lit(3600.0)).alias("hours_behind"),
    )
