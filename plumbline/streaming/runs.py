"""Current state of every profiling run, kept up to date from the state log as a stream.

The streaming aggregate holds each run's current row in the state store;
late rows update it like any other (no watermark drops them).  Every
micro-batch upserts the changed runs into the run-state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.plans.runs import finish_run_states, run_state_aggregates
from plumbline.session import scratch_path
from plumbline.sources import batches
from plumbline.sources.landing import RUN_LOG
from plumbline.streaming.common import run_until_caught_up, table_stream

RUN_STATE_SCHEMA = (
    "run_id string, s3_path string, state string, detail string, started_at timestamp, "
    "ended_at timestamp, is_open boolean, duration_seconds double"
)


def update_run_states(spark: SparkSession, root: str, workdir: str) -> None:
    """Fold new state-log files into the run states and upsert the changed runs."""
    table = f"{workdir}/runs"
    log = table_stream(spark, root, RUN_LOG)
    states = finish_run_states(log.groupBy("run_id").agg(*run_state_aggregates()))
    writer = states.writeStream.outputMode("update").foreachBatch(lambda b, i: batches.append_batch(b, table, i))
    run_until_caught_up(writer, f"{workdir}/checkpoint")


def stream_run_states(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Run states kept by a stream; the second pass resumes from the checkpoint."""
    workdir = workdir or scratch_path(spark, "run_state_stream")
    for _ in range(2):
        update_run_states(spark, root, workdir)
    return read_run_states(spark, workdir)


def read_run_states(spark: SparkSession, workdir: str) -> DataFrame:
    """The run-state table: each run's row from the newest batch that changed it."""
    stored = batches.read_batches(spark, f"{workdir}/runs", RUN_STATE_SCHEMA)
    cols = [c for c in stored.columns if c not in ("run_id", "batch")]
    newest = stored.groupBy("run_id").agg(F.max_by(F.struct(*cols), "batch").alias("s"))
    return newest.select("run_id", *[F.col(f"s.{c}").alias(c) for c in cols])
