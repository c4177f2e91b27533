"""Watch a landing folder and profile every admitted file as it arrives.

Each micro-batch compares the folder's listing with the table of files handled before,
by path, length and modification time.  New files are judged by name and length only;
the admitted ones are profiled, each with its own inferred schema, and one JSON report
per file is stored under ``output_root/metrics/run_id=<id>/``, outside the watched folder.
A file that can't be profiled is recorded with its error and never stops the others.

The decisions of a batch are stored under its batch id.  A replayed batch gets the same run
ids (a hash of path, length and modification time), so it rewrites the same reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.plans.landed_files import FILES_AT_ONCE, LandedFile, admitted_files, profile_files
from plumbline.session import pin
from plumbline.sources import batches
from plumbline.sources.folder_listing import FORMAT, register
from plumbline.streaming.common import run_until_caught_up

RESULT_SCHEMA = (
    "path string, length bigint, status_code int, reason string, run_id string, "
    "report_written boolean, modification_time timestamp, error string"
)
IDENTITY = ["path", "length", "modification_time"]


def handle_listing(spark: SparkSession, output_root: str, results: str, parallel: int, files_at_once: int):
    """Profile what a listing has that no earlier batch handled, ``files_at_once`` after another until none is left."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        handled = batches.read_batches(spark, results, RESULT_SCHEMA).where(F.col("batch") != batch_id)
        judged = pin(admitted_files(batch.join(handled.select(*IDENTITY), IDENTITY, "left_anti")))
        if judged.isEmpty():
            return
        outcomes: list[tuple[str, str | None]] = []
        held: list[LandedFile] = []
        # The iterator brings one partition of the list at a time to the driver.
        for r in judged.where("status_code = 200").select("path", "length", "run_id").toLocalIterator():
            held.append(LandedFile(r["path"], r["length"], r["run_id"]))
            if len(held) == files_at_once:
                outcomes += profile_files(spark, held, output_root, parallel)
                held = []
        outcomes += profile_files(spark, held, output_root, parallel)
        errors = spark.createDataFrame(outcomes, "run_id string, error string")
        out = judged.join(errors, "run_id", "left").select(
            "path",
            "length",
            "status_code",
            "reason",
            "run_id",
            ((F.col("status_code") == 200) & F.col("error").isNull()).alias("report_written"),
            "modification_time",
            "error",
        )
        batches.append_batch(out, results, batch_id)

    return handle


def watch_folder(
    spark: SparkSession,
    inbox: str,
    output_root: str,
    workdir: str,
    files_at_once: int = FILES_AT_ONCE,
    parallel: int = 8,
) -> None:
    """Profile every file of ``inbox`` that was not handled before, then stop."""
    register(spark)
    writer = spark.readStream.format(FORMAT).option("path", inbox).load().writeStream.foreachBatch(
        handle_listing(spark, output_root, f"{workdir}/results", parallel, files_at_once)
    )
    run_until_caught_up(writer, f"{workdir}/checkpoint")


def arrival_results(spark: SparkSession, workdir: str) -> DataFrame:
    """The latest decision for each path: length, status_code, reason, run_id, report_written, error."""
    stored = batches.read_batches(spark, f"{workdir}/results", RESULT_SCHEMA)
    cols = ["length", "status_code", "reason", "run_id", "report_written", "error"]
    latest = stored.groupBy("path").agg(F.max_by(F.struct(*cols), F.struct("batch", "modification_time")).alias("r"))
    return latest.select("path", *[F.col(f"r.{c}").alias(c) for c in cols])
