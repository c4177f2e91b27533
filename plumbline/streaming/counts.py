"""Running NULL counts and top values of a table that arrives as a stream.

State lives in Spark's checkpointed state store: the full count of every
(column, value) group, not only the current top five, so a value that
enters the top five late is counted in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import classify, column, non_numeric_columns
from plumbline.operators.frequencies import text_long
from plumbline.session import scratch_path
from plumbline.sources import batches
from plumbline.sources.landing import CUSTOMER_ROWS
from plumbline.streaming.common import run_until_caught_up, table_stream

NULL_COUNT_SCHEMA = "position int, column string, rows bigint, null_count bigint"
VALUE_COUNT_SCHEMA = "position int, column string, value string, count bigint"


def running_null_counts(stream: DataFrame) -> DataFrame:
    """A streaming global aggregate: row count and every column's NULL count."""
    cols = classify(stream.schema)
    return stream.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(column(c.name).isNull()).alias(f"n_{c.position}") for c in cols],
    )


def write_null_counts(cols, table: str):
    per_column = F.array(
        *[
            F.struct(
                F.lit(c.position).cast("int").alias("position"),
                F.lit(c.name).alias("column"),
                F.col(f"n_{c.position}").cast("long").alias("null_count"),
            )
            for c in cols
        ]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("rows").cast("long").alias("rows"), F.inline(per_column))
        batches.append_batch(rows.select("position", "column", "rows", "null_count"), table, batch_id)

    return write


def latest_batch(stored: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, the row written by the newest batch."""
    return stored.withColumn("_newest", F.max("batch").over(Window.partitionBy(*keys))).where(
        F.col("batch") == F.col("_newest")
    ).drop("_newest", "batch")


def update_null_counts(spark: SparkSession, root: str, workdir: str, table: str = CUSTOMER_ROWS) -> None:
    """Fold every new file of the table into the running NULL counts."""
    stream = table_stream(spark, root, table)
    cols = classify(stream.schema)
    writer = running_null_counts(stream).writeStream.outputMode("complete").foreachBatch(
        write_null_counts(cols, f"{workdir}/counts")
    )
    run_until_caught_up(writer, f"{workdir}/checkpoint")


def read_null_counts(spark: SparkSession, workdir: str) -> DataFrame:
    """position, column, rows, null_count as of the last processed batch."""
    return latest_batch(batches.read_batches(spark, f"{workdir}/counts", NULL_COUNT_SCHEMA), ["position"])


def stream_null_counts(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Running NULL counts of the customer table; the second pass resumes from the checkpoint."""
    workdir = workdir or scratch_path(spark, "null_count_stream")
    for _ in range(2):
        update_null_counts(spark, root, workdir)
    return read_null_counts(spark, workdir)


def running_value_counts(stream: DataFrame) -> DataFrame:
    """Streaming counts of every (column, value) group of the non-numeric columns."""
    cols = non_numeric_columns(stream)
    names = F.create_map(*[x for c in cols for x in (F.lit(c.position), F.lit(c.name))])
    return (
        text_long(stream, [], cols)
        .groupBy("position", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("position", names[F.col("position")].alias("column"), "value", "count")
    )


def stream_value_counts(spark: SparkSession, root: str, workdir: str | None = None, k: int = 5) -> DataFrame:
    """Top ``k`` values per non-numeric column over the stream so far.

    Each micro-batch appends the groups whose counts changed (update mode);
    the current count of a group is the one from its newest batch, and the
    ranking runs over those current counts.
    """
    workdir = workdir or scratch_path(spark, "value_count_stream")
    for _ in range(2):
        update_value_counts(spark, root, workdir)
    return read_value_counts(spark, workdir, k)


def update_value_counts(spark: SparkSession, root: str, workdir: str, table: str = CUSTOMER_ROWS) -> None:
    """Fold every new file of the table into the running (column, value) counts."""
    counts = f"{workdir}/counts"
    writer = running_value_counts(table_stream(spark, root, table)).writeStream.outputMode(
        "update"
    ).foreachBatch(lambda b, i: batches.append_batch(b, counts, i))
    run_until_caught_up(writer, f"{workdir}/checkpoint")


def read_value_counts(spark: SparkSession, workdir: str, k: int = 5) -> DataFrame:
    """column, rank, value, count: the top ``k`` over the current full counts."""
    stored = batches.read_batches(spark, f"{workdir}/counts", VALUE_COUNT_SCHEMA)
    current = stored.groupBy("position", "column", "value").agg(
        F.max_by("count", "batch").cast("long").alias("count")
    )
    w = Window.partitionBy("position").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return current.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "column", F.col("rank").cast("int").alias("rank"), "value", "count"
    )
