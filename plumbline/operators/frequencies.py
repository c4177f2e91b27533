"""Frequency-based metrics: text statistics and top values.

Non-numeric columns are turned into text (see ``value_text``), unpivoted
to (keys..., position, value) and counted once per distinct value, with
NULL as a group of its own.  That one frequency table, pre-aggregated on
the map side so a value holding a third of the table is a single row,
yields the distinct count, the length range, the mode and the top values.

Ties rank by count descending, then by value in code-point order (Spark
compares strings as UTF-8 bytes, which is code-point order), NULL last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.functions.columns import ColumnInfo, column, non_numeric_columns, text_columns
from plumbline.functions.text import value_text
from plumbline.operators.common import chunks, empty, join_on_keys, skeleton, union_all

TEXT_STATS = ("null_count", "distinct_count", "min_length", "max_length", "most_occurred")
#: The most scans that the columns of a table are spread over (see ``text_long``).
SCANS = 16


def text_long(df: DataFrame, keys: Sequence[str], cols: Sequence[ColumnInfo]) -> DataFrame:
    """Unpivot columns to (keys..., position, value string); NULLs are kept.

    Columns are spread over up to ``SCANS`` scans, each of which reads only its own columns from a
    columnar source.  A task that counts values before the shuffle then holds those of a few columns, not of all.
    """
    size = max(1, -(-len(cols) // SCANS))
    return union_all([_unpivoted(df, keys, part) for part in chunks(cols, 1, size)])


def _unpivoted(df: DataFrame, keys: Sequence[str], cols: Sequence[ColumnInfo]) -> DataFrame:
    wide = df.select(
        *[column(k) for k in keys],
        *[value_text(column(c.name), df.schema[c.name].dataType).alias(str(c.position)) for c in cols],
    )
    long = wide.unpivot([column(k) for k in keys], [str(c.position) for c in cols], "_pos", "value")
    return long.select(
        *[column(k) for k in keys], F.col("_pos").cast("int").alias("position"), F.col("value")
    )


def frequency_table(df: DataFrame, keys: Sequence[str], cols: Sequence[ColumnInfo]) -> DataFrame:
    """(keys..., position, value, count) for every distinct value of every column, NULL included."""
    long = text_long(df, keys, cols)
    return long.groupBy(*[column(k) for k in keys], "position", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def mode_order():
    """Sort key making the most frequent value the minimum: count desc, non-NULL first, value asc."""
    return F.struct(
        (-F.col("count")).alias("c"), F.col("value").isNull().alias("z"), F.col("value").alias("v")
    )


def text_stats(
    df: DataFrame,
    keys: Sequence[str] = (),
    metrics: Sequence[str] = TEXT_STATS,
    freq: DataFrame | None = None,
) -> DataFrame:
    """One row per (group and) string column: keys..., position, column, metrics...

    An empty table still gives one row per string column, with zero counts and
    NULL lengths and mode.  ``freq`` reuses a frequency table of ``df`` that
    covers at least its string columns (for example the one behind the top
    values), so both read the same shuffle.
    """
    keys = list(keys)
    metrics = [m for m in TEXT_STATS if m in metrics]
    cols = text_columns(df)
    fields = {
        "null_count": T.LongType(),
        "distinct_count": T.LongType(),
        "min_length": T.IntegerType(),
        "max_length": T.IntegerType(),
        "most_occurred": T.StringType(),
    }
    out_fields = [T.StructField("position", T.IntegerType()), T.StructField("column", T.StringType())]
    out_fields += [T.StructField(m, fields[m]) for m in metrics]
    if not cols:
        return empty(df, keys, out_fields)

    if not set(metrics) - {"null_count", "min_length", "max_length"}:
        return _text_sizes(df, keys, cols, metrics)
    if freq is None:
        freq = frequency_table(df, keys, cols)
    else:
        freq = freq.where(F.col("position").isin([c.position for c in cols]))
    aggs = {
        "null_count": F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
        "distinct_count": F.count("value").alias("distinct_count"),
        "min_length": F.min(F.length("value")).alias("min_length"),
        "max_length": F.max(F.length("value")).alias("max_length"),
        "most_occurred": F.min_by(F.col("value"), mode_order()).alias("most_occurred"),
    }
    stats = freq.groupBy(*[column(k) for k in keys], "position").agg(*[aggs[m] for m in metrics])
    base = skeleton(df, keys, cols)
    joined = join_on_keys(base, stats, keys + ["position"], "left")
    outs = []
    for m in metrics:
        if m in ("null_count", "distinct_count"):
            outs.append(F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m))
        else:
            outs.append(F.col(m))
    return joined.select(*[column(k) for k in keys], "position", "column", *outs)


def _text_sizes(df: DataFrame, keys: Sequence[str], cols: Sequence[ColumnInfo], metrics: Sequence[str]) -> DataFrame:
    """NULL counts and length ranges in one aggregate over the rows; no value leaves its task."""
    made = {
        "null_count": lambda x: F.count_if(x.isNull()),
        "min_length": lambda x: F.min(F.length(x)),
        "max_length": lambda x: F.max(F.length(x)),
    }
    parts = []
    for part in chunks(cols, len(metrics)):
        wide = df.groupBy(*[column(k) for k in keys]).agg(*[made[m](column(c.name)).alias(f"{m}_{c.position}") for c in part for m in metrics])
        rows = [F.struct(F.lit(c.position).cast("int").alias("position"), F.lit(c.name).alias("column"), *[F.col(f"{m}_{c.position}").alias(m) for m in metrics]) for c in part]
        parts.append(wide.select(*[column(k) for k in keys], F.inline(F.array(*rows))))
    return union_all(parts)


def value_counts(df: DataFrame, keys: Sequence[str] = (), k: int = 5) -> DataFrame:
    """Top ``k`` values with counts of every non-numeric column: keys..., column, rank, value, count.

    The ranking is a window limited to ``k`` rows per column; Spark applies the
    limit before the shuffle as well (WindowGroupLimit), so each column's
    group reaches its final task already cut to ``k`` rows per partition.
    """
    keys = list(keys)
    cols = non_numeric_columns(df)
    out_fields = [
        T.StructField("position", T.IntegerType()),
        T.StructField("column", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
    if not cols:
        return empty(df, keys, out_fields)
    freq = frequency_table(df, keys, cols)
    return top_values(freq, keys, cols, k)


def top_values(freq: DataFrame, keys: Sequence[str], cols: Sequence[ColumnInfo], k: int) -> DataFrame:
    """Rank a frequency table (keys..., position, value, count) and keep the top ``k``."""
    names = F.create_map(*[x for c in cols for x in (F.lit(c.position), F.lit(c.name))])
    w = Window.partitionBy(*[column(x) for x in keys], "position").orderBy(
        F.col("count").desc(), F.col("value").asc_nulls_last()
    )
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        *[column(x) for x in keys],
        "position",
        names[F.col("position")].alias("column"),
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("count").cast("long").alias("count"),
    )
