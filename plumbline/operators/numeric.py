"""Numeric statistics of every numeric column.

Null count, mean, sample standard deviation, min, max, exact median and
population skewness and kurtosis, all rounded half up to one decimal.
Values are taken as double: NaN propagates into mean, moments and max,
and sorts above every number.

Plan: one wide aggregate computes the counts and moments of all numeric
columns together (map-side partial aggregation, so a hot group costs no
more than any other); the median comes from the rank operator, which narrows it down in three scans.
With ``exact=False`` the median is Spark's mergeable quantile sketch at
``accuracy`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.functions.columns import column, numeric_columns
from plumbline.functions.numbers import round_stat
from plumbline.operators.common import chunks, empty, join_on_keys, union_all
from plumbline.operators.ranks import POSITION, at_ranks, median_rank, numeric_long

STATS = ("null_count", "mean", "stddev", "min", "max", "median", "skew", "kurtosis")

_FIELDS = {
    "null_count": T.LongType(),
    "mean": T.DoubleType(),
    "stddev": T.DoubleType(),
    "min": T.DoubleType(),
    "max": T.DoubleType(),
    "median": T.DoubleType(),
    "skew": T.DoubleType(),
    "kurtosis": T.DoubleType(),
}


# Aggregation-buffer fields each statistic adds (Spark's central-moment
# aggregates keep n, mean and up to four moments; avg keeps sum and count).
_BUFFER_FIELDS = {"null_count": 1, "mean": 2, "stddev": 3, "min": 1, "max": 1, "skew": 4, "kurtosis": 5}


def _moment_aggs(x, i: int, metrics: Sequence[str]):
    out = []
    if "null_count" in metrics:
        out.append(F.count_if(x.isNull()).alias(f"null_count_{i}"))
    if "mean" in metrics:
        out.append(F.avg(x).alias(f"mean_{i}"))
    if "stddev" in metrics:
        out.append(F.stddev_samp(x).alias(f"stddev_{i}"))
    if "min" in metrics:
        out.append(F.min(x).alias(f"min_{i}"))
    if "max" in metrics:
        out.append(F.max(x).alias(f"max_{i}"))
    if "skew" in metrics:
        out.append(F.skewness(x).alias(f"skew_{i}"))
    if "kurtosis" in metrics:
        out.append(F.kurtosis(x).alias(f"kurtosis_{i}"))
    return out


def numeric_stats(
    df: DataFrame,
    keys: Sequence[str] = (),
    metrics: Sequence[str] = STATS,
    exact: bool = True,
    accuracy: int = 10000,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """One row per (group and) numeric column: keys..., position, column, metrics...

    ``metrics`` selects a subset, so a single-statistic query only builds the
    aggregates it needs.  Columns come in schema order of ``position``.
    ``ranked`` reuses medians found earlier (see ``order_statistics``).
    """
    keys = list(keys)
    metrics = [m for m in STATS if m in metrics]
    cols = numeric_columns(df)
    out_fields = [T.StructField("position", T.IntegerType()), T.StructField("column", T.StringType())]
    out_fields += [T.StructField(m, _FIELDS[m]) for m in metrics]
    if not cols:
        return empty(df, keys, out_fields)

    moment_metrics = [m for m in metrics if m != "median"]
    per_column_fields = sum(_BUFFER_FIELDS[m] for m in moment_metrics) + 1
    parts = []
    for part in chunks(cols, per_column_fields):
        aggs = [a for c in part for a in _moment_aggs(column(c.name).cast("double"), c.position, moment_metrics)]
        wide = df.groupBy(*[column(k) for k in keys]).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        per_column = F.array(
            *[
                F.struct(
                    F.lit(c.position).cast("int").alias("position"),
                    F.lit(c.name).alias("column"),
                    *[F.col(f"{m}_{c.position}").alias(m) for m in moment_metrics],
                )
                for c in part
            ]
        )
        parts.append(wide.select(*[column(k) for k in keys], F.inline(per_column)))
    long = union_all(parts)

    if "median" in metrics:
        if exact:
            if ranked is None:
                ranked = at_ranks(numeric_long(df, keys, cols), keys + [POSITION], {"median": median_rank}, few=not keys)
            medians = ranked.select(*[column(k) for k in keys], POSITION, "median")
        else:
            medians = approx_medians(df, keys, cols, accuracy)
        long = join_on_keys(long, medians, keys + [POSITION], "left")

    rounded = [
        F.col(m) if m == "null_count" else round_stat(F.col(m)).alias(m) for m in metrics
    ]
    return long.select(*[column(k) for k in keys], "position", "column", *rounded)


def approx_medians(df: DataFrame, keys: Sequence[str], cols, accuracy: int) -> DataFrame:
    """Median from Spark's quantile sketch, NaN ranked above every number.

    NaN is mapped to +Infinity (same place in the order) for the sketch; a
    result of +Infinity is NaN when the exact median rank falls among the NaNs.
    """
    aggs = []
    for c in cols:
        x = column(c.name).cast("double")
        mapped = F.when(F.isnan(x), F.lit(float("inf"))).otherwise(x)
        aggs += [
            F.percentile_approx(mapped, 0.5, accuracy).alias(f"m_{c.position}"),
            F.count(x).alias(f"n_{c.position}"),
            F.count_if(F.isnan(x)).alias(f"k_{c.position}"),
        ]
    agg = df.groupBy(*[column(k) for k in keys]).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c.position).cast("int").alias("position"),
                F.col(f"m_{c.position}").alias("m"),
                F.col(f"n_{c.position}").alias("n"),
                F.col(f"k_{c.position}").alias("k"),
            )
            for c in cols
        ]
    )
    long = agg.select(*[column(k) for k in keys], F.inline(rows))
    nan_median = (F.col("k") > 0) & (F.floor((F.col("n") + 1) / 2) > F.col("n") - F.col("k"))
    median = F.when(
        F.col("m") == F.lit(float("inf")),
        F.when(nan_median, F.lit(float("nan"))).otherwise(F.col("m")),
    ).otherwise(F.col("m"))
    return long.select(*[column(k) for k in keys], "position", median.alias("median"))
