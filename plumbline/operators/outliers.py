"""Interquartile-range fences and outliers.

Quartiles skip NULL and NaN: q_p is the smallest value v with at least
p * n values <= v.  Fences lie ``multiplier`` interquartile ranges beyond
q1 and q3 and are not rounded.  A value is an outlier when strictly below
the lower fence or strictly above the upper one; NaN counts as above and
NULL never counts.  Outlier extremes are rounded half up to one decimal.

Exact quartiles come from the rank operator.  Outliers are then counted in one more scan;
without keys the few fences are broadcast to it, so no values are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.functions.columns import column, numeric_columns
from plumbline.functions.numbers import round_stat
from plumbline.operators.common import empty, join_on_keys
from plumbline.operators.ranks import (
    CUM,
    N,
    N_NAN,
    POSITION,
    VALUE,
    WEIGHT,
    RankedValues,
    at_ranks,
    ceil_fraction,
    median_rank,
    numeric_long,
)

FENCE_FIELDS = [
    T.StructField("position", T.IntegerType()),
    T.StructField("column", T.StringType()),
    T.StructField("q1", T.DoubleType()),
    T.StructField("q3", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
]


def _names(cols):
    return F.create_map(*[x for c in cols for x in (F.lit(c.position), F.lit(c.name))])


def _with_fences(q: DataFrame, multiplier: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower", F.col("q1") - F.lit(multiplier) * iqr).withColumn(
        "upper", F.col("q3") + F.lit(multiplier) * iqr
    )


QUARTILES = {"q1": ceil_fraction(1, 4), "q3": ceil_fraction(3, 4)}


def order_statistics(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys..., position, n, n_nan, q1, q3, median of every numeric column, found together."""
    keys = list(keys)
    values = numeric_long(df, keys, numeric_columns(df))
    return at_ranks(values, keys + [POSITION], QUARTILES | {"median": median_rank}, few=not keys)


def iqr_fences(
    df: DataFrame, keys: Sequence[str] = (), multiplier: float = 1.5, ranked: DataFrame | None = None
) -> DataFrame:
    """keys..., position, column, q1, q3, lower, upper: exact quartile fences.

    ``ranked`` reuses quartiles found earlier (see ``order_statistics``).
    """
    keys = list(keys)
    cols = numeric_columns(df)
    if not cols:
        return empty(df, keys, FENCE_FIELDS)
    if ranked is None:
        ranked = at_ranks(numeric_long(df, keys, cols), keys + [POSITION], QUARTILES, few=not keys)
    return _with_fences(ranked.where(F.col("q1").isNotNull()), multiplier).select(
        *[column(k) for k in keys],
        POSITION,
        _names(cols)[F.col(POSITION)].alias("column"),
        "q1",
        "q3",
        "lower",
        "upper",
    )


def approx_iqr_fences(
    df: DataFrame, keys: Sequence[str] = (), multiplier: float = 1.5, relative_error: float = 0.05
) -> DataFrame:
    """Fences from Spark's mergeable quantile sketch at the given relative rank error.

    Memory per group and column is bounded by the sketch, not by the data.
    """
    keys = list(keys)
    cols = numeric_columns(df)
    if not cols:
        return empty(df, keys, FENCE_FIELDS)
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = []
    for c in cols:
        x = column(c.name).cast("double")
        kept = F.when(~F.isnan(x), x)
        aggs.append(F.percentile_approx(kept, [0.25, 0.75], accuracy).alias(f"q_{c.position}"))
    agg = df.groupBy(*[column(k) for k in keys]).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c.position).cast("int").alias("position"),
                F.lit(c.name).alias("column"),
                F.col(f"q_{c.position}")[0].alias("q1"),
                F.col(f"q_{c.position}")[1].alias("q3"),
            )
            for c in cols
        ]
    )
    long = agg.select(*[column(k) for k in keys], F.inline(rows)).where(F.col("q1").isNotNull())
    return _with_fences(long, multiplier).select(
        *[column(k) for k in keys], "position", "column", "q1", "q3", "lower", "upper"
    )


def _is_outlier(v, lower, upper):
    # Spark orders NaN above every number, so ``v > upper`` already holds for NaN.
    return (v < lower) | (v > upper)


def outlier_summary_from(values: DataFrame, fences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count and extremes of outliers, from values (keys..., position, value)."""
    keys = list(keys)
    v = F.col(VALUE)
    joined = join_on_keys(values, fences, keys + [POSITION])
    out = _is_outlier(v, F.col("lower"), F.col("upper"))
    agg = joined.groupBy(*[column(k) for k in keys], POSITION).agg(
        F.first("column").alias("column"),
        F.first("q1").alias("q1"),
        F.first("q3").alias("q3"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
        F.count_if(out).alias("num_outliers"),
        F.min(F.when(out, v)).alias("min_outlier"),
        F.max(F.when(out, v)).alias("max_outlier"),
    )
    return agg.where(F.col("num_outliers") > 0).select(
        *[column(k) for k in keys],
        POSITION,
        "column",
        "q1",
        "q3",
        "lower",
        "upper",
        "num_outliers",
        round_stat(F.col("min_outlier")).alias("min_outlier"),
        round_stat(F.col("max_outlier")).alias("max_outlier"),
    )


def outlier_summary(
    df: DataFrame,
    keys: Sequence[str] = (),
    multiplier: float = 1.5,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """keys..., position, column, q1, q3, lower, upper, num_outliers, min_outlier, max_outlier.

    Only columns with at least one outlier appear.
    """
    keys = list(keys)
    cols = numeric_columns(df)
    fields = FENCE_FIELDS + [
        T.StructField("num_outliers", T.LongType()),
        T.StructField("min_outlier", T.DoubleType()),
        T.StructField("max_outlier", T.DoubleType()),
    ]
    if not cols:
        return empty(df, keys, fields)
    fences = iqr_fences(df, keys, multiplier, ranked)
    if not keys:
        # Without keys the fences have one row per numeric column of the schema.
        fences = F.broadcast(fences)
    return outlier_summary_from(numeric_long(df, keys, cols), fences, keys)


def approx_outlier_summary(
    df: DataFrame, keys: Sequence[str] = (), multiplier: float = 1.5, relative_error: float = 0.05
) -> DataFrame:
    """Outliers against sketch fences; counts and extremes are exact given the fences.

    The fences table has one row per column (and group); for the ungrouped
    case it is a handful of rows and is broadcast.
    """
    keys = list(keys)
    cols = numeric_columns(df)
    if not cols:
        return empty(df, keys, FENCE_FIELDS + [
            T.StructField("num_outliers", T.LongType()),
            T.StructField("min_outlier", T.DoubleType()),
            T.StructField("max_outlier", T.DoubleType()),
        ])
    fences = approx_iqr_fences(df, keys, multiplier, relative_error)
    values = numeric_long(df, keys, cols)
    if not keys:
        # Without keys the fences have one row per numeric column of the schema;
        # grouped fences grow with the groups and are left to adaptive execution.
        fences = F.broadcast(fences)
    return outlier_summary_from(values, fences, keys)


def fences_of_column(df: DataFrame, name: str, multiplier: float = 1.5) -> tuple[float, float] | None:
    """Exact fences of one numeric column, fetched as two numbers (None without quartiles)."""
    sub = df.select(column(name))
    row = iqr_fences(sub, (), multiplier).select("lower", "upper").first()
    if row is None or row["lower"] is None:
        return None
    return float(row["lower"]), float(row["upper"])


def outlier_rows(df: DataFrame, name: str, multiplier: float = 1.5) -> DataFrame:
    """Input rows whose ``name`` value lies strictly outside its exact fences.

    The two fences are brought back as literals, so the filter is pushed into
    the scan (row groups outside the range are skipped) and every copy of a
    qualifying row is kept.
    """
    fences = fences_of_column(df, name, multiplier)
    if fences is None:
        return df.limit(0)
    lower, upper = fences
    x = column(name).cast("double")
    return df.where(_is_outlier(x, F.lit(lower), F.lit(upper)))


def iterated_trim(df: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Repeat IQR fencing on the values that remain until a round removes nothing.

    The values that survive every round form one contiguous stretch of each
    column's sorted values, so a round needs only rank arithmetic on the
    pinned cumulative-count table: the remaining values are the ranks
    (a, b], a quartile is the value at rank a + ceil(p * (b - a)), and the new
    bounds are the cumulative counts below the lower fence and up to the
    upper fence.  A round is two scans of that table (one row per distinct
    value) with per-column conditions as literals: a filter returning the two
    quartile rows of each column, then one aggregate of the new bounds.  Only
    per-column numbers travel to the driver.

    Output: position, column, rounds, q1, q3, lower, upper, kept, removed.
    """
    cols = numeric_columns(df)
    fields = [
        T.StructField("position", T.IntegerType()),
        T.StructField("column", T.StringType()),
        T.StructField("rounds", T.IntegerType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("kept", T.LongType()),
        T.StructField("removed", T.LongType()),
    ]
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], T.StructType(fields))
    ranked = RankedValues(numeric_long(df, [], cols), [POSITION])
    # The ranks derive from pinned partitions, so a recomputed partition gives the
    # same rows; the table is held in memory while the rounds run.
    table = ranked.table.where(~F.isnan(F.col(VALUE))).select(POSITION, VALUE, WEIGHT, CUM, N, N_NAN)
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state, totals = _trim_rounds(table, multiplier)
    finally:
        table.unpersist()
    names = {c.position: c.name for c in cols}
    rows = [
        (p, names[p], s[2], s[3], s[4], s[5], s[6], s[1] - s[0], totals[p] - (s[1] - s[0]))
        for p, s in sorted(state.items())
    ]
    return spark.createDataFrame(rows, T.StructType(fields))


def _trim_rounds(table: DataFrame, multiplier: float):
    """Run trimming rounds over a pinned (position, value, cnt, cum, n, n_nan) table."""
    totals = {
        r[POSITION]: int(r[N] - r[N_NAN])
        for r in table.groupBy(POSITION).agg(F.first(N).alias(N), F.first(N_NAN).alias(N_NAN)).collect()
    }
    pos, cum, w, v = F.col(POSITION), F.col(CUM), F.col(WEIGHT), F.col(VALUE)
    # per position: [a, b, rounds, q1, q3, lower, upper, done]
    state = {p: [0, m, 0, None, None, None, None, False] for p, m in totals.items() if m > 0}
    # Every round removes a value of each active column or ends it, so the loop ends.
    while active := {p: s for p, s in state.items() if not s[7]}:
        targets = {}
        for p, s in active.items():
            m = s[1] - s[0]
            targets[p] = (s[0] + (m + 3) // 4, s[0] + (3 * m + 3) // 4)
        hit = None
        for p, (r1, r3) in targets.items():
            at = (pos == p) & (((cum - w < r1) & (r1 <= cum)) | ((cum - w < r3) & (r3 <= cum)))
            hit = at if hit is None else hit | at
        found = {}
        for r in table.where(hit).select(POSITION, VALUE, WEIGHT, CUM).collect():
            r1, r3 = targets[r[POSITION]]
            got = found.setdefault(r[POSITION], [None, None])
            if r[CUM] - r[WEIGHT] < r1 <= r[CUM]:
                got[0] = r[VALUE]
            if r[CUM] - r[WEIGHT] < r3 <= r[CUM]:
                got[1] = r[VALUE]
        fences = {}
        for p, (q1, q3) in found.items():
            iqr = q3 - q1
            fences[p] = (q1, q3, q1 - multiplier * iqr, q3 + multiplier * iqr)
        aggs = []
        for p, (_, _, lower, upper) in fences.items():
            aggs.append(F.coalesce(F.max(F.when((pos == p) & (v < F.lit(lower)), cum)), F.lit(0)).alias(f"below_{p}"))
            aggs.append(F.coalesce(F.max(F.when((pos == p) & (v <= F.lit(upper)), cum)), F.lit(0)).alias(f"upto_{p}"))
        bounds = table.agg(*aggs).first()
        for p, (q1, q3, lower, upper) in fences.items():
            s = state[p]
            a = max(s[0], int(bounds[f"below_{p}"]))
            b = min(s[1], int(bounds[f"upto_{p}"]))
            s[3], s[4], s[5], s[6] = q1, q3, lower, upper
            if a == s[0] and b == s[1]:
                s[7] = True
            else:
                s[0], s[1] = a, b
                s[2] += 1
    return state, totals
