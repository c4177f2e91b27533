"""Exact order statistics without gathering or sorting a column.

``at_ranks`` finds the values at given ranks by narrowing down.  A quantile sketch
gives each wanted rank a bracket of values; the next scan counts exactly how many
values lie below the bracket and sketches those inside; the last scan groups
only the values in the second, much smaller bracket and picks the rank by running counts.
No scan shuffles the values themselves, so a column of any size costs three passes.
The exact counts also confirm each bracket: one that missed its rank is opened
to all values instead.

``RankedValues`` keeps the running counts of all distinct values, for algorithms that
walk all ranks.

NaN sorts above every number (Spark's order) and NULLs are dropped before ranking; the
number of NaN values is known per group, so callers can rank with or without them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnInfo, column
from plumbline.operators.common import join_on_keys
from plumbline.session import pin

VALUE = "value"
WEIGHT = "cnt"
CUM = "cum"
N = "n"
N_NAN = "n_nan"
POSITION = "position"

#: Parts into which a sketch divides the values, and the sketch's accuracy (rank error 1 in so many).
CELLS = 1000
SKETCH_ACCURACY = 10_000


def numeric_long(df: DataFrame, keys: Sequence[str], cols: Sequence[ColumnInfo]) -> DataFrame:
    """Unpivot numeric columns to rows (keys..., position, value double), NULLs dropped.

    ``cols`` must not be empty.
    """
    wide = df.select(
        *[column(k) for k in keys],
        *[column(c.name).cast("double").alias(str(c.position)) for c in cols],
    )
    long = wide.unpivot([column(k) for k in keys], [str(c.position) for c in cols], "_pos", VALUE)
    return long.where(F.col(VALUE).isNotNull()).select(
        *[column(k) for k in keys], F.col("_pos").cast("int").alias(POSITION), F.col(VALUE)
    )


def frequencies(values: DataFrame, keys: Sequence[str], value: str = VALUE) -> DataFrame:
    """(keys..., value, cnt): how many rows hold each distinct value per group."""
    return values.groupBy(*[column(k) for k in keys], F.col(value)).agg(
        F.count(F.lit(1)).alias(WEIGHT)
    )


class RankedValues:
    """Cumulative counts of the distinct values of each group, in value order.

    ``table`` has columns keys..., value, cnt, cum, n, n_nan where ``cum``
    counts the group's values <= this value, ``n`` all its non-NULL values
    and ``n_nan`` its NaN values.
    """

    def __init__(self, values: DataFrame, keys: Sequence[str], value: str = VALUE):
        self.keys = list(keys)
        self.value = value
        freq = frequencies(values, self.keys, value)
        order = [column(k) for k in self.keys] + [F.col(value)]
        parts = freq.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
        # The range partitioning is sampled at run time; pin it so the partition
        # totals and the running sums below see the same assignment of rows.
        parts = pin(parts)
        per_part = parts.groupBy("_pid", *[column(k) for k in self.keys]).agg(
            F.sum(WEIGHT).alias("_pw"),
            F.sum(F.when(F.isnan(F.col(value)), F.col(WEIGHT)).otherwise(F.lit(0))).alias("_pnan"),
        )
        by_group = Window.partitionBy(*[column(k) for k in self.keys])
        offsets = per_part.select(
            "_pid",
            *[column(k) for k in self.keys],
            "_pw",
            F.coalesce(
                F.sum("_pw").over(
                    by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_offset"),
            F.sum("_pw").over(by_group).alias(N),
            F.sum("_pnan").over(by_group).alias(N_NAN),
        )
        running = Window.partitionBy("_pid", *[column(k) for k in self.keys]).orderBy(
            F.col(value)
        ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        self.table = (
            join_on_keys(parts, offsets, ["_pid", *self.keys])
            .withColumn(CUM, F.col("_offset") + F.sum(WEIGHT).over(running))
            .drop("_offset", "_pw")
        )


def _brackets(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Limits between which each rank's value lies, from a sketch of the values (``cells``).

    One cell to either side is added, ten times what the sketch may be wrong by.
    """
    at = F.floor((F.col("_left") - 0.5) / F.col("_m") * CELLS).cast("int")
    low = F.when(at < 1, F.lit(float("-inf"))).otherwise(F.try_element_at("_cells", at))
    high = F.when(at + 3 > CELLS, F.lit(float("inf"))).otherwise(F.try_element_at("_cells", at + 3))
    return ranked.select(*[column(k) for k in keys], N, N_NAN, "_name", "_rank", F.coalesce(low, F.lit(float("-inf"))).alias("_low"), F.coalesce(high, F.lit(float("inf"))).alias("_high"))


def at_ranks(values: DataFrame, keys: Sequence[str], targets: dict[str, Callable[[Column, Column], Column]], few: bool = False, value: str = VALUE) -> DataFrame:
    """One row per group with, for each target, the value at a 1-based rank: keys..., n, n_nan, targets...

    ``targets`` maps an output name to a function of (n, n_nan) giving the rank; a NULL or
    out-of-range rank gives NULL, and a group whose every rank is NULL has no row.
    ``few`` says that the groups are bounded by the schema, not by the data, so that
    their brackets can be broadcast.
    """
    keys = list(keys)
    by, v = [column(k) for k in keys], F.col(value)
    seat = F.when(F.isnan(v), F.lit(float("inf"))).otherwise(v)  # the sketch takes no NaN
    steps = [i / CELLS for i in range(CELLS + 1)]
    values = values.where(v.isNotNull())
    small = F.broadcast if few else (lambda df: df)
    totals = values.groupBy(*by).agg(F.count(v).alias(N), F.count_if(F.isnan(v)).alias(N_NAN), F.percentile_approx(seat, steps, SKETCH_ACCURACY).alias("_cells"))
    wanted = F.array(*[F.struct(F.lit(name).alias("_name"), rank(F.col(N), F.col(N_NAN)).cast("long").alias("_rank")) for name, rank in targets.items()])
    ranked = totals.select(*by, N, N_NAN, F.col(N).alias("_m"), "_cells", F.inline(wanted)).where(F.col("_rank").between(1, F.col(N)))
    first = _brackets(ranked.withColumn("_left", F.col("_rank")), keys)

    within = seat.between(F.col("_low"), F.col("_high"))
    counted = join_on_keys(values, small(first), keys).groupBy(*by, N, N_NAN, "_name", "_rank").agg(
        F.count_if(seat < F.col("_low")).alias("_below"), F.count_if(within).alias("_m"), F.percentile_approx(F.when(within, seat), steps, SKETCH_ACCURACY).alias("_cells")
    )
    left = F.col("_rank") - F.col("_below")
    held = left.between(1, F.col("_m"))
    second = _brackets(counted.withColumns({"_left": left, "_cells": F.when(held, F.col("_cells"))}), keys)

    marked = join_on_keys(values, small(second), keys).where(seat <= F.col("_high"))
    groups = [*by, N, N_NAN, "_name", "_rank"]
    weights = marked.groupBy(*groups, F.when(within, v).alias(value)).agg(F.count(F.lit(1)).alias(WEIGHT))
    upto = F.sum(WEIGHT).over(Window.partitionBy(*by, "_name").orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = weights.withColumn(CUM, upto).where((F.col(CUM) - F.col(WEIGHT) < F.col("_rank")) & (F.col("_rank") <= F.col(CUM)))
    return picked.groupBy(*by).agg(F.first(N).alias(N), F.first(N_NAN).alias(N_NAN), *[F.max(F.when(F.col("_name") == name, v)).alias(name) for name in targets])


def ceil_fraction(p_num: int, p_den: int) -> Callable[[Column, Column], Column]:
    """Rank ceil(p * m) over the non-NaN values, p = p_num / p_den, in integer arithmetic."""

    def rank(n: Column, n_nan: Column) -> Column:
        m = n - n_nan
        return F.when(m > 0, F.floor((m * p_num + (p_den - 1)) / p_den).cast("long"))

    return rank


def median_rank(n: Column, n_nan: Column) -> Column:
    """Rank ceil(n / 2) over all non-NULL values, NaN sorted last."""
    return F.when(n > 0, F.floor((n + 1) / 2).cast("long"))
