"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.functions.columns import ColumnInfo, column


def key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def empty(df: DataFrame, keys: Sequence[str], fields: Sequence[T.StructField]) -> DataFrame:
    """A typed empty result, for a table without columns of the needed class."""
    schema = T.StructType(key_fields(df, keys) + list(fields))
    return df.sparkSession.createDataFrame([], schema)


def column_rows(cols: Sequence[ColumnInfo]) -> Column:
    """An array of (position, column) structs, to expand one row into one row per column."""
    return F.array(
        *[
            F.struct(F.lit(c.position).cast("int").alias("position"), F.lit(c.name).alias("column"))
            for c in cols
        ]
    )


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count per group; with no keys, exactly one row even for an empty table."""
    return df.groupBy(*[column(k) for k in keys]).agg(F.count(F.lit(1)).alias("rows"))


def skeleton(df: DataFrame, keys: Sequence[str], cols: Sequence[ColumnInfo]) -> DataFrame:
    """One row per group and column: keys..., rows, position, column."""
    return group_counts(df, keys).select(
        *[column(k) for k in keys], "rows", F.inline(column_rows(cols))
    )



# Whole-stage code generation is switched off for an operator whose output has
# more than ``spark.sql.codegen.maxFields`` (100) fields, and a partial
# aggregate's output is its aggregation buffer.  Wide aggregates are therefore
# split into column chunks whose buffers stay below this budget; each chunk
# reads only its own columns from a columnar source.
MAX_BUFFER_FIELDS = 90


def chunks(items: Sequence, per_item_fields: int, budget: int = MAX_BUFFER_FIELDS) -> list[list]:
    size = max(1, budget // max(1, per_item_fields))
    items = list(items)
    return [items[i : i + size] for i in range(0, len(items), size)] or [[]]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def join_on_keys(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns of the same names where NULL matches NULL (a NULL group is a group).

    The result keeps the left side's key columns once, like ``join(on=[...])``.
    """
    cols = list(cols)
    renamed = {c: f"__key_{i}" for i, c in enumerate(cols)}
    right = right.select(
        *[column(c).alias(renamed[c]) for c in cols], *[column(c) for c in right.columns if c not in cols]
    )
    cond = [left[f"`{c}`"].eqNullSafe(right[renamed[c]]) for c in cols]
    out = left.join(right, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*renamed.values())
