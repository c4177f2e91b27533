"""Whole-table metrics: shape, NULL cells, whole-row duplicates and a sample.

Missing means SQL NULL only: NaN, empty strings and white space are values.
Duplicates are surplus copies of whole rows, with NULL equal to NULL and
NaN equal to NaN (Spark's grouping semantics); three equal rows add two.
Percentages are rounded to one decimal with exact halves to even and are
0 for an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import classify, column
from plumbline.functions.numbers import percent_of
from plumbline.operators.common import chunks, union_all


def table_shape(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """rows and columns (per group when keyed; columns counts the whole schema)."""
    return df.groupBy(*[column(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(*[column(k) for k in keys], "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def null_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (group and) column of the schema: keys..., rows, position, column, null_count.

    All columns are counted in one aggregate pass.
    """
    keys = list(keys)
    parts = []
    for part in chunks(classify(df.schema), 1):
        wide = df.groupBy(*[column(k) for k in keys]).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(column(c.name).isNull()).alias(f"n_{c.position}") for c in part],
        )
        per_column = F.array(
            *[
                F.struct(
                    F.lit(c.position).cast("int").alias("position"),
                    F.lit(c.name).alias("column"),
                    F.col(f"n_{c.position}").cast("long").alias("null_count"),
                )
                for c in part
            ]
        )
        parts.append(wide.select(*[column(k) for k in keys], "rows", F.inline(per_column)))
    return union_all(parts)


def missing_cells(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys..., rows, total_missing_cells: every column's NULL count, added up."""
    counts = null_counts(df, keys)
    return counts.groupBy(*[column(k) for k in keys]).agg(
        F.first("rows").cast("long").alias("rows"),
        F.sum("null_count").cast("long").alias("total_missing_cells"),
    )


def missing_stats(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys..., total_missing_cells, missing_percentage of rows x columns."""
    width = len(df.columns)
    m = missing_cells(df, keys)
    return m.select(
        *[column(k) for k in keys],
        F.col("total_missing_cells"),
        percent_of(F.col("total_missing_cells"), F.col("rows") * F.lit(width)).alias(
            "missing_percentage"
        ),
    )


def duplicate_counts(
    df: DataFrame, keys: Sequence[str] = (), identity: Sequence[str] | None = None
) -> DataFrame:
    """keys..., rows, total_duplicates.

    Rows are grouped on all their columns.  When the table guarantees that rows
    equal on ``identity`` columns are copies, grouping on those columns gives
    the same answer while shuffling far less data.
    """
    keys = list(keys)
    group_on = list(identity) if identity else list(df.columns)
    group_cols = keys + [c for c in group_on if c not in keys]
    copies = df.groupBy(*[column(c) for c in group_cols]).agg(F.count(F.lit(1)).alias("_copies"))
    out = copies.groupBy(*[column(k) for k in keys]).agg(
        F.sum("_copies").alias("rows"), F.sum(F.col("_copies") - 1).alias("total_duplicates")
    )
    return out.select(
        *[column(k) for k in keys],
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("total_duplicates"), F.lit(0)).cast("long").alias("total_duplicates"),
    )


def duplicate_stats(
    df: DataFrame, keys: Sequence[str] = (), identity: Sequence[str] | None = None
) -> DataFrame:
    """keys..., rows, total_duplicates, duplicate_percentage."""
    d = duplicate_counts(df, keys, identity)
    return d.select(
        *[column(k) for k in keys],
        "rows",
        "total_duplicates",
        percent_of(F.col("total_duplicates"), F.col("rows")).alias("duplicate_percentage"),
    )


def table_summary(
    df: DataFrame, keys: Sequence[str] = (), identity: Sequence[str] | None = None
) -> DataFrame:
    """keys..., rows, columns, total_duplicates, duplicate_percentage,
    total_missing_cells, missing_percentage.

    One shuffle: rows are grouped on all their columns (or on ``identity``),
    each group carrying its copy count and the NULL cells of one copy; the
    per-group totals follow from summing copies, surplus copies and
    copies x NULL cells.
    """
    keys = list(keys)
    width = len(df.columns)
    cols = classify(df.schema)
    nulls_in_row = sum(
        (column(c.name).isNull().cast("long") for c in cols), F.lit(0).cast("long")
    )
    group_on = list(identity) if identity else list(df.columns)
    group_cols = keys + [c for c in group_on if c not in keys]
    copies = df.groupBy(*[column(c) for c in group_cols]).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(nulls_in_row).alias("_nulls")
    )
    totals = copies.groupBy(*[column(k) for k in keys]).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("total_duplicates"),
        F.coalesce(F.sum(F.col("_copies") * F.col("_nulls")), F.lit(0)).cast("long").alias(
            "total_missing_cells"
        ),
    )
    return totals.select(
        *[column(k) for k in keys],
        "rows",
        F.lit(width).cast("int").alias("columns"),
        "total_duplicates",
        percent_of(F.col("total_duplicates"), F.col("rows")).alias("duplicate_percentage"),
        "total_missing_cells",
        percent_of(F.col("total_missing_cells"), F.col("rows") * F.lit(width)).alias(
            "missing_percentage"
        ),
    )


def sample_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` unchanged rows; a bare limit unless an order is asked for."""
    if order_by:
        return df.orderBy(*[column(c) for c in order_by]).limit(n)
    return df.limit(n)
