"""The quality report: six data sections in one row, plus job details.

Sections (in the report's key order): numeric_stats, text_stats,
summary, sample, outliers, value_counts, and job_info when stamped.
Each section is one global aggregate over a bounded number of rows (one
per column, or at most ten sample rows); the sections are combined as
scalar subqueries of the summary row, so the report is one row with no
join.  An empty section is an empty array or map, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions import paths
from plumbline.functions.numbers import percent_of
from plumbline.functions.text import utc_iso
from plumbline.functions.columns import column, non_numeric_columns, numeric_columns
from plumbline.operators import frequencies, numeric, outliers, table
from plumbline.session import pin, scratch_path
from plumbline.sources import report_store
from plumbline.sources.landing import (
    CUSTOMER_ROWS,
    INBOX_OBJECTS,
    ROW_IDENTITY,
    customer_rows,
    read_table,
    table_path,
)


def _ordered(rows: DataFrame, fields: list[str], name: str, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per group holding ``rows`` as an array of structs in position order."""
    entry = F.struct(F.col("position"), F.struct(*fields).alias("e"))
    return rows.groupBy(*map(column, keys)).agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["e"]).alias(name)
    )


def _top_values(counts: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per group holding the top values by column name."""
    by = [column(k) for k in keys]
    per_column = counts.groupBy(*by, "position", "column").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", F.struct("value", "count").alias("e")))),
            lambda x: x["e"],
        ).alias("top")
    )
    return per_column.groupBy(*by).agg(
        F.map_from_entries(
            F.transform(
                F.sort_array(F.collect_list(F.struct("position", "column", "top"))),
                lambda x: F.struct(x["column"].alias("key"), x["top"].alias("value")),
            )
        ).alias("value_counts")
    )


def profile_report(
    df: DataFrame,
    identity: list[str] | tuple[str, ...] | None = None,
    sample_size: int = 10,
    top_k: int = 5,
    multiplier: float = 1.5,
    sketch_accuracy: int | None = None,
) -> DataFrame:
    """The six data sections of the quality report for any table, as one row.

    Quantiles (median, quartile fences) are exact by default; they are found
    together, once, and kept as one row per column.  ``sketch_accuracy`` switches to Spark's mergeable quantile
    sketch at relative rank error 1 / accuracy, in bounded memory per column.
    """
    num_cols = numeric_columns(df)
    sketch = sketch_accuracy is not None
    ranked = pin(outliers.order_statistics(df)) if num_cols and not sketch else None
    ns = numeric.numeric_stats(
        df, ranked=ranked, exact=not sketch, accuracy=sketch_accuracy or 10000
    )
    other_cols = non_numeric_columns(df)
    freq = frequencies.frequency_table(df, [], other_cols) if other_cols else None
    ts = frequencies.text_stats(df, freq=freq)
    if sketch:
        out = outliers.approx_outlier_summary(df, multiplier=multiplier, relative_error=1.0 / sketch_accuracy)
    else:
        out = outliers.outlier_summary(df, multiplier=multiplier, ranked=ranked)
    vc = frequencies.top_values(freq, [], other_cols, top_k) if other_cols else frequencies.value_counts(df, k=top_k)
    summary = table.table_summary(df, identity=identity)

    numeric_section = _ordered(ns, ["column", *numeric.STATS], "numeric_stats")
    text_section = _ordered(ts, ["column", *frequencies.TEXT_STATS], "text_stats")
    outlier_section = _ordered(out, ["column", "num_outliers", "min_outlier", "max_outlier"], "outliers")
    value_section = _top_values(vc)
    sample_section = table.sample_rows(df, sample_size).agg(
        F.collect_list(F.struct(*[column(c) for c in df.columns])).alias("sample")
    )
    summary_col = F.struct(
        F.col("rows"),
        F.col("columns"),
        F.struct("total_duplicates", "duplicate_percentage").alias("duplicates"),
        F.struct("total_missing_cells", "missing_percentage").alias("missing"),
    )
    return summary.select(
        numeric_section.scalar().alias("numeric_stats"),
        text_section.scalar().alias("text_stats"),
        summary_col.alias("summary"),
        sample_section.scalar().alias("sample"),
        outlier_section.scalar().alias("outliers"),
        value_section.scalar().alias("value_counts"),
    )


def profile_reports(df: DataFrame, key: str, sample_size: int = 10, top_k: int = 5) -> DataFrame:
    """The six data sections of ``profile_report`` for each group of ``df``, from shared scans: key, sections...

    ``key`` is a text column, the last one of ``df``, and no part of the reports.  The number of
    Spark jobs doesn't depend on the number of groups.
    """
    data, width = [c for c in df.columns if c != key], len(df.columns) - 1
    cols = [c for c in non_numeric_columns(df) if c.name != key]
    ranked = pin(outliers.order_statistics(df, [key])) if numeric_columns(df) else None
    freq = frequencies.frequency_table(df, [key], cols) if cols else None
    counts = frequencies.top_values(freq, [key], cols, top_k) if cols else frequencies.value_counts(df, [key], top_k).where("column is null")
    texts = frequencies.text_stats(df, [key], freq=freq).where(F.col("position") <= width)
    order = Window.partitionBy(column(key)).orderBy("place")
    first = df.select(column(key), F.struct(*map(column, data)).alias("row"), F.monotonically_increasing_id().alias("place"))
    sample = first.withColumn("position", F.row_number().over(order)).where(F.col("position") <= sample_size)
    sections = [
        _ordered(numeric.numeric_stats(df, [key], ranked=ranked), ["column", *numeric.STATS], "numeric_stats", [key]),
        _ordered(texts, ["column", *frequencies.TEXT_STATS], "text_stats", [key]),
        _ordered(sample, ["row"], "sample", [key]).select(column(key), F.transform("sample", lambda x: x["row"]).alias("sample")),
        _ordered(outliers.outlier_summary(df, [key], ranked=ranked), ["column", "num_outliers", "min_outlier", "max_outlier"], "outliers", [key]),
        _top_values(counts, [key]),
    ]
    missing = percent_of(F.col("total_missing_cells"), F.col("rows") * width)
    report = table.table_summary(df, [key]).select(
        column(key),
        F.struct(
            "rows",
            F.lit(width).alias("columns"),
            F.struct("total_duplicates", "duplicate_percentage").alias("duplicates"),
            F.struct("total_missing_cells", missing.alias("missing_percentage")).alias("missing"),
        ).alias("summary"),
    )
    for section in sections:
        name, kind = section.columns[-1], section.schema[-1].dataType
        nothing = F.create_map() if name == "value_counts" else F.array()
        report = report.join(section, key, "left").withColumn(name, F.coalesce(name, nothing.cast(kind)))
    return report


def job_info_section(path: Column, run_id: Column, processed_at: Column | None = None) -> Column:
    """run_id, file_name (last path segment), s3_path and processed_at (UTC ISO text)."""
    stamp = processed_at if processed_at is not None else utc_iso(F.current_timestamp())
    return F.struct(
        run_id.alias("run_id"),
        paths.file_name(path).alias("file_name"),
        path.alias("s3_path"),
        stamp.alias("processed_at"),
    )


def stamp_report(report: DataFrame, path: str, run_id: str | None = None) -> DataFrame:
    """Add run_id and the job_info section to a report row."""
    rid = F.lit(run_id) if run_id else paths.run_id_for(F.lit(path))
    return report.select("*", rid.alias("run_id")).withColumn(
        "job_info", job_info_section(F.lit(path), F.col("run_id"))
    )


def profile_report_of_listing(spark: SparkSession, root: str) -> DataFrame:
    """The report sections for the object listing, repeated listing rows included."""
    return profile_report(read_table(spark, root, INBOX_OBJECTS), identity=list(ROW_IDENTITY[INBOX_OBJECTS]))


def profile_customer_table(spark: SparkSession, root: str) -> DataFrame:
    """The report sections for the whole customer export table."""
    return profile_report(customer_rows(spark, root), identity=list(ROW_IDENTITY[CUSTOMER_ROWS]))


def report_json_sink(spark: SparkSession, root: str, output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Profile the customer table, store the report as one JSON document under
    ``output_root/metrics/run_id=<id>/`` and return the stored documents read back."""
    output_root = output_root or scratch_path(spark, "reports")
    stamped = stamp_report(profile_customer_table(spark, root), table_path(root, CUSTOMER_ROWS), run_id)
    report_store.write_reports(stamped, output_root)
    return report_store.read_reports(spark, output_root)
