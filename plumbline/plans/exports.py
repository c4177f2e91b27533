"""Quality metrics of every customer export version, each version profiled alone.

All jobs group by ``source_version`` inside the same passes the whole-table
metrics use: aggregates combine partially on the map side, so the daily
full export, which holds about a tenth of all rows, is split across tasks
like any other data; exact quantiles range-partition on (version, column,
value), which also splits a large version over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import frequencies, numeric, outliers, table
from plumbline.operators import joint_outliers as joint
from plumbline.operators.sampling import repeatable_sample
from plumbline.functions.text import utc_date
from plumbline.sources.landing import CUSTOMER_ROWS, ROW_IDENTITY, customer_rows, listing

KEYS = ["source_version"]
IDENTITY = ROW_IDENTITY[CUSTOMER_ROWS]


def _source_keys(df: DataFrame) -> DataFrame:
    return df.groupBy("source_version").agg(F.min("source_key").alias("source_key"))


def numeric_stats_by_export(spark: SparkSession, root: str) -> DataFrame:
    """Numeric statistics of every numeric column within each export version."""
    return numeric.numeric_stats(customer_rows(spark, root), keys=KEYS).select(
        "source_version", "position", "column", *numeric.STATS
    )


def text_stats_by_export(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every string column within each export version."""
    return frequencies.text_stats(customer_rows(spark, root), keys=KEYS).select(
        "source_version", "position", "column", *frequencies.TEXT_STATS
    )


def null_counts_by_export(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share of every column within each export version."""
    counts = table.null_counts(customer_rows(spark, root), keys=KEYS)
    return counts.select(
        "source_version",
        "position",
        "column",
        F.col("rows").cast("long").alias("rows"),
        "null_count",
        (F.col("null_count") / F.col("rows")).alias("null_share"),
    )


def duplicate_stats_by_export(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row duplicates within each export version, such as rows appended twice."""
    return table.duplicate_stats(customer_rows(spark, root), keys=KEYS, identity=IDENTITY)


def outlier_summary_by_export(spark: SparkSession, root: str) -> DataFrame:
    """Outliers of every numeric column against fences computed inside each export version."""
    return outliers.outlier_summary(customer_rows(spark, root), keys=KEYS).select(
        "source_version", "position", "column", "q1", "q3", "num_outliers", "min_outlier", "max_outlier"
    )


def value_counts_by_export(spark: SparkSession, root: str) -> DataFrame:
    """Top five values of every non-numeric column within each export version."""
    return frequencies.value_counts(customer_rows(spark, root), keys=KEYS, k=5).select(
        "source_version", "column", "rank", "value", "count"
    )


def table_summary_by_export(spark: SparkSession, root: str) -> DataFrame:
    """The report's summary section for each export version."""
    df = customer_rows(spark, root)
    summary = table.table_summary(df, keys=KEYS, identity=IDENTITY)
    return summary.join(_source_keys(df), KEYS).select(
        "source_version",
        "source_key",
        "rows",
        "columns",
        "total_duplicates",
        "duplicate_percentage",
        "total_missing_cells",
        "missing_percentage",
    )


def export_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Row positions missing from, or loaded more than once into, each export version.

    One grouping on (version, row_index) gives copies per position; the
    per-version totals follow.  Whole-row repeats are counted on the row
    identity (version, row_index), whose copies the table guarantees are exact.
    """
    df = customer_rows(spark, root)
    per_index = df.groupBy("source_version", "row_index").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("source_key").alias("_key")
    )
    per_version = per_index.groupBy("source_version").agg(
        F.min("_key").alias("source_key"),
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_indices"),
        F.max("row_index").cast("long").alias("max_index"),
        F.count_if(F.col("row_index") >= 1).cast("long").alias("_in_range"),
    )
    return per_version.select(
        "source_version",
        "source_key",
        "rows",
        "distinct_indices",
        "max_index",
        F.greatest(F.col("max_index") - F.col("_in_range"), F.lit(0)).cast("long").alias("missing_indices"),
        (F.col("rows") - F.col("distinct_indices")).alias("repeated_rows"),
        (F.col("rows") - F.col("distinct_indices")).alias("exact_repeats"),
    )


def export_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose email, country or credit limit disagree between export versions
    loaded on the same UTC day, a sign of loader mix-ups.

    A version's load day is the UTC date of its listing's modification time.
    E-mails compare after trimming and lower-casing, countries after trimming
    and upper-casing; NULLs do not count as values.  One grouping by
    (customer_id, day), combined on the map side; a group's sets hold at most
    one value for each export of the day.

    Columns: customer_id, day, versions, emails, countries, credit_limits
    (distinct values of each), and conflicting fields as text.
    """
    rows = customer_rows(spark, root)
    loaded = listing(spark, root).select(
        F.col("version_id").alias("source_version"), utc_date(F.col("last_modified")).alias("day")
    )
    keyed = rows.join(loaded, "source_version").select(
        "customer_id",
        "day",
        "source_version",
        F.lower(F.trim("email")).alias("email"),
        F.upper(F.trim("country")).alias("country"),
        (F.col("credit_limit") + F.lit(0.0)).alias("credit_limit"),  # -0.0 becomes 0.0
    )
    per_day = keyed.groupBy("customer_id", "day").agg(
        *[F.size(F.collect_set(c)).cast("long").alias(n) for c, n in (("source_version", "versions"), ("email", "emails"), ("country", "countries"), ("credit_limit", "credit_limits"))]
    )
    fields = F.concat_ws(
        ",",
        F.when(F.col("emails") > 1, F.lit("email")),
        F.when(F.col("countries") > 1, F.lit("country")),
        F.when(F.col("credit_limits") > 1, F.lit("credit_limit")),
    )
    return per_day.where(
        (F.col("versions") > 1) & ((F.col("emails") > 1) | (F.col("countries") > 1) | (F.col("credit_limits") > 1))
    ).select("customer_id", "day", "versions", "emails", "countries", "credit_limits", fields.alias("conflicting"))


def export_audit_sample(spark: SparkSession, root: str, n: int = 10, seed: int = 0) -> DataFrame:
    """A fair, repeatable sample of ``n`` records of every customer export, for checks by eye."""
    return repeatable_sample(customer_rows(spark, root), "source_version", ["row_index"], n, seed)


#: The 0.999 quantile of the chi-squared distribution with 4 degrees of freedom.
FAR = 18.467
MEASURES = ["customer_id", "credit_limit", "orders_count", "lifetime_value"]


def joint_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Customer records whose numbers are unusual in combination; ``normal_alone`` tells those where each number is within its column's fences."""
    rows = customer_rows(spark, root).select(*IDENTITY, *MEASURES)
    found = joint.joint_outliers(rows, MEASURES, IDENTITY, FAR)
    # One row per measure.
    fences = {r["column"]: (r["lower"], r["upper"]) for r in outliers.iqr_fences(rows.select(*MEASURES)).collect()}
    normal = F.lit(True)
    for name, (lower, upper) in fences.items():
        normal &= F.col(name).between(lower, upper)
    return found.select(*IDENTITY, "round", "distance", normal.alias("normal_alone"))
