"""The quality metrics of one table, shown on the customer export table.

Each job profiles the whole of ``customer_rows`` (every export version
together) and returns the metric in flat form, one row per column where
the metric is per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.columns import column_classes as classes_of
from plumbline.operators import frequencies, numeric, outliers, sketches, table
from plumbline.sources.landing import CUSTOMER_ROWS, ROW_IDENTITY, customer_rows

IDENTITY = ROW_IDENTITY[CUSTOMER_ROWS]


def _numeric(spark: SparkSession, root: str, metrics: list[str]) -> DataFrame:
    return numeric.numeric_stats(customer_rows(spark, root), metrics=metrics).select(
        "position", "column", *metrics
    )


def column_classes(spark: SparkSession, root: str) -> DataFrame:
    """Label every column of the customer table numeric, text or other; the label decides which metrics apply."""
    return classes_of(spark, customer_rows(spark, root))


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of the customer table."""
    return table.table_shape(customer_rows(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL cells of every column of the customer table, whatever its class."""
    return table.null_counts(customer_rows(spark, root)).select("position", "column", "null_count")


def numeric_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every numeric column of the customer table."""
    return _numeric(spark, root, ["mean"])


def numeric_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of every numeric column of the customer table."""
    return _numeric(spark, root, ["stddev"])


def numeric_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest value of every numeric column of the customer table."""
    return _numeric(spark, root, ["min", "max"])


def numeric_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of every numeric column: a value from the data, never interpolated."""
    return _numeric(spark, root, ["median"])


def numeric_skewness(spark: SparkSession, root: str) -> DataFrame:
    """Population skewness of every numeric column of the customer table."""
    return _numeric(spark, root, ["skew"])


def numeric_kurtosis(spark: SparkSession, root: str) -> DataFrame:
    """Population excess kurtosis of every numeric column of the customer table."""
    return _numeric(spark, root, ["kurtosis"])


def numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    """The report's statistics record for every numeric column of the customer table."""
    return _numeric(spark, root, list(numeric.STATS))


def text_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-NULL values of every string column."""
    return frequencies.text_stats(customer_rows(spark, root), metrics=["distinct_count"]).select(
        "position", "column", "distinct_count"
    )


def text_length_range(spark: SparkSession, root: str) -> DataFrame:
    """Shortest and longest value, in characters, of every string column."""
    return frequencies.text_stats(
        customer_rows(spark, root), metrics=["min_length", "max_length"]
    ).select("position", "column", "min_length", "max_length")


def text_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value of every string column; NULL competes and can win."""
    return frequencies.text_stats(customer_rows(spark, root), metrics=["most_occurred"]).select(
        "position", "column", "most_occurred"
    )


def text_stats(spark: SparkSession, root: str) -> DataFrame:
    """The report's statistics record for every string column of the customer table."""
    return frequencies.text_stats(customer_rows(spark, root)).select(
        "position", "column", *frequencies.TEXT_STATS
    )


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent values of every non-numeric column, NULL counted as a value."""
    return frequencies.value_counts(customer_rows(spark, root), k=5).select(
        "column", "rank", "value", "count"
    )


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of every numeric column and the outlier fences 1.5 IQR beyond them."""
    return outliers.iqr_fences(customer_rows(spark, root))


def iterated_iqr_trim(spark: SparkSession, root: str) -> DataFrame:
    """Robust fences: repeat IQR fencing on the remaining values until nothing is removed."""
    return outliers.iterated_trim(customer_rows(spark, root))


def outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and extremes of the values outside each numeric column's fences."""
    return outliers.outlier_summary(customer_rows(spark, root)).select(
        "position", "column", "num_outliers", "min_outlier", "max_outlier"
    )


def outlier_rows(spark: SparkSession, root: str, column: str = "credit_limit") -> DataFrame:
    """The customer rows whose credit limit lies outside its fences."""
    return outliers.outlier_rows(customer_rows(spark, root), column)


def duplicate_stats(spark: SparkSession, root: str) -> DataFrame:
    """Surplus copies of whole rows of the customer table and their share."""
    return table.duplicate_stats(customer_rows(spark, root), identity=IDENTITY).select(
        "total_duplicates", "duplicate_percentage"
    )


def missing_stats(spark: SparkSession, root: str) -> DataFrame:
    """NULL cells of the whole customer table and their share of all cells."""
    return table.missing_stats(customer_rows(spark, root))


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """The report's summary section for the customer table."""
    return table.table_summary(customer_rows(spark, root), identity=IDENTITY)


def sample_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Up to ten rows of the customer table, as the report shows them."""
    return table.sample_rows(customer_rows(spark, root), n)


def approx_numeric_median(spark: SparkSession, root: str) -> DataFrame:
    """Median of every numeric column from Spark's quantile sketch (rank error 1/10000)."""
    return numeric.numeric_stats(
        customer_rows(spark, root), metrics=["median"], exact=False, accuracy=10000
    ).select("position", "column", "median")


def approx_iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Quartile fences from Spark's quantile sketch at relative rank error 0.05."""
    return outliers.approx_iqr_fences(customer_rows(spark, root), relative_error=0.05).select(
        "position", "column", "q1", "q3", "lower", "upper"
    )


def approx_outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outlier counts and extremes against sketch fences at relative rank error 0.05."""
    return outliers.approx_outlier_summary(customer_rows(spark, root), relative_error=0.05).select(
        "position", "column", "lower", "upper", "num_outliers", "min_outlier", "max_outlier"
    )


def approx_text_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct count of every string column from HyperLogLog sketches."""
    return sketches.approx_distinct_counts(customer_rows(spark, root)).select(
        "position", "column", "distinct_estimate"
    )


def approx_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Top five values of every non-numeric column from a frequent-items sketch."""
    return sketches.approx_value_counts(customer_rows(spark, root), k=5).select(
        "column", "rank", "value", "count"
    )
