"""Jobs over the landing zone as a whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import column_rules, table
from plumbline.sources.landing import ROW_IDENTITY, ZONE_TABLES, read_table


def table_summary_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """The report's summary section for each of the six landing-zone tables, in one job.

    Each table's summary is one grouping pass over that table; the six
    one-row results are unioned.
    """
    parts = [
        table.table_summary(read_table(spark, root, name), identity=ROW_IDENTITY.get(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ZONE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """All smallest sets of columns that identify a row, for each of the six landing-zone tables."""
    found = [(name, key) for name in ZONE_TABLES for key in column_rules.candidate_keys(read_table(spark, root, name))]
    return spark.createDataFrame(found, "table_name string, key_columns string")
