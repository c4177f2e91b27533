"""The landing zone's tables.

``root`` is a folder holding one Parquet table per name (a file or a
folder of files).  Columns are pruned and filters pushed into the scan
by Spark, so readers return the whole table and callers select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INBOX_OBJECTS = "inbox_objects"
INBOX_EVENTS = "inbox_events"
INBOX_LINES = "inbox_lines"
CUSTOMER_ROWS = "customer_rows"
RUN_LOG = "run_log"
STORED_REPORTS = "stored_reports"

ZONE_TABLES = (INBOX_OBJECTS, INBOX_EVENTS, INBOX_LINES, CUSTOMER_ROWS, RUN_LOG, STORED_REPORTS)

# Columns that identify a row of each table: rows equal on them are exact copies
# (a listing row per object version, a delivery per message and attempt, a line
# per version and line number, an exported record per version and position, a
# stored report per key).  Grouping on them finds whole-row copies cheaply.
ROW_IDENTITY = {
    INBOX_OBJECTS: ("version_id",),
    INBOX_EVENTS: ("message_id", "attempt"),
    INBOX_LINES: ("version_id", "line_no"),
    CUSTOMER_ROWS: ("source_version", "row_index"),
    STORED_REPORTS: ("report_key",),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def listing(spark: SparkSession, root: str) -> DataFrame:
    """The object listing with repeated listing rows counted once (one row per version)."""
    return read_table(spark, root, INBOX_OBJECTS).dropDuplicates(["version_id"])


def customer_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUSTOMER_ROWS)
