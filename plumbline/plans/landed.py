"""Checks of landed files' raw text, before they are profiled.

``inbox_lines`` holds each stored ``incoming/`` object as one row per line.
The jobs aggregate per file; a file's lines are first reduced to a few
counts per (file, field count), so a very large file never meets one task
as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import paths
from plumbline.sources.landing import INBOX_LINES, listing, read_table

BOM = "\ufeff"  # byte-order mark


def strip_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a leading byte-order mark from line 1."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def field_count(line: Column) -> Column:
    """1 + the commas outside double-quoted spans; quote state restarts on each line.

    Closed quoted spans are removed, then anything after an unclosed quote.
    """
    unquoted = F.regexp_replace(F.regexp_replace(line, '"[^"]*"', ""), '(?s)".*$', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def ragged_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw-text checks of each landed file: lines, blanks, CRLF, byte-order mark, ragged rows."""
    lines = read_table(spark, root, INBOX_LINES)
    text = strip_line(F.col("line"), F.col("line_no"))
    shaped = lines.select(
        "version_id",
        "line_no",
        text.alias("text"),
        F.col("line").endswith("\r").alias("crlf"),
        ((F.col("line_no") == 1) & F.col("line").startswith(BOM)).alias("bom"),
    ).select(
        "version_id",
        "line_no",
        "crlf",
        "bom",
        F.length("text").alias("chars"),
        (F.length("text") == 0).alias("blank"),
        field_count(F.col("text")).alias("fields"),
    )
    per_shape = shaped.groupBy("version_id", "fields").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & (F.col("line_no") > 1)).alias("body_lines"),
        F.max("chars").alias("max_line_chars"),
        F.max(F.col("crlf").cast("int")).alias("crlf"),
        F.max(F.col("bom").cast("int")).alias("bom"),
    )
    headers = shaped.where(F.col("line_no") == 1).groupBy("version_id").agg(
        F.min("fields").alias("header_fields")
    )
    joined = per_shape.join(headers, "version_id", "left")
    return joined.groupBy("version_id").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("blank_lines").cast("long").alias("blank_lines"),
        F.first("header_fields").cast("int").alias("header_fields"),
        F.sum(
            F.when(F.col("fields") != F.col("header_fields"), F.col("body_lines")).otherwise(F.lit(0))
        ).cast("long").alias("ragged_lines"),
        F.max("max_line_chars").cast("int").alias("max_line_chars"),
        (F.max("crlf") == 1).alias("crlf"),
        (F.max("bom") == 1).alias("bom"),
    )


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header lines per feed, with the files using each and when they appeared."""
    lines = read_table(spark, root, INBOX_LINES)
    header = lines.where(F.col("line_no") == 1).select(
        "version_id", strip_line(F.col("line"), F.col("line_no")).alias("header")
    ).dropDuplicates(["version_id"])
    listed = listing(spark, root).select(
        "version_id", paths.feed_of_key(F.col("object_key")).alias("feed"), "last_modified"
    )
    return header.join(listed, "version_id").groupBy("feed", "header").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.min("last_modified").alias("first_seen"),
        F.max("last_modified").alias("last_seen"),
    )
