"""Object keys, paths and the admission rule of the arrival handler.

A file is admitted when its key ends in ``.csv`` (case matters) and its
body is not empty; the suffix test comes first.  Rejections carry status
400 and a reason, admissions status 200 and no reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_CSV = "not_csv"
EMPTY = "empty"
NO_RECORDS = "no_records"


def decode_key(key: Column) -> Column:
    """URL-decode an event's object key: ``+`` is a space and %XX are UTF-8 bytes."""
    return F.try_url_decode(key)


def s3_path(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def bucket_of(path: Column) -> Column:
    """The text between ``s3://`` and the next ``/``."""
    return F.regexp_extract(path, r"^s3://([^/]*)", 1)


def key_of(path: Column) -> Column:
    """The key part of an ``s3://bucket/key`` path."""
    return F.regexp_extract(path, r"^s3://[^/]*/(.*)$", 1)


def file_name(path: Column) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def feed_of_key(key: Column) -> Column:
    """The second ``/``-separated segment of a key: incoming/<feed>/..."""
    return F.split(key, "/", -1).getItem(1)


def rejection_reason(key: Column, length: Column) -> Column:
    return (
        F.when(~key.endswith(".csv"), F.lit(NOT_CSV))
        .when(length.isNull() | (length == 0), F.lit(EMPTY))
        .otherwise(F.lit(None).cast("string"))
    )


def status_code(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit(200)).otherwise(F.lit(400)).cast("int")


def hex_order(hex_text: Column) -> Column:
    """A sort key comparing hexadecimal text as a number, whatever its length."""
    digits = F.regexp_replace(F.upper(hex_text), "^0+", "")
    return F.struct(F.length(digits).alias("len"), digits.alias("digits"))


def run_id_for(*parts: Column) -> Column:
    """A stable run id derived from the identifying columns of what it runs on."""
    return F.concat(F.lit("jr_"), F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 48))
