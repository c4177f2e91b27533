"""Rewriting stored reports that strict JSON readers refuse."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.session import pin, scratch_path
from plumbline.sources import batches, report_store
from plumbline.sources.landing import STORED_REPORTS, read_table

#: A string, which stays, or a bare token that JSON doesn't have.
TOKENS = re.compile(r'"(?:[^"\\]|\\.)*"|-?Infinity|NaN', re.DOTALL)


def strict_json(body: str | None) -> tuple[str, int] | None:
    """``body`` with its bare NaN and infinity tokens as strings, and their number; None if it isn't one JSON object.

    Nothing else changes, not even the spelling of numbers.
    """
    bare: list[str] = []
    try:
        found = json.loads(body or "", parse_constant=bare.append, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    return TOKENS.sub(lambda m: m[0] if m[0].startswith('"') else f'"{m[0]}"', body), len(bare)


def _repaired(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        found = [strict_json(body) for body in part["body"]]
        part["repaired_values"] = pd.array([f and f[1] for f in found], dtype="Int64")
        yield part.assign(body=[f and f[0] for f in found])


def repair_stored_reports(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write every stored report as one plain file of strict JSON, ``<bucket>/<report_key>`` below ``output_root``.

    Returns the files read back.  The keys of reports that can't be read are stored under
    ``<output_root>-unreadable`` with their bodies.  A second run replaces the same files.
    """
    output_root = (output_root or scratch_path(spark, "repaired-reports")).rstrip("/")
    reports = read_table(spark, root, STORED_REPORTS).dropDuplicates(["report_key"]).select(F.concat_ws("/", "bucket", "report_key").alias("path"), "report_key", "run_id", "body")
    repaired = pin(reports.mapInPandas(_repaired, "path string, report_key string, run_id string, body string, repaired_values bigint"))
    readable = repaired.where("body is not null")
    report_store.write_files(readable, output_root)
    unreadable = repaired.where("body is null").select("report_key")
    batches.append_batch(reports.join(unreadable, "report_key").select("report_key", "body"), f"{output_root}-unreadable", 0)
    return report_store.read_files(readable.select("path", "run_id", "repaired_values"), output_root)
