"""Checks across landed files and exports, against a plain reading of the same tables."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from urllib.parse import unquote_plus

import pytest

from plumbline.operators.sampling import repeatable_sample
from plumbline.plans import arrivals, exports
from plumbline.sources.landing import listing, read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def files(spark, root):
    """version -> (last modified, header line, other lines) of admitted files with text, in order of arrival."""
    lines = defaultdict(list)
    for r in read_table(spark, root, "inbox_lines").collect():
        lines[r["version_id"]].append((r["line_no"], r["line"]))
    out = {}
    for r in sorted(listing(spark, root).collect(), key=lambda r: (r["last_modified"], r["version_id"])):
        text = "".join(line + "\n" for _, line in sorted(lines.get(r["version_id"], [])))
        kept = [x for x in re.split(r"\r\n|\r|\n", text) if x.strip()]
        if r["object_key"].endswith(".csv") and r["size"] and kept:
            out[r["version_id"]] = (kept[0].removeprefix("﻿"), kept[1:])
    return out


def is_time(text, kinds):
    try:
        return [kind.fromisoformat(text) for kind in kinds] != []
    except ValueError:
        return False


def test_missed_arrivals(spark, root):
    named, keys = set(), set()
    for r in read_table(spark, root, "inbox_events").collect():
        try:
            records = json.loads(r["body"]).get("Records") or []
        except (ValueError, AttributeError):
            continue
        for record in records:
            if (record.get("eventName") or "").startswith("ObjectCreated:"):
                stored = record["s3"]["object"]
                named.add(stored["versionId"]) if stored.get("versionId") else keys.add((record["s3"]["bucket"]["name"], unquote_plus(stored["key"])))
    accepted = [r for r in listing(spark, root).collect() if r["object_key"].endswith(".csv") and r["size"]]
    wanted = {r["version_id"]: r["size"] for r in accepted if r["version_id"] not in named and (r["bucket"], r["object_key"]) not in keys}
    assert {r["version_id"]: r["length"] for r in arrivals.missed_arrivals(spark, root).collect()} == wanted


def test_audit_sample(spark, root):
    table = read_table(spark, root, "customer_rows")
    drawn = exports.export_audit_sample(spark, root).collect()
    sizes = {r[0]: r[1] for r in table.select("source_version", "row_index").distinct().groupBy("source_version").count().collect()}
    assert Counter(r["source_version"] for r in drawn) == {v: min(10, n) for v, n in sizes.items()}
    again = repeatable_sample(table.unionByName(table.limit(50)).repartition(7), "source_version", ["row_index"], 10).collect()
    assert sorted(map(str, again)) == sorted(map(str, drawn))


def test_every_row_is_drawn_equally_often(spark):
    table, times = spark.range(40).selectExpr("'g' as g", "id"), Counter()
    draws = [repeatable_sample(table, "g", ["id"], 10, seed) for seed in range(100)]
    for part in range(0, 100, 25):
        union = draws[part]
        for draw in draws[part + 1 : part + 25]:
            union = union.unionByName(draw)
        times.update(r["id"] for r in union.collect())
    # 25 draws are expected for each row; six standard deviations are about 26.
    assert len(times) == 40 and sum((n - 25) ** 2 / 25 for n in times.values()) < 75
