"""Strict JSON reports in plain files, from made-up report bodies."""

import json
import os

import pytest

from plumbline.plans.repair import repair_stored_reports, strict_json


@pytest.mark.parametrize(
    "body, want",
    [
        ('{"a": NaN, "b": [-Infinity, Infinity], "c": null}', ('{"a": "NaN", "b": ["-Infinity", "Infinity"], "c": null}', 3)),
        (r'{"a": "NaN \" NaN", "NaN": 1.50}', (r'{"a": "NaN \" NaN", "NaN": 1.50}', 0)),
        (r'{"a\\": NaN}', (r'{"a\\": "NaN"}', 1)),
        ('{"n": ' + "9" * 5000 + "}", ('{"n": ' + "9" * 5000 + "}", 0)),
        ('{"a": NaN', None),
        ("[NaN]", None),
        ("{} {}", None),
        ('{"a": nan}', None),
        ("[" * 100_000, None),
        ("", None),
        (None, None),
    ],
)
def test_strict_json(body, want):
    assert strict_json(body) == want


def files(folder):
    return sorted(os.path.relpath(os.path.join(at, name), folder) for at, _, names in os.walk(folder) for name in names)


def test_one_file_per_report(spark, tmp_dir):
    rows = [("b", f"metrics/{i}.json", str(i), body) for i, body in enumerate(['{"é": NaN}', '{"a": 1}', "{", '{"a": "\u2028"}'])]
    spark.createDataFrame(rows + rows[:1], "bucket string, report_key string, run_id string, body string").write.parquet(f"{tmp_dir}/stored_reports.parquet")
    for _ in range(2):
        found = repair_stored_reports(spark, tmp_dir, f"{tmp_dir}/out").collect()
        assert files(f"{tmp_dir}/out") == ["b/metrics/0.json", "b/metrics/1.json", "b/metrics/3.json"]
    assert {(r["path"], r["run_id"], r["repaired_values"], r["body"]) for r in found} == {
        ("b/metrics/0.json", "0", 1, '{"é": "NaN"}'), ("b/metrics/1.json", "1", 0, '{"a": 1}'), ("b/metrics/3.json", "3", 0, rows[3][3])
    }
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{tmp_dir}/out-unreadable").collect()] == [("metrics/2.json", "{")]
