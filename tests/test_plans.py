"""Properties of the physical plans: JVM-only operators, pruned scans, early limits."""

import pytest

from plumbline.operators import frequencies, numeric, table
from plumbline.plans.catalog import JOBS
from plumbline.sources.landing import customer_rows
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
FILE_JOBS = {"iterated_iqr_trim", "report_json_sink", "column_classes"}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scan_columns(plan):
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_numeric_scan_reads_only_numeric_columns(spark):
    plan = plan_of(numeric.numeric_stats(customer_rows(spark, data_dir("sf0.001")), metrics=["mean"]))
    for line in scan_columns(plan):
        assert "notes" not in line and "email" not in line


def test_outlier_fences_reach_the_scan(spark):
    plan = plan_of(JOBS["outlier_rows"](spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(LessThan(credit_limit" in plan


def test_top_values_are_cut_before_the_shuffle(spark):
    plan = plan_of(frequencies.value_counts(customer_rows(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_values_hold_few_columns_in_a_task(spark, tmp_dir):
    names = [f"c{i}" for i in range(40)]
    rows = [(key, *[f"{name}{key}" for name in names]) for key in ("a", "a", "b", None)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["key", *names])).write.parquet(f"{tmp_dir}/wide")
    top = frequencies.value_counts(spark.read.parquet(f"{tmp_dir}/wide"), ["key"])
    scans = [line.split("]")[0] for line in scan_columns(plan_of(top))]
    assert scans and all(scan.count("#") <= 4 for scan in scans)
    want = {(key, name, 1, f"{name}{key}", n) for name in names for key, n in (("a", 2), ("b", 1), (None, 1))}
    want |= {(key, "key", 1, key, n) for key, n in (("a", 2), ("b", 1), (None, 1))}
    assert {tuple(r) for r in top.select("key", "column", "rank", "value", "count").collect()} == want


def test_summary_is_one_grouping_of_rows(spark):
    plan = plan_of(table.table_summary(customer_rows(spark, data_dir("sf0.001"))))
    assert plan.count("FileScan parquet") == 1
