"""Known answers for small tables built in the tests."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from plumbline.operators import frequencies, numeric, outliers, table
from plumbline.plans.report import profile_report

MIXED = """id,amount,qty,city,active,joined
1,10.0,1,Oslo,true,2024-01-01
2,12.5,2,Lima,false,2024-01-02
3,11.0,2,Oslo,true,2024-01-02
4,,3,,true,
5,13.5,3,Quito,false,2024-01-03
6,250.0,4,Oslo,true,2024-01-02
7,-90.0,,São Paulo,,2024-01-04
8,12.0,5,Lima,true,2024-01-05
8,12.0,5,Lima,true,2024-01-05
9,11.5,4,Oslo,false,2024-01-06
"""


def write(tmp_dir, name, text):
    path = os.path.join(tmp_dir, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def one_column(spark, values, sql_type):
    return spark.createDataFrame([(v,) for v in values], f"x {sql_type}")


def stats(df):
    (r,) = numeric.numeric_stats(df).collect()
    return r


def test_percentage_tie_rounds_half_to_even(spark):
    df = one_column(spark, list(range(15)) + [3], "int")
    (d,) = table.duplicate_stats(df).collect()
    assert (d["total_duplicates"], d["duplicate_percentage"]) == (1, 6.2)


def test_single_value_has_no_spread(spark):
    r = stats(one_column(spark, [5.0], "double"))
    assert (r["stddev"], r["skew"], r["kurtosis"]) == (None, None, None)


def test_constant_column(spark):
    df = one_column(spark, [5.0] * 4, "double")
    r = stats(df)
    assert (r["stddev"], r["skew"], r["kurtosis"]) == (0.0, None, None)
    assert table.duplicate_stats(df).first()["total_duplicates"] == 3


def test_even_count_median_is_not_interpolated(spark):
    r = stats(one_column(spark, [1.0, 2.0, 3.0, 10.0], "double"))
    assert (r["median"], r["stddev"], r["skew"], r["kurtosis"]) == (2.0, 4.1, 1.0, -0.8)


def test_mostly_null_text(spark):
    df = one_column(spark, ["b", "a", None, None, None], "string")
    (t,) = frequencies.text_stats(df).collect()
    assert (t["distinct_count"], t["most_occurred"], t["null_count"]) == (2, None, 3)
    top = [(r["value"], r["count"]) for r in frequencies.value_counts(df).orderBy("rank").collect()]
    assert top == [(None, 3), ("a", 1), ("b", 1)]


def test_ties_go_to_the_smaller_value_and_null_loses(spark):
    df = one_column(spark, ["b", "a", None, "b", "a", None], "string")
    assert frequencies.text_stats(df).first()["most_occurred"] == "a"


def test_value_on_the_fence_is_not_an_outlier(spark):
    df = one_column(spark, [1, 2, 2, 3, 3, 4, 4, 7], "int")
    (f,) = outliers.iqr_fences(df).collect()
    assert f["upper"] == 7.0
    assert outliers.outlier_summary(df).count() == 0


def test_zero_iqr_flags_every_other_value(spark):
    df = one_column(spark, [0] * 7 + [1], "int")
    (o,) = outliers.outlier_summary(df).collect()
    assert o["num_outliers"] == 1


def test_nan_is_a_value_above_every_number(spark):
    df = one_column(spark, [1.0, 2.0, float("nan")], "double")
    r = stats(df)
    assert r["null_count"] == 0
    assert math.isnan(r["mean"]) and math.isnan(r["max"])
    (o,) = outliers.outlier_summary(df).collect()
    assert o["num_outliers"] == 1 and math.isnan(o["max_outlier"])
    (rep,) = profile_report(df).select(F.to_json(F.struct("numeric_stats")).alias("j")).collect()
    json.loads(rep["j"])  # strict JSON: NaN is written as a string


def test_awkward_names_are_kept(spark):
    df = spark.createDataFrame([(1, 2, "x"), (None, 3, None)], "is_nullable int, `x.y` int, count string")
    names = [r["column"] for r in table.null_counts(df).orderBy("position").collect()]
    assert names == ["is_nullable", "x.y", "count"]
    (m,) = table.missing_stats(df).collect()
    assert m["total_missing_cells"] == 2
    top = {(r["column"], r["value"]): r["count"] for r in frequencies.value_counts(df).collect()}
    assert top == {("count", "x"): 1, ("count", None): 1}
    assert {r["column"] for r in numeric.numeric_stats(df).collect()} == {"is_nullable", "x.y"}


def test_one_class_only_gives_empty_sections(spark):
    (r,) = profile_report(one_column(spark, [1.0, 2.0], "double")).collect()
    assert r["text_stats"] == [] and r["value_counts"] == {}
    (r,) = profile_report(one_column(spark, ["a"], "string")).collect()
    assert r["numeric_stats"] == [] and r["outliers"] == []


def test_empty_and_all_null_numeric_columns(spark):
    empty_df = spark.createDataFrame([], "x double, y int")
    rows = numeric.numeric_stats(empty_df).collect()
    assert [(r["column"], r["null_count"], r["mean"], r["median"]) for r in rows] == [("x", 0, None, None), ("y", 0, None, None)]
    assert outliers.iqr_fences(empty_df).count() == 0
    nulls = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    got = {r["column"]: r for r in numeric.numeric_stats(nulls).collect()}
    assert (got["x"]["null_count"], got["x"]["median"], got["x"]["min"]) == (2, None, None)
    assert got["y"]["median"] == 1.0
    assert [r["column"] for r in outliers.iqr_fences(nulls).collect()] == ["y"]
