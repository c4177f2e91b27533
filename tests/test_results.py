"""Rows of single operators against values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from plumbline.functions.columns import column_classes
from plumbline.operators import frequencies, outliers, table
from plumbline.plans import landed, runs
from plumbline.sources import batches

NAN = float("nan")


def test_column_classes(spark):
    df = spark.createDataFrame([], "a int, `b.c` string, d decimal(9,2), e boolean, f timestamp, g array<int>")
    rows = [tuple(r) for r in column_classes(spark, df).orderBy("position").collect()]
    assert rows == [(1, "a", "int", "numeric"), (2, "b.c", "string", "text"), (3, "d", "decimal(9,2)", "numeric"), (4, "e", "boolean", "other"), (5, "f", "timestamp", "other"), (6, "g", "array<int>", "other")]


def test_outlier_rows_keep_copies_and_nan(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 9)] + [(9, 100.0), (9, 100.0), (10, NAN), (11, None), (12, -50.0)], "id int, x double")
    # Of the eleven numbers q1 is 2 and q3 is 8, so the fences are -7 and 17.
    assert sorted(r["id"] for r in outliers.outlier_rows(df, "x").collect()) == [9, 9, 10, 12]


def test_approximate_outliers(spark):
    df = spark.createDataFrame([(float(i % 10),) for i in range(1000)] + [(500.0,), (-500.0,), (NAN,)], "x double")
    r = outliers.approx_outlier_summary(df).first()
    assert r["num_outliers"] == 3 and r["min_outlier"] == -500.0 and r["max_outlier"] != r["max_outlier"]


def test_sample_rows(spark):
    df = spark.range(25)
    rows = [r["id"] for r in table.sample_rows(df).collect()]
    assert len(rows) == len(set(rows)) == 10 and set(rows) <= set(range(25))
    assert table.sample_rows(df.limit(3)).count() == 3


def test_text_lengths_need_no_shuffle_of_values(spark):
    df = spark.createDataFrame([("a", None), ("éé", None), (None, None), ("", None)], "t string, u string")
    found = frequencies.text_stats(df, metrics=["min_length", "max_length"])
    assert [tuple(r) for r in found.orderBy("position").collect()] == [(1, "t", 0, 2), (2, "u", None, None)]
    assert "value" not in found._jdf.queryExecution().executedPlan().toString()


def test_commas_in_unclosed_quotes(spark):
    lines = ['a,"b\rc,d', 'a,"b,c",d', '"a', "", "a,,"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(landed.field_count(F.col("line")).alias("n")).collect()
    assert [r["n"] for r in rows] == [2, 3, 1, 1, 3]


def test_job_info(spark, tmp_dir):
    at = dt.datetime(2026, 5, 1)
    rows = [("r1", "STARTING", at, at, "s3://b/incoming/f/x y.csv", None), ("r1", "STARTING", at, at, "s3://b/incoming/f/x y.csv", None), ("r1", "FAILED", at, at, None, "e"), ("r2", "RUNNING", at, at, None, None)]
    spark.createDataFrame(rows, "run_id string, state string, state_at timestamp, logged_at timestamp, s3_path string, detail string").write.parquet(f"{tmp_dir}/run_log.parquet")
    found = runs.job_info(spark, tmp_dir).collect()
    assert [tuple(r)[:4] for r in found] == [("r1", "x y.csv", "b", "s3://b/incoming/f/x y.csv")]
    assert dt.datetime.fromisoformat(found[0]["processed_at"]).utcoffset() == dt.timedelta(0)


def test_merged_batches(spark, tmp_dir):
    path, schema = f"{tmp_dir}/table", "k string, v int"
    put = lambda i, *rows: batches.append_batch(spark.createDataFrame(rows, schema), path, i)
    read = lambda: sorted(tuple(r) for r in batches.read_batches(spark, path, schema).collect())
    put(0, ("a", 1))
    put(1, ("a", 2), ("b", 1))
    batches.merge_batches(spark, path, schema, lambda df: df.groupBy("k").agg(F.max_by("v", "batch").alias("v"), F.max("batch").alias("batch")))
    assert read() == [("a", 2, 1), ("b", 1, 1)]
    put(1, ("a", 2), ("b", 1))  # a replay
    assert read() == [("a", 2, 1), ("b", 1, 1)]
    put(2, ("c", 5))
    assert read() == [("a", 2, 1), ("b", 1, 1), ("c", 5, 2)]
    batches.merge_batches(spark, path, schema)
    assert read() == [("a", 2, 1), ("b", 1, 1), ("c", 5, 2)]
