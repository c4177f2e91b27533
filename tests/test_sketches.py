"""Sketch-based jobs stay within their stated error on the real tables."""

import math

import duckdb
import pytest

from plumbline.plans import table_profile
from plumbline.sources.landing import table_path
from tests.conftest import data_dir

NUMERIC = ["row_index", "customer_id", "credit_limit", "orders_count", "lifetime_value"]


def sorted_values(root, column, skip_nan):
    con = duckdb.connect()
    vals = [r[0] for r in con.execute(
        f"SELECT CAST({column} AS DOUBLE) FROM read_parquet('{table_path(root, 'customer_rows')}') WHERE {column} IS NOT NULL"
    ).fetchall()]
    if skip_nan:
        vals = [v for v in vals if not math.isnan(v)]
    return sorted(vals, key=lambda v: (math.isnan(v), v))


def ranks_of(vals, x, rounded=False):
    """1-based places holding ``x`` (after rounding to one decimal when asked)."""
    def key(v):
        return round(v, 1) if rounded and not math.isnan(v) else v
    return [i + 1 for i, v in enumerate(vals) if (math.isnan(v) and math.isnan(x)) or key(v) == x]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_fences_within_rank_error(spark, scale):
    root = data_dir(scale)
    rows = {r["column"]: r for r in table_profile.approx_iqr_fences(spark, root).collect()}
    for column in NUMERIC:
        vals = sorted_values(root, column, skip_nan=True)
        n = len(vals)
        r = rows[column]
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            assert any(abs(k - p * n) <= 0.05 * n + 1 for k in ranks_of(vals, q)), (column, p)
        assert r["lower"] == r["q1"] - 1.5 * (r["q3"] - r["q1"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_within_rank_error(spark, scale):
    root = data_dir(scale)
    rows = {r["column"]: r["median"] for r in table_profile.approx_numeric_median(spark, root).collect()}
    for column in NUMERIC:
        vals = sorted_values(root, column, skip_nan=False)
        n = len(vals)
        target, err = -(-n // 2), -(-n // 10000)
        assert any(abs(k - target) <= err for k in ranks_of(vals, rows[column], rounded=True)), column


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_ten_percent(spark, scale):
    root = data_dir(scale)
    exact = {r["column"]: r["distinct_count"] for r in table_profile.text_distinct_count(spark, root).collect()}
    for r in table_profile.approx_text_distinct_count(spark, root).collect():
        d = exact[r["column"]]
        assert abs(r["distinct_estimate"] - d) <= 0.1 * d + 2, r["column"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_values_within_count_error(spark, scale):
    root = data_dir(scale)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{table_path(root, 'customer_rows')}')").fetchone()[0]
    e = 0.001 * n
    exact = {}
    for r in table_profile.value_counts(spark, root).collect():
        exact.setdefault(r["column"], {})[r["value"]] = r["count"]
    approx = {}
    for r in table_profile.approx_value_counts(spark, root).collect():
        approx.setdefault(r["column"], []).append((r["rank"], r["value"], r["count"]))
    assert set(approx) == set(exact)
    for column, top in approx.items():
        fifth = sorted(exact[column].values(), reverse=True)[min(4, len(exact[column]) - 1)]
        values = [v for _, v, _ in top]
        assert len(values) == len(set(values))
        counts = [c for _, _, c in sorted(top)]
        assert counts == sorted(counts, reverse=True)
        for _, value, count in top:
            true = exact[column].get(value)
            if true is not None:
                assert abs(count - true) <= e, (column, value)
            assert count + e >= fifth - 2 * e, (column, value)
