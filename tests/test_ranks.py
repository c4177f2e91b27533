"""The distributed rank operator against a brute-force sort in Python."""

import math
import random

from pyspark.sql import functions as F

from plumbline.operators.ranks import RankedValues, at_ranks, ceil_fraction, median_rank


def brute(values, p_num, p_den, skip_nan):
    vals = [v for v in values if v is not None and not (skip_nan and math.isnan(v))]
    if not vals:
        return None
    vals.sort(key=lambda v: (math.isnan(v), v))
    r = -(-len(vals) * p_num // p_den)
    return vals[r - 1]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_ranks_match_a_sort_per_group(spark):
    rng = random.Random(7)
    rows = []
    # Made-up data: one hot group holding a third of the rows, a hot value,
    # repeated values, NaNs, negative zero and NULLs.
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{rng.randint(0, 40)}"
        v = rng.choice([None, float("nan"), 0.0, -0.0, 42.0, 42.0, 42.0]) if rng.random() < 0.3 else rng.gauss(0, 100)
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    got = {
        r["g"]: r
        for r in at_ranks(
            df.where(F.col("value").isNotNull()), ["g"], {"q1": ceil_fraction(1, 4), "q3": ceil_fraction(3, 4), "median": median_rank}
        ).collect()
    }
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        assert same(got[g]["q1"], brute(vals, 1, 4, True)), g
        assert same(got[g]["q3"], brute(vals, 3, 4, True)), g
        assert same(got[g]["median"], brute(vals, 1, 2, False)), g


def test_cumulative_counts_are_exact(spark):
    vals = [float(x % 17) for x in range(500)] + [float("nan")] * 3
    df = spark.createDataFrame([("k", v) for v in vals], "g string, value double")
    table = RankedValues(df, ["g"]).table.orderBy("value").collect()
    expected = 0
    for r in table:
        expected += r["cnt"]
        assert r["cum"] == expected
    assert table[-1]["n"] == len(vals) and table[-1]["n_nan"] == 3


def brute_trim(values, k=1.5):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    rounds = 0
    while True:
        m = len(vals)
        q1, q3 = vals[-(-m // 4) - 1], vals[-(-3 * m // 4) - 1]
        lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        kept = [v for v in vals if lower <= v <= upper]
        if len(kept) == m:
            return rounds, q1, q3, lower, upper, m
        vals, rounds = kept, rounds + 1


def test_iterated_trim_matches_a_loop_in_python(spark):
    from plumbline.operators.outliers import iterated_trim

    rng = random.Random(3)
    # Made-up heavy-tailed columns with repeats, NaN and NULL.
    a = [rng.paretovariate(1.2) for _ in range(400)] + [None, float("nan")]
    b = [float(rng.randint(0, 20)) for _ in range(400)] + [500.0, -500.0]
    rows = list(zip(a, b))
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r["column"]: r for r in iterated_trim(df).collect()}
    for name, vals in (("a", a), ("b", b)):
        rounds, q1, q3, lower, upper, kept = brute_trim(vals)
        r = got[name]
        assert (r["rounds"], r["q1"], r["q3"], r["kept"]) == (rounds, q1, q3, kept), name
        assert (r["lower"], r["upper"]) == (lower, upper)
        assert r["removed"] == len([v for v in vals if v is not None and not math.isnan(v)]) - kept


def test_a_null_group_is_ranked_like_any_other(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 3.0), ("a", 5.0)], "g string, value double")
    got = {r["g"]: r["median"] for r in at_ranks(df, ["g"], {"median": median_rank}).collect()}
    assert got == {None: 2.0, "a": 5.0}
