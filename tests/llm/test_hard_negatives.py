import math
import random

import pytest
from pyspark.sql import functions as F

from plumbline.llm import hard_negatives


def brute_force(rows, is_anchor, positives, negatives, band):
    usable = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in usable:
        if not is_anchor(i):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for p, pid, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [r for r in ranked if r[2] != label and band[0] * -p <= 100 * -r[0] <= band[1] * -p][:negatives]
            out += [(i, pid, k, j, -p, -n) for k, (n, j, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("small_tiles", [False, True])
def test_same_rows_as_brute_force(spark, monkeypatch, small_tiles):
    if small_tiles:
        for name, value in {"TILE_ROWS": 16, "FIRST_BUCKETS": 1}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 60) for _ in range(8)] for _ in range(6)]
    vector = lambda: [float(round(x * rng.choice((1, 1, 0.3)) + rng.gauss(0, 25))) for x in rng.choice(centres)]
    rows = [(i, rng.choice("abc"), vector()) for i in range(400)]
    rows += [(i, "a", list(centres and map(round, centres[0]))) for i in range(400, 460)]  # one vector that is very common
    rows += [(460, None, vector()), (461, "a", None), (462, "b", [1.0, None]), (463, "b", [math.nan] * 8), (None, "a", vector()), (465, "a", [0.0] * 8), (466, "b", []), (470, "c", [9.0, 400.0])]
    rows = [(i, label, v and [None if x is None else float(x) for x in v]) for i, label, v in rows]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label string, vector array<double>, anchor string").repartition(5)
    found = hard_negatives.mine(table, F.col("id") % 5 == 0, positives=4, negatives=3, band=(40, 90))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 5 == 0, 4, 3, (40, 90))


def test_no_vectors(spark):
    table = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert hard_negatives.mine(table, F.lit(True)).collect() == []
