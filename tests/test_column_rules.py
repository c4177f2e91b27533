import math
import random
from itertools import combinations

import pytest

from plumbline.operators import column_rules

NAMES = ["a", "b", "c c", "d.d", "e"]


def value(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def subsets(n):
    return [frozenset(s) for k in range(n + 1) for s in combinations(range(n), k)]


def named(columns):
    return ",".join(NAMES[i] for i in sorted(columns))


def exhaustive_keys(rows):
    rows = {tuple(map(value, r)) for r in rows}
    full = [i for i in range(5) if all(r[i] is not None for r in rows)]
    keys = [s for s in subsets(5) if s and rows and s <= set(full) and len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
    return sorted(named(k) for k in keys if not any(o < k for o in keys))


def exhaustive_dependencies(rows):
    rows, out = {tuple(map(value, r)) for r in rows}, []
    groups = {s: len({tuple(r[i] for i in s) for r in rows}) for s in subsets(5)}
    for a in range(5):
        holds = [s for s in subsets(5) if a not in s and groups[s] == groups[s | {a}]]
        out += [(named(s), NAMES[a]) for s in holds if groups[s] < len(rows) and not any(o < s for o in holds)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(4))
def test_same_rules_as_an_exhaustive_search(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(rng.choice((6, 25, 60))):
        a, c = rng.randint(0, 9), rng.choice(["x", "X", "x ", "é", "é"])
        rows.append((a, a % 3 if seed else 1, c, rng.choice([1.5, math.nan, 0.0, None if seed % 2 else 2.0]), f"{a}{c}" if seed > 1 else rng.choice("pq")))
    rows += rows[:5]
    df = spark.createDataFrame(rows, "a int, b int, `c c` string, `d.d` double, e string")
    assert column_rules.candidate_keys(df) == exhaustive_keys(rows)
    assert column_rules.dependencies(df) == exhaustive_dependencies(rows)


def test_tables_with_no_row_and_one_row(spark):
    kind = "a int, b string"
    assert column_rules.candidate_keys(spark.createDataFrame([], kind)) == []
    assert column_rules.dependencies(spark.createDataFrame([], kind)) == []
    one = spark.createDataFrame([(1, None)] * 3, kind)
    assert column_rules.candidate_keys(one) == ["a"]
    assert column_rules.dependencies(one) == []
