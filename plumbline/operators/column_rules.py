"""Rules that the rows of a table obey: candidate keys and dependencies between columns.

A set of columns determines a column if rows that agree on the set agree on the column too, and
it is a key if no two different rows agree on it.  There are too many sets to test them
all, so the search learns from counterexamples.  Two rows that agree on some columns and
differ elsewhere refute every smaller set at once.  Each round tests the smallest sets that no
known pair refutes, many of them in one pass over the table; a failed test brings back new
pairs.  What passes is minimal, because all its parts are refuted.

Rows are compared by hashes of their cells (128 bits for the sets), so long texts are read once
and never shuffled.  Only column numbers and a few hashed rows per test reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import column
from plumbline.session import pin

#: Sets tested in one pass over the table.
TESTS = 150
#: Counterexamples that a failed test brings back.
EXAMPLES = 4

Columns = frozenset[int]


def hashed_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` as two hashes of each cell (``a``, ``b``); the last one of ``a`` is the row's.

    NULL equals NULL and NaN equals NaN.
    """
    cells = [column(c) for c in df.columns]
    hashes = df.select(F.array(*[F.xxhash64(c) for c in cells]).alias("a"), F.array(*[F.xxhash64(F.lit(1), c) for c in cells]).alias("b"))
    return hashes.withColumn("a", F.concat("a", F.array(F.xxhash64("a")))).withColumn("other", F.xxhash64("b")).dropDuplicates(["a", "other"]).drop("other")


def refute(rows: DataFrame, tests: list[tuple[Columns, int]]) -> dict[int, list[Columns]]:
    """For each failed test (columns, column that they should determine) what some rows that refute it agree on."""
    listed = F.array(*[F.struct(F.lit(i).alias("test"), F.lit(sorted(x)).cast("array<int>").alias("columns"), F.lit(y).alias("target")) for i, (x, y) in enumerate(tests)])
    key = lambda side: F.xxhash64(F.transform("t.columns", lambda c: F.get(side, c)))
    tried = rows.select("a", "b", F.explode(listed).alias("t")).select("a", "t.test", key("a").alias("x"), key("b").alias("x2"), F.get("a", "t.target").alias("y"))
    broken = tried.groupBy("test", "x", "x2").agg(F.min("y").alias("low"), F.max("y").alias("high")).where("low != high")
    some = [F.min(F.struct(F.xxhash64(F.lit(seed), "x").alias("chance"), "x", "x2", "low", "high")) for seed in range(EXAMPLES)]
    chosen = pin(broken.groupBy("test").agg(F.array_distinct(F.array(*some)).alias("pairs")).select("test", F.inline("pairs")).drop("chance"))
    sides = tried.join(F.broadcast(chosen), ["test", "x", "x2"]).where("y = low or y = high")
    pairs: dict[tuple, list] = {}
    for r in sides.groupBy("test", "x", "x2", "y").agg(F.any_value("a").alias("a")).collect():
        pairs.setdefault((r["test"], r["x"], r["x2"]), []).append(r["a"])
    found: dict[int, list[Columns]] = {}
    for (test, *_), (one, other) in pairs.items():
        found.setdefault(test, []).append(frozenset(i for i, (u, v) in enumerate(zip(one, other)) if u == v))
    return found


class Search:
    """The smallest sets of ``allowed`` columns that may still determine ``target``."""

    def __init__(self, target: int, allowed: Iterable[int], start: Iterable[Columns]):
        self.target, self.allowed = target, frozenset(allowed) - {target}
        self.open, self.proven = set(start), set()

    def learn(self, agreed: Columns) -> None:
        """Two rows agree on just these columns: replace refuted sets by larger ones."""
        if self.target in agreed:
            return
        refuted = {x for x in self.open if x <= agreed}
        self.open -= refuted
        for x in sorted(refuted, key=len):
            for c in self.allowed - agreed:
                larger = x | {c}
                if not any(k <= larger for k in self.proven) and not any(k <= larger for k in self.open):
                    self.open = {k for k in self.open if not larger < k} | {larger}


def solve(rows: DataFrame, searches: list[Search], known: set[Columns] = frozenset()) -> None:
    """Test open sets until all are proven or refuted; supersets of ``known`` need no test."""
    while True:
        for s in searches:
            sure = {x for x in s.open if any(k <= x for k in known)}
            s.open, s.proven = s.open - sure, s.proven | sure
        tests = sorted(((x, s) for s in searches for x in s.open), key=lambda t: (len(t[0]), sorted(t[0]), t[1].target))[:TESTS]
        if not tests:
            return
        refuted = refute(rows, [(x, s.target) for x, s in tests])
        for i, (x, s) in enumerate(tests):
            if i not in refuted:
                s.open.remove(x)
                s.proven.add(x)
        for agreed in sorted({a for found in refuted.values() for a in found}, key=len, reverse=True):
            for s in searches:
                s.learn(agreed)


def _named(df: DataFrame, columns: Iterable[int]) -> str:
    return ",".join(df.columns[i] for i in sorted(columns))


def candidate_keys(df: DataFrame) -> list[str]:
    """All smallest sets of columns without NULL that tell the different rows of ``df`` apart, as names joined by commas.

    Copies of a row count once.  A table without rows has no keys.
    """
    size = len(df.columns)
    nulls = df.agg(F.count("*"), *[F.count_if(column(c).isNull()) for c in df.columns]).first()
    if not nulls[0]:
        return []
    full = [i for i in range(size) if not nulls[i + 1]]
    search = Search(size, full, [frozenset([i]) for i in full])
    solve(pin(hashed_rows(df)), [search])
    return sorted(_named(df, x) for x in search.proven)


def dependencies(df: DataFrame) -> list[tuple[str, str]]:
    """All smallest sets of columns that determine another column, with that column.

    Left out are sets on which no two different rows agree, as they determine everything.  A column with
    a single value is determined by the empty set.  Copies of a row count once, and NULL equals NULL.
    """
    size, rows = len(df.columns), pin(hashed_rows(df))
    keys = Search(size, range(size), [frozenset()])
    solve(rows, [keys])
    searches = [Search(i, range(size), [frozenset()]) for i in range(size)]
    solve(rows, searches, keys.proven)
    return sorted((_named(df, x), df.columns[s.target]) for s in searches for x in s.proven if not any(k <= x for k in keys.proven))
