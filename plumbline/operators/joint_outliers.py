"""Rows whose numeric values are odd together, though each value alone may look normal.

A row's squared Mahalanobis distance measures how far it lies from the mean, in the units and
along the slopes of the data itself.  Outliers blur both, so they are removed and the mean and
covariance found again, until no row is too far out.

Most rows lie so near the mean that no later round can reach them for a while.  Their mean and
covariance stand for them, and rounds read the other rows only.  Before each round a bound on their
distances is checked; when it no longer holds, all rows are judged again.

Only means and covariances reach the driver; rows are judged where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import column
from plumbline.operators.common import union_all
from plumbline.session import pin

#: Rounds after which the removed rows are stored together, so that the plan of the result stays short.
ROUNDS_AT_ONCE = 8
#: Rows up to this part of the limit are left out of the next rounds.
NEAR = 0.5


@dataclass(frozen=True)
class Moments:
    """Number of rows, their mean, and the sums of the products of their deviations."""

    count: int
    mean: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        if not self.count or not other.count:
            return self if self.count else other
        count, gap = self.count + other.count, other.mean - self.mean
        gap[np.abs(gap) <= 1e-12 * np.abs(self.mean)] = 0  # rounding, which would give a constant column a slope
        products = self.products + other.products + np.outer(gap, gap) * (self.count * other.count / count)
        return Moments(count, self.mean + gap * (other.count / count), products)


def moments(rows: DataFrame, names: Sequence[str]) -> Moments:
    size = len(names)
    pairs = [(i, j) for i in range(size) for j in range(i)]
    found = rows.agg(
        F.count("*"), *[f(n) for f in (F.avg, F.var_pop) for n in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]
    ).first()
    if not found[0]:
        return Moments(0, np.zeros(size), np.zeros((size, size)))
    products = np.diag(np.array(found[1 + size : 1 + 2 * size], float))
    for (i, j), c in zip(pairs, found[1 + 2 * size :]):
        products[i, j] = products[j, i] = c
    return Moments(found[0], np.array(found[1 : 1 + size], float), products * found[0])


class Shape:
    """Mean, deviations and correlations of rows, which give distances."""

    def __init__(self, m: Moments, deviation: np.ndarray, correlation: np.ndarray):
        self.mean, self.deviation, self.correlation = m.mean, deviation, correlation
        self.inverse = np.linalg.inv(correlation)

    @classmethod
    def of(cls, m: Moments) -> Shape | None:
        """None where the covariance matrix has no inverse."""
        deviation = np.sqrt(np.diag(m.products) / max(1, m.count - 1))
        if m.count < 2 or not deviation.all():
            return None
        # Correlations instead of covariances make the test for an inverse independent of units.
        correlation = m.products / (m.count - 1) / np.outer(deviation, deviation)
        np.fill_diagonal(correlation, 1)
        if not np.isfinite(correlation).all() or np.linalg.matrix_rank(correlation, tol=1e-9, hermitian=True) < len(deviation):
            return None
        return cls(m, deviation, correlation)

    def distance(self, names: Sequence[str]) -> Column:
        """The squared Mahalanobis distance of a row."""
        z = [(F.col(n) - F.lit(float(m))) / F.lit(float(d)) for n, m, d in zip(names, self.mean, self.deviation)]
        weight = 2 * self.inverse - np.diag(np.diag(self.inverse))
        return sum((z[i] * z[j] * F.lit(float(weight[i, j])) for i in range(len(names)) for j in range(i + 1)), F.lit(0.0))

    def farthest(self, earlier: Shape, distance: float) -> float:
        """A squared distance that no row exceeds which was within ``distance`` by an earlier shape."""
        # The earlier ellipsoid is a ball that ``stretch`` deforms; the triangle inequality adds the way between the means.
        stretch = (earlier.deviation / self.deviation)[:, None] * np.linalg.cholesky(earlier.correlation)
        way = (earlier.mean - self.mean) / self.deviation
        widest = np.linalg.eigvalsh(stretch.T @ self.inverse @ stretch).max()
        return float((np.sqrt(widest * distance) + np.sqrt(max(0.0, way @ self.inverse @ way))) ** 2)


def joint_outliers(df: DataFrame, columns: Sequence[str], identity: Sequence[str], limit: float) -> DataFrame:
    """identity..., columns..., round, distance: rows of ``df`` whose squared distance exceeds ``limit`` in some round.

    Rows with a NULL, NaN or infinite value take no part.  Copies of a row, equal in ``identity``, all
    weigh in the mean and covariance and give one row of the result.
    """
    names = [f"x{i}" for i in range(len(columns))]
    table = df.select(*map(column, identity), *[column(c).cast("double").alias(n) for c, n in zip(columns, names)])
    for n in names:
        table = table.where(F.col(n).isNotNull() & ~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))))
    # ``core`` are the rows that their moments stand for, ``rest`` those that the next round judges.
    core, rest, removed, done = None, pin(table), [], 0
    parts = rest.rdd.getNumPartitions()
    inner = Moments(0, np.zeros(len(names)), np.zeros((len(names), len(names))))
    whole, split = moments(rest, names), None
    while (shape := Shape.of(whole)) is not None:
        if core is not None and shape.farthest(split, NEAR * limit) > limit * (1 - 1e-9):
            core, rest = None, core.unionByName(rest).coalesce(parts)
        done += 1
        judged = pin(rest.withColumn("distance", shape.distance(names)))
        removed.append(judged.where(F.col("distance") > limit).withColumn("round", F.lit(done)))
        rest = judged.where(F.col("distance") <= limit).drop("distance")
        if core is None:
            near = F.col("distance") <= NEAR * limit
            core, rest, split = judged.where(near).drop("distance"), judged.where(~near & (F.col("distance") <= limit)).drop("distance"), shape
            inner = moments(core, names)
        before, whole = whole.count, inner + moments(rest, names)
        if whole.count == before:
            break
        if done % ROUNDS_AT_ONCE == 0:
            removed = [pin(union_all(removed).coalesce(parts))]
    found = union_all(removed) if removed else rest.withColumns({"distance": F.lit(0.0), "round": F.lit(0)}).limit(0)
    values = [F.col(n).alias(c) for n, c in zip(names, columns)]
    return found.dropDuplicates(list(identity)).select(*map(column, identity), *values, "round", "distance")
