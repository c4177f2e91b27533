"""Text quality by naive Bayes support vectors.

A document is the set of its byte trigrams, and of runs of repeated words.  Each
indicator is scaled by how much likelier it is in good documents than in bad ones
(the log-count ratio), and a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent.  A logistic curve, fitted on documents that the model has not seen,
turns its margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.words import SPACED_FOLDED, hash_words, text_bytes

#: Training sample: about so many labelled documents of each class.
SAMPLE_DOCUMENTS = 2_000
#: Indicators are hashed to so many places.
PLACES = 1 << 18
BLOCK = 1 << 20


class Indicators:
    """Finds the distinct indicators of texts; keeps one array of marks for all of them."""

    def __init__(self):
        self.seen = np.zeros(PLACES, bool)

    def of(self, data: np.ndarray, words: np.ndarray) -> np.ndarray:
        for at in range(0, max(len(data) - 2, 0), BLOCK):
            part = data[at : at + BLOCK + 2].astype(np.uint32)
            grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
            self.seen[grams >> np.uint32(14)] = True
        same = words[1:] == words[:-1]
        # Places for a word said twice, three times and four times in a row.
        for run in range(3):
            if not same.any():
                break
            self.seen[run] = True
            same = same[1:] & same[:-1]
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found

    def read(self, texts: pa.Array) -> list[np.ndarray]:
        data, bounds = text_bytes(texts)
        words, cuts = hash_words(texts, SPACED_FOLDED)
        return [self.of(data[a:b], words[c:d]) for a, b, c, d in zip(bounds, bounds[1:], cuts, cuts[1:])]


@dataclass
class Model:
    ratio: np.ndarray  # log-count ratio of each indicator
    weight: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, indicators: np.ndarray) -> float:
        scaled = self.ratio[indicators]
        size = float(np.sqrt(scaled @ scaled + 1))
        return float((scaled @ self.weight[indicators] + self.weight[-1]) / size)

    def score(self, indicators: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators) + self.shift, -500, 500))))


def log_ratio(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much likelier each indicator is in good documents, as a logarithm."""
    counts = np.ones((2, PLACES))
    for own, kind in zip(sets, good):
        counts[int(kind)][own] += 1
    return np.log(counts[1] / (good.sum() + 2)) - np.log(counts[0] / ((~good).sum() + 2))


def descend(sets: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of the hinge-loss model, one document's dual variable at a time.

    Rows have length one, so each step moves a variable by one minus its margin,
    within 0 and the cost of its class; both classes weigh the same in total.
    """
    rng = np.random.default_rng(5)
    weight, dual = np.zeros(PLACES + 1), np.zeros(len(sets))
    scaled = [ratio[own] for own in sets]
    sizes = [np.sqrt(x @ x + 1) for x in scaled]
    rows = [x / s for x, s in zip(scaled, sizes)]
    sign = np.where(good, 1.0, -1.0)
    limit = np.where(good, cost * len(good) / (2 * max(1, good.sum())), cost * len(good) / (2 * max(1, (~good).sum())))
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(sets)):
            own, row = sets[i], rows[i]
            margin = sign[i] * (weight[own] @ row + weight[-1] / sizes[i])
            new = min(max(dual[i] + 1 - margin, 0.0), limit[i])
            if step := (new - dual[i]) * sign[i]:
                weight[own] += step * row
                weight[-1] += step / sizes[i]
                moved = max(moved, abs(step))
                dual[i] = new
        if moved < 1e-3:
            break
    return weight


def calibrate(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method with a small penalty."""
    known = np.stack([margins, np.ones_like(margins)], 1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(known @ curve, -30, 30)))
        slope = known.T @ (weight * (chance - good)) + 0.01 * curve
        bend = (known * (weight * chance * (1 - chance))[:, None]).T @ known + 0.01 * np.eye(2)
        curve -= np.linalg.solve(bend, slope)
    return float(curve[0]), float(curve[1])


def fit(texts: list[str], good: list[int], shares: tuple[float, float] = (1.0, 1.0)) -> Model:
    """A model from texts and labels; ``shares`` says which part of each class (0, 1) the sample holds.

    Every fourth text is kept back for the calibration.  Without texts of both classes all scores are 0.5.
    """
    kind = np.array(good, bool)
    sets = Indicators().read(pa.array(texts, pa.large_string()))
    held = np.arange(len(sets)) % 4 == 3
    model = Model(np.zeros(PLACES), np.zeros(PLACES + 1))
    if len(sets) < 8 or kind[~held].all() or not kind[~held].any():
        return model
    own = [s for s, h in zip(sets, held) if not h]
    model.ratio = log_ratio(own, kind[~held])
    model.weight = descend(own, kind[~held], model.ratio)
    margins = np.array([model.margin(s) for s, h in zip(sets, held) if h])
    model.slope, model.shift = calibrate(margins, kind[held], np.where(kind[held], 1 / shares[1], 1 / shares[0]) * min(shares))
    return model


def training_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int], tuple[float, float]]:
    """Texts and labels of about ``SAMPLE_DOCUMENTS`` documents of each class, and the share of each class drawn.

    ``labels`` has ``doc_id, quality``; rows without either and documents without text are left out.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)").distinct()
    counts = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    shares = tuple(min(1.0, SAMPLE_DOCUMENTS / max(1, counts.get(k, 0))) for k in (0, 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(place < F.when(F.col("quality") == 1, shares[1]).otherwise(shares[0]))
    # About twice SAMPLE_DOCUMENTS rows, whatever the size of the tables.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").select("text", "quality").collect()
    return [r["text"] for r in rows], [r["quality"] for r in rows], shares


def quality(text: Column, model: Model) -> Column:
    """Probability that a text is of good quality; NULL counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(s) for s in Indicators().read(texts)], pa.float64())

    return score(text)
