"""Hard negatives for contrastive training, by exact inner-product search.

For an anchor and one of its positives (its best matches of the same label), hard negatives
are the best rows of other labels whose score lies in a band below the positive's.  Both searches
ask for the ``k`` best scores of an anchor within a band, and work alike:

* Rows are dealt into buckets of similar vector length.  In a bucket, every coordinate has
  a list of the unit vectors' values in order.
* A score of at least ``low`` bounds the angle between anchor and row, and so the range in which
  each coordinate of the row can lie.  The ranges of the anchor's largest (focus) coordinates are cut
  out of their lists, and rows found in all of them are scored exactly.
* The longest rows come first.  What they give raises ``low`` for the buckets after them,
  which are searched in few rounds of growing size.

Anchors meet rows in tiles of bounded size, and a tile returns at most ``k`` rows for each band.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.session import pin

#: Most rows, and most anchors, in a tile.
TILE_ROWS = 65_536
#: Smaller tables are cut into buckets of so many rows, as far as there are cores for them.
LEAST_ROWS = 1024
#: Buckets of the first round; each later round has so many times the buckets before it.
FIRST_BUCKETS = 16
#: Coordinates of an anchor that narrow down the rows before they are scored.
FOCUS = 4
#: Room for rounding where ranges are cut.
_SLACK = 1e-9

_FOUND = "anchor_id long, band int, row_id long, score double"


class Bucket:
    """Rows of similar length with a sorted list for each coordinate of their unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.shortest, self.longest = float(lengths.min()), float(lengths.max())
        units = vectors / np.where(lengths, lengths, 1)[:, None]
        self.order = np.argsort(units, axis=0).T
        self.values = np.take_along_axis(units.T, self.order, axis=1)

    def at_least(self, anchor: np.ndarray, low: float) -> np.ndarray:
        """Places of all rows that may score ``low`` or more with the anchor, and perhaps some others."""
        length = float(np.linalg.norm(anchor))
        reach = length * (self.longest if low > 0 else self.shortest)
        if not reach:
            return np.arange(len(self.vectors) if low <= 0 else 0)
        least = low / reach
        if least > 1 + _SLACK:
            return np.arange(0)
        angle = np.arccos(np.clip(least - _SLACK, -1, 1)) + _SLACK
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        smallest, largest = np.cos(np.minimum(np.pi, own + angle)) - _SLACK, np.cos(np.maximum(0, own - angle)) + _SLACK
        cuts = [self.order[f, np.searchsorted(self.values[f], a) : np.searchsorted(self.values[f], b, "right")] for f, a, b in zip(focus, smallest, largest)]
        kept, *others = sorted(cuts, key=len) or [np.arange(len(self.vectors))]
        for cut in others:
            if len(cut) < len(self.vectors):
                inside = np.zeros(len(self.vectors), bool)
                inside[cut] = True
                kept = kept[inside[kept]]
        return kept


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def _searcher(k: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the ``k`` best rows for each band of each anchor of a tile, among rows of the same label or of others."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, anchors))
            bucket, asked = Bucket(_matrix(rows["vector"], width)), _matrix(anchors["vector"], width)
            labels = pa.chunked_array([*rows["label"].chunks, *anchors["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            ids, longest = rows["id"].to_numpy(), np.argsort(-np.linalg.norm(bucket.vectors, axis=1))
            for anchor, own, label, bands in zip(anchors["id"].to_pylist(), asked, labels[len(rows) :], anchors["bands"].to_pylist()):
                fits = (labels[: len(rows)] == label) == same
                fits &= ids != anchor
                low = min(b["low"] for b in bands)
                if low == -np.inf:  # the longest rows give a first threshold
                    first = longest[fits[longest]][: 16 * k]
                    low = 100 * np.sort(bucket.vectors[first] @ own)[-k] if len(first) >= k else low
                near = bucket.at_least(own, low / 100)
                near = near[fits[near]]
                scores = bucket.vectors[near] @ own
                for band in bands:
                    inside = np.flatnonzero((100 * scores >= band["low"]) & (100 * scores <= band["high"]))
                    if len(inside) > k:
                        inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                    inside = inside[np.lexsort((ids[near[inside]], -scores[inside]))][:k]
                    found += [(anchor, band["band"], int(ids[near[j]]), float(scores[j])) for j in inside]
        columns = list(zip(*found)) or [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
        return pa.table(list(map(pa.array, columns, kinds)), ["anchor_id", "band", "row_id", "score"])

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each band of each anchor, with their ``rank``."""
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def best_in_bands(rows: DataFrame, buckets: int, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """``anchor_id, band, row_id, score, rank``: the best rows for each of an anchor's ``bands``.

    A band's ``low`` and ``high`` are a hundred times the scores that it allows.
    """
    blocks = 1 + anchors.count() // TILE_ROWS
    spread = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked, found, begin = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), None, 0
    while begin < buckets:
        end = min(buckets, begin + FIRST_BUCKETS * max(1, begin))
        tiles = asked.withColumn("bucket", F.explode(F.sequence(F.lit(begin), F.lit(end - 1))))
        here = spread.where(F.col("bucket").between(begin, end - 1))
        new = here.groupBy("block", "bucket").cogroup(tiles.groupBy("block", "bucket")).applyInArrow(_searcher(k, same), _FOUND)
        found = pin(_ranked(new if found is None else new.unionByName(found.drop("rank")), k))
        begin = end
        if begin < buckets:
            full = found.where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("band", 100 * F.col("score")))).alias("full"))
            raised = F.transform("bands", lambda b: F.struct(b["band"].alias("band"), F.greatest(b["low"], F.try_element_at("full", b["band"])).alias("low"), b["high"].alias("high")))
            asked = asked.join(full, "id", "left").select(F.col("id").alias("id"), "label", "vector", raised.alias("bands"), "block")
    return found


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id`` (a whole number), ``label`` and ``vector`` (numbers); ``is_anchor`` picks
    the anchors.  A score is the inner product, exact for whole numbers below 2**53.  For each
    anchor and each of its best ``positives`` of the same label, the result has the best
    ``negatives`` of other labels that score between ``band`` percent of the positive.  Equal
    scores go by the smaller id.

    Rows without an id, a label or a vector, or with a component that is NULL or not
    finite, take no part.  Of vectors of different sizes, missing components count as 0.  Rows that
    repeat an id count each; an anchor id that repeats stands for its row of smallest label and
    vector, and rows of the anchor's own id are never its matches.  Other columns are not read.
    """
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.select(F.col("id").cast("long"), "label", F.col("vector").cast("array<double>"), is_anchor.alias("anchor")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    usable = usable.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    total, cores = usable.count(), vectors.sparkSession.sparkContext.defaultParallelism
    buckets = 1 + max(total // TILE_ROWS, min(total // LEAST_ROWS, 2 * cores))
    cuts = np.sort(usable.approxQuantile("length", [i / buckets for i in range(1, buckets)], 0.25 / buckets)) if buckets > 1 and total else np.zeros(0)

    @F.arrow_udf("int")
    def deal(length: pa.Array, chance: pa.Array) -> pa.Array:
        """Longest rows into bucket 0; a length that fills several buckets is spread over them."""
        first, last = len(cuts) - np.searchsorted(cuts, length.to_numpy(), "right"), len(cuts) - np.searchsorted(cuts, length.to_numpy())
        return pa.array((first + chance.to_numpy() % (last - first + 1)).astype(np.int32))

    rows = pin(usable.withColumn("bucket", deal("length", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))).drop("length"))
    one = F.min(F.struct("label", "vector")).alias("one")
    anchors = pin(rows.where("anchor").groupBy("id").agg(one).select("id", "one.*"))
    rows = rows.drop("anchor")

    everything = F.array(F.struct(F.lit(0).alias("band"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    matches = best_in_bands(rows, buckets, anchors.withColumn("bands", everything), positives, same=True)
    matches = matches.select("anchor_id", F.col("rank").alias("band"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    bands = F.collect_list(F.struct("band", (band[0] * F.col("positive_score")).alias("low"), (band[1] * F.col("positive_score")).alias("high"))).alias("bands")
    asked = pin(anchors.join(matches.groupBy(F.col("anchor_id").alias("id")).agg(bands), "id"))
    found = best_in_bands(rows, buckets, asked, negatives, same=False)
    told = found.join(matches, ["anchor_id", "band"])
    return told.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
