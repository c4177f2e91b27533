"""Exact duplicates, found through an index of the digests of live documents.

Two texts are copies when they are identical without their ASCII white space.  A
text's SHA-256 stands for its content.  The index holds one row per live digest,
dealt into buckets by digest, and one cuckoo filter per bucket.  A digest that its
bucket's filter has not seen is new; a possible hit is checked against the full
digests stored in the bucket.  Documents can be deleted again, and a filter that
overflows is rebuilt at twice the size from the stored digests.

Copies are first combined where they are read, so a text that fills a third of the
table reaches its bucket as a few rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import column, free_name
from plumbline.session import pin

#: Live digests per bucket that an index is laid out for.
BUCKET_DIGESTS = 50_000
#: Parts into which copies of one text are combined before they meet in a bucket.
PARTS = 8

INDEX = "bucket int, digest binary, keep_id {id}, n_chars long, copies long, filter binary"


def digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", ""), 256)


class CuckooFilter:
    """A set of digests in about two bytes each that allows deletion and false hits, never false misses."""

    SLOTS = 4
    KICKS = 200

    def __init__(self, capacity: int):
        self.size = 1 << max(2, (max(1, capacity) * 5 // 16).bit_length())
        self.buckets: list[list[int]] = [[] for _ in range(self.size)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[8:16], "little") & (self.size - 1)
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 & (self.size - 1))

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.buckets[a] or mark in self.buckets[b]

    def add(self, digest: bytes) -> bool:
        """False when no room was found; the filter must then be rebuilt."""
        mark, a, b = self._places(digest)
        for place in (a, b):
            if len(self.buckets[place]) < self.SLOTS:
                self.buckets[place].append(mark)
                return True
        place = b
        for kick in range(self.KICKS):
            held = self.buckets[place]
            mark, held[kick % self.SLOTS] = held[kick % self.SLOTS], mark
            place = self._other(place, mark)
            if len(self.buckets[place]) < self.SLOTS:
                self.buckets[place].append(mark)
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Take out a digest that was added before."""
        mark, a, b = self._places(digest)
        self.buckets[a if mark in self.buckets[a] else b].remove(mark)

    def to_bytes(self) -> bytes:
        return b"".join(m.to_bytes(2, "little") for held in self.buckets for m in [*held, *[0] * (self.SLOTS - len(held))])

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        found = cls(1)
        marks = memoryview(data).cast("H")
        found.size = len(marks) // cls.SLOTS
        found.buckets = [[m for m in marks[i : i + cls.SLOTS] if m] for i in range(0, len(marks), cls.SLOTS)]
        return found


class LiveBucket:
    """One bucket of the index: its filter and the stored digests with what is kept for each."""

    def __init__(self, rows: pd.DataFrame):
        stored = rows[rows["digest"].notna()]
        self.kept = {bytes(d): (k, n, c) for d, k, n, c in zip(stored["digest"], stored["keep_id"], stored["n_chars"], stored["copies"])}
        held = rows.loc[rows["filter"].notna(), "filter"]
        self.filter = CuckooFilter.from_bytes(bytes(held.iloc[0])) if len(held) else CuckooFilter(1)
        if not len(held):
            self._rebuild()

    def _rebuild(self) -> None:
        size = len(self.kept)
        while True:
            self.filter = CuckooFilter(size)
            if all(self.filter.add(d) for d in self.kept):
                return
            size = 2 * size + 8

    def insert(self, digest: bytes, doc_id, n_chars: int, copies: int) -> bool:
        """Add copies of a text; True when the digest was live already."""
        old = self.kept.get(digest) if digest in self.filter else None
        if old is None:
            self.kept[digest] = (doc_id, n_chars, copies)
            if not self.filter.add(digest):
                self._rebuild()
            return False
        best = min((old[:2], (doc_id, n_chars)), key=lambda x: (-x[1], pd.isna(x[0]), 0 if pd.isna(x[0]) else x[0]))
        self.kept[digest] = (*best, old[2] + copies)
        return True

    def delete(self, digest: bytes) -> bool:
        """Forget a text; False when it was not live."""
        if digest not in self.filter or digest not in self.kept:
            return False
        del self.kept[digest]
        self.filter.remove(digest)
        return True

    def rows(self, bucket: int) -> pd.DataFrame:
        keys = list(self.kept)
        values = list(zip(*self.kept.values())) or [(), (), ()]
        out = pd.DataFrame({"bucket": bucket, "digest": [*keys, None], "keep_id": pd.Series([*values[0], None], dtype=object), "n_chars": pd.array([*values[1], None], "Int64"), "copies": pd.array([*values[2], None], "Int64"), "filter": None}, dtype=None)
        out.loc[len(out) - 1, "filter"] = self.filter.to_bytes()
        return out


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int")


def _merge(index: DataFrame | None, changes: DataFrame, id_type: str, apply) -> DataFrame:
    schema = INDEX.format(id=id_type)
    old = index if index is not None else changes.sparkSession.createDataFrame([], schema)

    def merge(key, stored: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        live = LiveBucket(stored)
        apply(live, new)
        return live.rows(int(key[0]))

    return old.groupBy("bucket").cogroup(changes.groupBy("bucket")).applyInPandas(merge, schema)


def insert(digests: DataFrame, buckets: int, index: DataFrame | None = None) -> DataFrame:
    """Add documents ``(doc_id, digest, n_chars)`` to an index, or start one.

    Of equal digests, the longest original text stays, then the smallest id; a NULL
    id comes last.  ``buckets`` must be the same for every change of one index.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    combined = digests.groupBy("digest", part.alias("part")).agg(F.min(best).alias("best"), F.count("*").alias("copies"))
    changes = combined.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest", F.col("best.doc_id").alias("doc_id"), (-F.col("best.col1")).alias("n_chars"), "copies")

    def apply(live: LiveBucket, new: pd.DataFrame) -> None:
        for row in zip(new["digest"], new["doc_id"].astype(object), new["n_chars"], new["copies"]):
            live.insert(bytes(row[0]), None if pd.isna(row[1]) else row[1], int(row[2]), int(row[3]))

    return _merge(index, changes, digests.schema["doc_id"].dataType.simpleString(), apply)


def delete(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """Remove texts, given by ``digest``, from an index; unknown ones change nothing."""
    changes = digests.select("digest").distinct().withColumn("bucket", _bucket(F.col("digest"), buckets))

    def apply(live: LiveBucket, gone: pd.DataFrame) -> None:
        for d in gone["digest"]:
            live.delete(bytes(d))

    return _merge(index, changes, index.schema["keep_id"].dataType.simpleString(), apply)


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document: ``doc_id, digest, keep_id, group_size, kept``.

    NULL and empty texts, and texts of only white space, are copies of each other.
    Rows that repeat a ``doc_id`` with the same text are one document and share its
    decision.  An empty table gives an empty result; other columns are not read.
    """
    digests = pin(docs.select("doc_id", F.unhex(digest(F.col("text"))).alias("digest"), F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars")))
    buckets = 16 + digests.count() // BUCKET_DIGESTS
    live = insert(digests, buckets).where(F.col("digest").isNotNull()).select("digest", "keep_id", F.col("copies").alias("group_size"))
    return digests.join(live, "digest").select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, in their own columns.

    Each row is judged by its id and text.  Of copies that all lack an id, the longest stays.
    """
    gone_id, gone_digest, one = (free_name(docs, n) for n in ("gone_id", "gone_digest", "longest_row"))
    gone = pin(find_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias(gone_id), F.col("digest").alias(gone_digest)).distinct())
    own = F.unhex(digest(F.col("text")))
    left = docs.join(gone, F.col("doc_id").eqNullSafe(F.col(gone_id)) & (own == F.col(gone_digest)), "left_anti")
    longest = F.max_by(F.struct(*map(column, docs.columns)), F.struct(F.char_length("text"), "text")).alias(one)
    unnamed = left.where("doc_id is null").groupBy(own.alias(gone_digest)).agg(longest).select(f"{one}.*")
    return left.where("doc_id is not null").unionByName(unnamed)
