"""Removal of word passages that an earlier document has already.

Every run of ``size`` words gets a Rabin-Karp hash.  The hashes are packed by hash
range and meet in Spark, where each is counted against the smallest document that
has it.  All runs of a document that also start in an earlier one are merged into
maximal intervals, and the words in them are removed.

A passage that fills a third of the documents does not gather in one place: where
texts are read, only the smallest document of each slice claims a hash, and the
others already know that they repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.words import SPACED, by_part, hash_words, pack, slices, unpack, windows

#: Text bytes whose windows are compared where they are read, before anything is sent.
LOCAL_BYTES = 16 << 20
#: Hash ranges per shuffle partition.
RANGES = 4

PACKED = "bucket int, part int, docs binary, hashes binary"


def _batch(bucket, part, docs: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(part, pa.int32()), pa.array(map(pack, docs), pa.binary()), pa.array(map(pack, hashes), pa.binary())], ["bucket", "part", "docs", "hashes"])


def _repeats(docs: np.ndarray, hashes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Repeated windows and their documents, packed for each part of the documents."""
    part, docs, hashes = by_part(docs, hashes, parts)
    return _batch(part, part, docs, hashes)


def _claims(size: int, buckets: int, parts: int):
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", LOCAL_BYTES):
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                order = np.argsort(ids, kind="stable")
                words, bounds = hash_words(rows.column("text").take(pa.array(order)), SPACED)
                hashes, bounds = windows(words, bounds, size)
                if not len(hashes):
                    continue
                owner = np.repeat(ids[order], np.diff(bounds))
                order = np.argsort(hashes, kind="stable")  # equal hashes stay in the order of their documents
                hashes, owner = hashes[order], owner[order]
                first = np.r_[True, hashes[1:] != hashes[:-1]]
                later = owner != owner[first][np.cumsum(first) - 1]
                later[1:] &= first[1:] | (owner[1:] != owner[:-1])
                yield _repeats(owner[later], hashes[later], parts)
                hashes, owner = hashes[first], owner[first]
                cuts = np.searchsorted(hashes, edges)
                yield _batch(np.arange(buckets), [None] * buckets, np.split(owner, cuts), np.split(hashes, cuts))

    return read


def _resolve(parts: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            yield batch.filter(batch.column("part").is_valid()).select(["part", "docs", "hashes"])
            claims = batch.filter(batch.column("part").is_null())
            hashes += [unpack(x.as_buffer()) for x in claims.column("hashes")]
            owners += [unpack(x.as_buffer()).view(np.int64) for x in claims.column("docs")]
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        if len(hashes):
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            first = np.r_[True, hashes[1:] != hashes[:-1]]
            later = owners > np.minimum.reduceat(owners, np.flatnonzero(first))[np.cumsum(first) - 1]
            yield _repeats(owners[later], hashes[later], parts).select(["part", "docs", "hashes"])

    return compare


def repeated_windows(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """``part, docs, hashes``: windows that also start in a document with a smaller id, packed by ``doc_id`` modulo ``parts``."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    packed = texts.mapInArrow(_claims(size, RANGES * partitions, parts), PACKED)
    return packed.repartition(partitions, "bucket").mapInArrow(_resolve(parts), "part int, docs binary, hashes binary")


def _remove(text: str, known: np.ndarray, size: int) -> tuple[int, int, list[tuple[int, int]], str]:
    """Word count, removed words, removed intervals and kept words of a text with the given repeated windows."""
    words = text.encode().split()
    if not len(known):
        return len(words), 0, [], b" ".join(words).decode()
    hashed, _ = windows(*hash_words(pa.array([text]), SPACED), size)
    at = np.flatnonzero(np.isin(hashed, known))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + size, -1)
    keep = np.cumsum(cover)[:-1] == 0
    edges = np.flatnonzero(np.diff(np.r_[True, keep, True].astype(np.int8)))
    return len(words), len(words) - int(keep.sum()), [tuple(x) for x in edges.reshape(-1, 2).tolist()], b" ".join(compress(words, keep)).decode()


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, removed, kept`` for every document.

    ``removed`` lists maximal intervals of word positions (end exclusive) and ``kept``
    is the remaining words joined by one space.  Windows are judged on the texts as they
    came in.  NULL and empty texts have no words; texts shorter than a window stay whole,
    and so do documents without an id.  Ids must be whole numbers; rows that share an
    id never repeat each other.
    """
    parts = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(span), pa.string()]

    def clean(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        owners = np.concatenate([np.zeros(0, np.int64), *(unpack(x.as_buffer()).view(np.int64) for x in repeats["docs"])])
        hashes = np.concatenate([np.zeros(0, np.uint64), *(unpack(x.as_buffer()) for x in repeats["hashes"])])
        order = np.argsort(owners, kind="stable")
        owners, hashes = owners[order], hashes[order]
        ids = texts["doc_id"].to_pylist()
        begins, ends = (np.searchsorted(owners, [-1 if i is None else i for i in ids], side) for side in ("left", "right"))
        rows = [(i, *_remove(t.as_py() or "", hashes[a:b] if i is not None else hashes[:0], size)) for i, t, a, b in zip(ids, texts["text"], begins, ends)]
        columns = list(zip(*rows)) or [[]] * 5
        columns[3] = [[{"start": a, "end": b} for a, b in spans] for spans in columns[3]]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "n_words", "n_removed", "removed", "kept"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.lit(parts)).cast("int").alias("part"))
    cleaned = texts.groupBy("part").cogroup(repeated_windows(docs, size, parts).groupBy("part")).applyInArrow(clean, "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept string")
    return cleaned.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
