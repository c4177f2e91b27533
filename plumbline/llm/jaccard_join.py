"""Near copies by exact Jaccard similarity of word n-grams.

Two documents link when their sets of word n-grams share at least a given percentage.
The join narrows down in steps, none of which loses a link:

1. A document that links to another has nearly all its n-grams in common with it, so
   documents with too many n-grams of their own drop out.
2. Equal sets are compared as one.
3. Sharing that much means sharing one of the rarest n-grams of both.  Documents with such an
   n-gram in common meet in a tile, ordered by set size, where each looks at partners within
   the allowed size band only.  Hashed bitmaps bound how much two sets can share.
4. Sets that may link, directly or through others, meet in tiles once more, where every
   link is found and counted.  Each pair meets in one tile only, so the counts add up, and
   no row is made per pair.

N-grams are 64-bit hashes.  Frequent ones, such as licence lines, are noted in a bitmap of
fixed size and come last in the order of rarity; the order decides the amount of work, never the
result.  Large groups are cut into several tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import free_name
from plumbline.llm.components import components
from plumbline.llm.words import SPACED_FOLDED, by_part, hash_words, mix, pack, release_memory, slices, unpack, windows
from plumbline.session import pin

#: Text bytes in which frequent n-grams are looked for, and how often they occur there.
LOCAL_BYTES = 16 << 20
FREQUENT = 4
FREQUENT_BITS = 22
#: N-grams in one half of a tile; larger groups are compared in several tiles.
TILE_GRAMS = 1 << 20
#: Documents in one half of a tile.
TILE_DOCS = 4096
#: Smaller sets are counted whole when documents with n-grams of their own are sorted out.
SMALL = 200
#: Stand for an n-gram's document where it has several or doesn't count; no document may have these ids.
NOBODY, SEVERAL = -(1 << 63), 1 - (1 << 63)


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; fewer than ``n`` words count as one n-gram."""
    words, bounds = hash_words(texts, SPACED_FOLDED)
    grams, cuts = windows(words, bounds, n)
    grams = mix(grams)
    out = []
    for i in range(len(bounds) - 1):
        own = grams[cuts[i] : cuts[i + 1]]
        if not len(own) and bounds[i + 1] > bounds[i]:
            short = words[bounds[i] : bounds[i + 1]]
            own = mix(windows(short, np.array([0, len(short)]), len(short))[0] + np.uint64(len(short)))
        own = np.sort(own)
        out.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return out


def frequent_grams(docs: DataFrame, n: int) -> bytes:
    """A bitmap of n-grams that many documents share, 2**FREQUENT_BITS bits whatever the input."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for rows in slices(batch, "text", LOCAL_BYTES):
                grams = np.sort(np.concatenate(gram_sets(rows.column("text"), n)))
                often = grams[FREQUENT - 1 :][grams[FREQUENT - 1 :] == grams[: len(grams) - FREQUENT + 1]] if len(grams) >= FREQUENT else grams[:0]
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(often >> np.uint64(64 - FREQUENT_BITS)).astype(np.int64) + 1)], ["slot"])

    found = docs.select("text").mapInArrow(find, "slot long")
    parts = found.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    flags = np.zeros((1 << FREQUENT_BITS) // 8, np.uint8)
    for part, bits in parts.collect():
        flags[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return flags.tobytes()


def rarest(grams: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """As many of the set's rarest n-grams as are needed to meet every set that shares ``percent`` of it."""
    size = len(grams) - -(-len(grams) * percent // 100) + 1
    often = frequent[(grams >> np.uint64(64 - FREQUENT_BITS)).astype(np.int64)]
    return np.concatenate([grams[~often], grams[often]])[:size] if len(grams) else grams


def shared_documents(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc``: the documents with so many n-grams that others have too that they may link.

    Large sets are judged by the part of the hash range that holds twice the share by
    which linked sets may differ.  N-grams that occur twice where texts are read are settled
    there, so a widespread one is sent once per slice of text.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * partitions
    cuts = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    limit = np.uint64(min((1 << 64) - 1, (2 * (100 - percent) << 64) // 100))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for rows in slices(batch, "text", LOCAL_BYTES):
                sets = gram_sets(rows.column("text"), n)
                ids = rows.column("doc").to_numpy()
                sent, counted = [], []
                for grams in sets:
                    inside = int(np.searchsorted(grams, limit))
                    sent.append(grams if len(grams) * percent < SMALL * 100 else grams[:inside])
                    counted.append(len(grams) if len(grams) < SMALL else inside)
                sizes = np.array([len(x) for x in sent])
                grams, row = np.concatenate(sent), np.repeat(np.arange(len(sent)), sizes)
                counts = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.array(counted)[row]
                order = np.argsort(grams, kind="stable")
                grams, row, counts = grams[order], row[order], counts[order]
                first = np.r_[True, grams[1:] != grams[:-1]][: len(grams)]
                single = first & np.r_[first[1:], True][: len(grams)]
                needed = np.array([c - (len(g) - -(-len(g) * percent // 100)) for c, g in zip(counted, sets)])
                found = np.bincount(row[counts & ~single], minlength=len(sets))
                used = np.array([len(g) > 0 for g in sets])
                part, docs, shared = by_part(ids[used], (found - needed)[used], buckets)
                yield _batch(part, part, docs, shared)
                owner = np.where(single & counts, ids[row], NOBODY)[first]
                twice = ~single[first]
                grams = grams[first]
                at = np.searchsorted(grams, cuts)
                owner[twice] = SEVERAL
                yield _batch(np.arange(buckets), [None] * buckets, np.split(owner, at), np.split(grams, at))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        grams, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            yield batch.filter(batch.column("part").is_valid()).select(["part", "docs", "content"])
            packed = batch.filter(batch.column("part").is_null())
            grams += [unpack(x.as_buffer()) for x in packed.column("content")]
            owners += [unpack(x.as_buffer()).view(np.int64) for x in packed.column("docs")]
        grams, owners = np.concatenate(grams), np.concatenate(owners)
        order = np.argsort(grams)
        grams, owners = grams[order], owners[order]
        same = grams[1:] == grams[:-1]
        shared = (np.r_[False, same] | np.r_[same, False])[: len(grams)] & (owners > SEVERAL)
        part, docs, times = by_part(*np.unique_counts(owners[shared]), buckets)
        yield _batch(part, part, docs, times).select(["part", "docs", "content"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, shared = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            docs += [unpack(x.as_buffer()).view(np.int64) for x in batch.column("docs")]
            shared += [unpack(x.as_buffer()).view(np.int64) for x in batch.column("content")]
        found, row = np.unique_inverse(np.concatenate(docs))
        sums = np.zeros(len(found), np.int64)
        np.add.at(sums, row, np.concatenate(shared))
        yield pa.RecordBatch.from_arrays([pa.array(found[sums >= 0], pa.int64())], ["doc"])

    packed = docs.mapInArrow(send, "bucket int, part int, docs binary, content binary")
    counted = packed.repartition(partitions, "bucket").mapInArrow(count, "part int, docs binary, content binary")
    return counted.repartition(partitions, "part").mapInArrow(total, "doc long")


def _batch(bucket, part, docs: list[np.ndarray], content: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(part, pa.int32()), pa.array(map(pack, docs), pa.binary()), pa.array(map(pack, content), pa.binary())], ["bucket", "part", "docs", "content"])


class Forest:
    """Groups of items that are joined one pair at a time."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def top(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.top(i), self.top(j)
        self.above[max(i, j)] = min(i, j)


def signature(grams: np.ndarray) -> np.ndarray:
    """A bitmap with a bit for the hash of each n-gram, one to two bits long for each."""
    size = 1 << max(6, len(grams).bit_length())
    bits = np.zeros(size, bool)
    bits[(grams & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _fold(mark: np.ndarray, size: int) -> np.ndarray:
    """The bitmap of the same set at a smaller size."""
    while len(mark) > size:
        mark = mark[: len(mark) // 2] | mark[len(mark) // 2 :]
    return mark


def near_pairs(sizes: np.ndarray, marks: list[np.ndarray], halves: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sets of a tile, each with those of its size or larger that may share ``percent`` by size and bitmap.

    Of a tile with two halves, only pairs across are looked at.
    """
    order = np.argsort(sizes, kind="stable")
    size, half, marks = sizes[order], halves[order], [marks[i] for i in order]
    across, near, begin, width = half.min() != half.max(), None, 0, 0
    for i in range(len(order) - 1):
        end = int(np.searchsorted(size, size[i] * 100 // percent, "right"))
        if end <= i + 1:
            continue
        if len(marks[i]) != width:
            begin, width = i, len(marks[i])
            last = max(j for j in range(i, len(order)) if len(marks[j]) == width)
            near = np.stack([_fold(m, width) for m in marks[i : int(np.searchsorted(size, size[last] * 100 // percent, "right"))]])
        own, others, n = near[i - begin], near[i + 1 - begin : end - begin], size[i + 1 : end]
        most = np.minimum(size[i] - np.bitwise_count(own & ~others).sum(1, dtype=np.int64), n - np.bitwise_count(others & ~own).sum(1, dtype=np.int64))
        possible = 100 * most >= percent * (size[i] + n - most)
        if across:
            possible &= half[i + 1 : end] != half[i]
        if possible.any():
            yield int(order[i]), order[i + 1 : end][possible]


def joining_pairs(sizes: np.ndarray, marks: list[np.ndarray], halves: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough of a tile's near pairs to join all sets that near pairs join."""
    forest, pairs = Forest(len(sizes)), []
    for i, others in near_pairs(sizes, marks, halves, percent):
        for j in others.tolist():
            if forest.top(i) != forest.top(j):
                forest.join(i, j)
                pairs.append((i, j))
        if len(pairs) == len(sizes) - 1:
            break
    return pairs


class Overlaps:
    """How many n-grams a set shares with each set of a tile.

    An n-gram lists the sets that have it or, if most have it, those that lack it.  Near
    copies differ in few n-grams, so their lists stay short however many they are.
    """

    def __init__(self, sets: list[np.ndarray]):
        total = len(sets)
        row = np.repeat(np.arange(total), [len(x) for x in sets])
        gram = np.unique_inverse(np.concatenate(sets)).inverse_indices
        held = np.bincount(gram)
        common = np.flatnonzero(2 * held > total)
        usual = 2 * held[gram] > total
        lacks = np.ones((len(common), total), bool)
        lacks[np.searchsorted(common, gram[usual]), row[usual]] = False
        self.common, self.lacking = len(common), lacks.sum(0)
        which, lacking = np.nonzero(lacks)
        listed = ~usual & (held[gram] > 1)
        gram, row = np.r_[gram[listed], common[which]], np.r_[row[listed], lacking]
        order = np.argsort(gram, kind="stable")
        gram, self.rows = gram[order], row[order]
        self.starts = np.searchsorted(gram, np.arange(len(held) + 1))
        order = np.argsort(self.rows, kind="stable")
        self.own = np.split(gram[order], np.searchsorted(self.rows[order], np.arange(1, total)))

    def shared(self, i: int) -> np.ndarray:
        begin, end = self.starts[self.own[i]], self.starts[self.own[i] + 1]
        sizes = end - begin
        at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        return self.common - self.lacking[i] - self.lacking + np.bincount(self.rows[at], minlength=len(self.own))


def count_links(sizes: np.ndarray, halves: np.ndarray, percent: int, sets: list[np.ndarray], copies: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many documents each set of a tile links to, and enough of the links to join all linked sets.

    A set stands for as many documents as it has ``copies``.
    """
    found, group, joining, overlaps = np.zeros(len(sets), np.int64), np.arange(len(sets)), [], None
    for i, others in near_pairs(sizes, [signature(x) for x in sets], halves, percent):
        overlaps = overlaps or Overlaps(sets)
        shared = overlaps.shared(i)[others]
        linked = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
        found[i] += copies[linked].sum()
        found[linked] += copies[i]
        groups, first = np.unique(group[linked], return_index=True)
        new = groups != group[i]
        if new.any():
            joining += [(i, j) for j in linked[first[new]].tolist()]
            group[np.isin(group, groups)] = group[i]
    return found, joining


def _tiles(rows: DataFrame, group: str, parts: DataFrame) -> DataFrame:
    """Rows of each group dealt into its ``parts`` halves, and each half paired with every other in a tile."""
    half = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    dealt = rows.join(parts, group).withColumn("half", half).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"i": F.least("half", "other"), "j": F.greatest("half", "other")}).drop("parts", "other")


def _compare(tiles: DataFrame, group: str, percent: int, exact: bool) -> DataFrame:
    """``a, b``: pairs that join the sets of each tile; ``content`` has the sets, or else their bitmaps.

    If ``exact``, the pairs are links, and rows without ``b`` tell the ``n_links`` of ``a`` in one tile.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        rows = (row for batch in batches for row in zip(*(c if pa.types.is_binary(c.type) else c.to_pylist() for c in batch.columns)))
        for (_, i, j), tile in groupby(rows, key=lambda r: r[:3]):
            _, _, _, halves, ids, sizes, content, *copies = zip(*tile)
            if len(ids) == 1 or i != j and len(set(halves)) == 1:
                continue
            ids, sizes, halves = np.array(ids), np.array(sizes, np.int64), np.array(halves)
            content = [np.frombuffer(c.as_buffer(), np.uint64) for c in content]
            if exact:
                found, pairs = count_links(sizes, halves, percent, content, np.array(copies[0]))
                some = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.nulls(len(some), pa.int64()), pa.array(found[some])], ["a", "b", "n_links"])
            else:
                pairs = joining_pairs(sizes, content, halves, percent)
            if pairs:
                a, b = ids[np.array(pairs).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())][: 2 + exact], ["a", "b", "n_links"][: 2 + exact])

    keys = [group, "i", "j"]
    columns = [*keys, "half", "doc", "n", "content", *["copies"][:exact]]
    return tiles.select(columns).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long" + ", n_links long" * exact)


def possible_links(sets: DataFrame, frequent: bytes, percent: int) -> DataFrame:
    """``a, b``: joins all sets (doc, n, grams) that have one of their rarest n-grams in common and may link by their bitmaps."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(np.frombuffer(frequent, np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            keys = [rarest(np.frombuffer(g.as_buffer(), np.uint64), flags, percent) for g in batch.column("grams")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(batch.column("doc").to_numpy(), [len(k) for k in keys]))], ["gram", "doc"])

    @F.arrow_udf("binary")
    def mark(grams: pa.Array) -> pa.Array:
        return pa.array([signature(np.frombuffer(g.as_buffer(), np.uint64)).tobytes() for g in grams], pa.binary())

    keys = sets.select("doc", "grams").mapInArrow(read, "gram long, doc long")
    met = keys.groupBy("gram").agg(F.count("*").alias("members")).where("members > 1").select("gram", F.ceil(F.col("members") / TILE_DOCS).cast("int").alias("parts"))
    tiles = _tiles(keys, "gram", met).join(sets.select("doc", "n", mark("grams").alias("content")), "doc")
    return _compare(tiles, "gram", percent, exact=False).distinct()


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every document.

    Texts are compared by their distinct runs of ``n`` words, A-Z as a-z; a shorter text
    is one run.  ``component_id`` is the smallest id that links lead to, the document's own
    if it has none; ``n_links`` counts the documents that it links to directly.  NULL texts and
    texts without words have no runs and no links.  Documents without an id have no component
    and no links.  Ids must be whole numbers; rows that repeat an id are documents
    of their own.  Other columns are not read.
    """
    return _near_copies(docs, n, percent)


def _near_copies(docs: DataFrame, n: int, percent: int, *more: str) -> DataFrame:
    """``near_copies`` with ``more`` columns of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text", *more)
    frequent = frequent_grams(docs, n)
    repeated = texts.where("doc is not null").groupBy("doc").count().where("count > 1").select("doc")
    shared = shared_documents(texts.where("doc is not null and text is not null"), n, percent)
    shared = shared.unionByName(repeated).distinct().withColumn("may_link", F.lit(True))

    @F.arrow_udf("struct<n: int, same: binary, grams: binary>")
    def measure(texts: pa.Array, may_link: pa.Array) -> pa.Array:
        wanted, sizes, same, grams = may_link.is_valid().to_pylist(), [], [], []
        for rows in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            for own in gram_sets(rows.column(0), n):
                held = own.tobytes() if wanted[len(sizes)] else None
                sizes.append(len(own))
                same.append(held and sha256(held).digest()[:16])
                grams.append(held)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(same, pa.binary()), pa.array(grams, pa.binary())], ["n", "same", "grams"])

    sets = pin(texts.join(shared, "doc", "left").select("doc", *more, measure("text", "may_link").alias("set")).select("doc", *more, "set.*"))
    one = sets.where("n > 0 and same is not null").groupBy("same").agg(F.min("doc").alias("first"), F.count("*").alias("copies"), F.any_value("n").alias("n"), F.any_value("grams").alias("grams"))
    distinct = pin(one.withColumn("doc", F.xxhash64("same")))

    met = components(possible_links(distinct, frequent, percent))
    heads = met.select(F.col("component").alias("doc"), F.col("component").alias("family")).distinct()
    members = met.select(F.col("node").alias("doc"), F.col("component").alias("family")).unionByName(heads).join(distinct.select("doc", "n", "copies", F.col("grams").alias("content")), "doc")
    parts = members.groupBy("family").agg(F.ceil(F.greatest(F.sum("n") / TILE_GRAMS, F.count("*") / TILE_DOCS)).cast("int").alias("parts"))
    links = pin(_compare(_tiles(members, "family", parts), "family", percent, exact=True))
    found = components(links.where("b is not null"))
    counts = links.where("b is null").groupBy(F.col("a").alias("doc")).agg(F.sum("n_links").alias("others"))
    grouped = distinct.select("same", "doc", "first", "copies").join(found.withColumnRenamed("node", "doc"), "doc", "left").join(counts, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    told = grouped.join(lowest, "component").select("same", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = sets.where("n > 0 and same is not null").join(told, "same").select("doc", "n", "component_id", "n_links", *more)
    alone = sets.where("n = 0 or same is null").select("doc", "n", F.col("doc").alias("component_id"), F.lit(0).cast("long").alias("n_links"), *more)
    own_id = docs.schema["doc_id"].dataType
    return linked.unionByName(alone).select(F.col("doc").cast(own_id).alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.col("component_id").cast(own_id).alias("component_id"), "n_links", *more)


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, in the columns of ``docs``.

    Each row is judged by its own text.  Rows without an id come last, in an order that their
    texts give; near copies that share the smallest id all stay.
    """
    last = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    own = F.coalesce(F.col("doc_id").cast("long"), last)
    row = F.xxhash64(own, "text")
    found = _near_copies(docs.select(own.alias("doc_id"), "text", row.alias("row")), n, percent, "row")
    gone = free_name(docs, "gone_row")
    return docs.join(found.where("component_id != doc_id").select(F.col("row").alias(gone)), row == F.col(gone), "left_anti")
