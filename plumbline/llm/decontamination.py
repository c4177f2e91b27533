"""Benchmark passages in training texts, found through a positional inverted index.

A phrase occurs where the positions of its terms, each less its offset in the phrase,
meet in one place.  The search starts from the term of each phrase that is rarest in
the training texts, so only few places need a closer look, and the index stores only
postings of test terms near such rarest terms: no match can lie elsewhere.

Terms that occur close together in any order are found as well, through an index
that stores all their postings.

Which terms matter is told to the readers of the training texts by bitmaps of
fixed size, so nothing that grows with either side is broadcast.  A term that falls
on another's bit costs some postings, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import free_name
from plumbline.llm.words import ALNUM_FOLDED, hash_words, slices
from plumbline.session import pin

#: Bits of the term bitmaps: 2**SLOT_BITS, 128 KB.
SLOT_BITS = 20
_SHIFT = 64 - SLOT_BITS

TERMS = "item long, item_id string, place int, word long, size int"
POSTINGS = "doc long, n_words int, places array<int>, words array<long>"


def _slot(word: Column) -> Column:
    return F.shiftrightunsigned(word, _SHIFT)


def _bitmap(slots: DataFrame) -> np.ndarray:
    """The given slots as a fixed-size array of flags; at most 2**SLOT_BITS bits reach the driver."""
    place = F.col("slot") + 1
    parts = slots.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    flags = np.zeros(1 << SLOT_BITS, bool)
    for part, bits in parts.collect():
        found = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
        flags[(part - 1) * len(found) : part * len(found)] = found
    return flags


def item_terms(items: DataFrame) -> DataFrame:
    """The words of ``items`` (item_id, text): ``item, item_id, place, word, size``.

    ``item`` stands for a text's whole word sequence, so equal texts are searched once.
    Items without words have no terms.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = hash_words(batch.column("text"), ALNUM_FOLDED)
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            item = [int.from_bytes(sha256(words[a:b].tobytes()).digest()[:8], "little", signed=True) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.array(item, np.int64)[row]), batch.column("item_id").take(pa.array(row)), pa.array((np.arange(len(words)) - bounds[:-1][row]).astype(np.int32)),
                pa.array(words.view(np.int64)), pa.array(sizes[row].astype(np.int32))], ["item", "item_id", "place", "word", "size"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, TERMS)


def term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``slot, seen``: how often the test terms on each bit occur in all training texts."""
    tested = _bitmap(terms.select(_slot(F.col("word")).alias("slot")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                words, _ = hash_words(rows.column("text"), ALNUM_FOLDED)
                at = (words >> np.uint64(_SHIFT)).astype(np.int64)
                np.add.at(seen, at[tested[at]], 1)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["slot", "seen"])

    return texts.select("text").mapInArrow(count, "slot long, seen long").groupBy("slot").agg(F.sum("seen").alias("seen"))


def rarest_terms(terms: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """``item, place, word``: for each window of ``size`` words, or whole shorter item, its rarest term."""
    known = terms.select("item", "place", "word", "size").distinct().join(counts, _slot(F.col("word")) == F.col("slot"), "left")
    length = F.least(F.col("size"), F.lit(size))
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - length + 1), F.least(F.col("place"), F.col("size") - length))
    rarest = F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word", "place")).alias("rarest")
    return known.select("*", F.explode(starts).alias("start")).groupBy("item", "start").agg(rarest).select("item", "rarest.place", "rarest.word").distinct()


def build_index(texts: DataFrame, terms: DataFrame, anchors: DataFrame | None = None, size: int = 1) -> DataFrame:
    """Per text (doc, text): its word count and its postings of test terms, stored for several reads.

    With ``anchors``, only postings less than ``size`` words from an anchor term are stored.
    """
    tested = np.packbits(_bitmap(terms.select(_slot(F.col("word")).alias("slot"))))
    rare = tested if anchors is None else np.packbits(_bitmap(anchors.select(_slot(F.col("word")).alias("slot"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_tested, is_rare = np.unpackbits(tested).astype(bool), np.unpackbits(rare).astype(bool)
        for batch in batches:
            for rows in slices(batch, "text"):
                words, bounds = hash_words(rows.column("text"), ALNUM_FOLDED)
                slot = (words >> np.uint64(_SHIFT)).astype(np.int64)
                anchor = np.flatnonzero(is_rare[slot])
                row = np.searchsorted(bounds, anchor, "right") - 1
                near = np.zeros(len(words) + 1, np.int64)
                np.add.at(near, np.maximum(anchor - size + 1, bounds[row]), 1)
                np.add.at(near, np.minimum(anchor + size, bounds[row + 1]), -1)
                kept = np.flatnonzero((np.cumsum(near)[:-1] > 0) & is_tested[slot])
                cuts = np.searchsorted(kept, bounds)
                place = kept - bounds[np.searchsorted(bounds, kept, "right") - 1]
                lists = lambda values: pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(np.diff(bounds).astype(np.int32)), lists(place.astype(np.int32)), lists(words[kept].view(np.int64))], ["doc", "n_words", "places", "words"])

    return pin(texts.select("doc", "text").mapInArrow(read, POSTINGS))


def postings(index: DataFrame) -> DataFrame:
    """The index by term: ``word, doc, place``."""
    held = index.where(F.size("places") > 0).dropDuplicates(["doc"])
    return held.select("doc", F.inline(F.arrays_zip("places", "words"))).select(F.col("words").alias("word"), "doc", F.col("places").alias("place"))


def phrase_matches(found: DataFrame, terms: DataFrame, anchors: DataFrame, size: int) -> DataFrame:
    """``doc, item, start, end``: maximal runs of at least ``size`` words (or a whole shorter item) that occur exactly.

    Each place of a rarest term gives one alignment of item and text.  The postings of
    all terms on that alignment are intersected; unbroken runs are matches.
    """
    seeds = found.join(anchors.withColumnRenamed("place", "at"), "word").select("doc", "item", (F.col("place") - F.col("at")).alias("shift")).distinct()
    wanted = terms.select("item", F.col("place").alias("at"), "word", "size").distinct()
    aligned = seeds.join(wanted, "item").withColumn("place", F.col("shift") + F.col("at")).join(found, ["doc", "place", "word"], "left_semi")
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("at"))
    runs = aligned.withColumn("run", run).groupBy("doc", "item", "shift", "run", "size").agg(F.min("place").alias("start"), (F.max("place") + 1).alias("end"))
    return runs.where(F.col("end") - F.col("start") >= F.least(F.col("size"), F.lit(size))).select("doc", "item", "start", "end")


def proximity_matches(found: DataFrame, queries: DataFrame, slop: int) -> DataFrame:
    """``query, doc, start``: places from which all terms of a query occur within ``slop`` words, in any order.

    ``queries`` has rows ``query, word``.  Places are looked up in stretches of ``slop``
    words, so each posting meets only its own and the next stretch.
    """
    needed = queries.distinct().withColumn("terms", F.count("*").over(Window.partitionBy("query")))
    hits = found.join(needed, "word").withColumn("stretch", F.floor(F.col("place") / slop))
    starts = hits.select("query", "doc", F.col("place").alias("start"), F.explode(F.array("stretch", F.col("stretch") + 1)).alias("stretch")).distinct()
    near = starts.join(hits, ["query", "doc", "stretch"]).where(F.col("place").between(F.col("start"), F.col("start") + slop - 1))
    return near.groupBy("query", "doc", "start", "terms").agg(F.count_distinct("word").alias("n")).where(F.col("n") == F.col("terms")).select("query", "doc", "start")


def find_nearby_terms(docs: DataFrame, queries: DataFrame, slop: int) -> DataFrame:
    """``item_id, doc_id, start``: places in ``docs`` from which all words of a query occur within ``slop`` words, in any order.

    ``queries`` has rows ``item_id, text``; a word that a query repeats counts once.  Finds
    passages whose words were moved or have others between them.  ``start`` counts words from
    0.  NULL texts and texts without words match nothing.
    """
    doc = F.xxhash64("doc_id", "text").alias("doc")
    terms = pin(item_terms(queries))
    found = postings(build_index(docs.select(doc, "text"), terms))
    matches = proximity_matches(found, terms.select(F.col("item").alias("query"), "word"), slop)
    named = matches.join(terms.select(F.col("item").alias("query"), "item_id").distinct(), "query")
    return named.join(docs.select("doc_id", doc), "doc").select("item_id", "doc_id", "start")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 13, share: int = 20) -> DataFrame:
    """For every document: ``doc_id, n_words, n_hit, item_ids, contaminated``.

    ``n_hit`` counts words inside passages of ``size`` words that an item has too (or
    inside a whole shorter item); ``item_ids`` lists those items as sorted text.  A document
    is contaminated when at least one word in ``share`` is hit.  NULL and empty texts have no
    words and no hits; items without words match nothing and items without an id are
    matched but not listed.  Other columns are not read.
    """
    doc = F.xxhash64("doc_id", "text").alias("doc")
    texts = docs.select(doc, "text")
    terms = pin(item_terms(items))
    anchors = pin(rarest_terms(terms, term_counts(texts, terms), size))
    index = build_index(texts, terms, anchors, size)
    matches = pin(phrase_matches(postings(index), terms, anchors, size))
    before = F.max("end").over(Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    covered = matches.withColumn("hit", F.greatest(F.lit(0), F.col("end") - F.greatest(F.col("start"), F.coalesce(before, F.lit(0)))))
    hits = covered.groupBy("doc").agg(F.sum("hit").alias("n_hit"))
    named = matches.select("doc", "item").distinct().join(terms.select("item", "item_id").distinct(), "item").groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    none = F.array().cast("array<string>")
    counted = index.select("doc", "n_words").dropDuplicates(["doc"]).join(hits, "doc", "left").join(named, "doc", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return docs.select("doc_id", doc).join(counted, "doc").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"), ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 13, share: int = 20) -> DataFrame:
    """The documents that are not contaminated, in their own columns; each row is judged by its own text."""
    row = F.xxhash64("doc_id", "text")
    name = free_name(docs, "gone_row")
    gone = find_contamination(docs.select(row.alias("doc_id"), "text"), items, size, share).where("contaminated").select(F.col("doc_id").alias(name))
    return docs.join(gone, row == F.col(name), "left_anti")
