"""Packs tokenized documents into as few sequences of a fixed size as possible.

Documents are encoded, closed with an end token and cut only where they are longer than a
sequence.  How well pieces fit together depends on their lengths alone, so the packing is
planned on the number of pieces of each length, a table no longer than a sequence.  Each
bin starts with the longest piece left; a bitset of reachable sums over the available
lengths finds what fills it best (minimum bin slack).  That combination is taken out as often as
the counts allow, which is what planning bin after bin would do.

Pieces are numbered within their length where they are read, and the plan says for each
number which sequence and place it gets.  No piece is compared with another one.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from plumbline.llm.words import slices
from plumbline.session import scratch_path

#: Words and word parts whose ids a worker remembers.
REMEMBERED = 300_000
_SPACED = re.compile(r"[^\t-\r ]+")
_WIDE = re.compile(r"[^\x00-\xff]")


class Remembered(dict):
    """A function's results by argument; starts anew when full, which bounds its memory."""

    def __init__(self, make: Callable[[str | bytes], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str | bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.make(key)
        return value


class WordEncoder:
    """Token ids of texts by a byte-level BPE tokenizer that lower-cases and drops white space.

    Texts are cut at white space, which no token spans, and each distinct word is encoded once and
    remembered.  Words of texts in Latin-1, which normalisation only lower-cases, are cut further by the
    tokenizer's own pattern, and their parts are remembered too.  Other words go to the tokenizer as a whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        steps = json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        # The vocabulary writes printable Latin-1 bytes as themselves and the others, in order, as characters from 256 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.letters = {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.words, self.plain, self.written = Remembered(self._word), Remembered(self._plain_word), Remembered(self._part)

    def _part(self, part: str) -> bytes:
        written = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def _plain_word(self, word: bytes) -> bytes:
        return b"".join(map(self.written.__getitem__, self.parts.findall(word.decode("latin-1"))))

    def _word(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        plain = text.isascii() or not _WIDE.search(text)
        if plain and not self.special.search(text):
            # Bytes are split at ASCII white space only.
            return b"".join(map(self.plain.__getitem__, text.lower().encode("latin-1").split()))
        return b"".join(map(self.words.__getitem__, _SPACED.findall(text)))


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    return WordEncoder(tokenizer)


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end: int) -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` for every piece, with its ``task`` and its number ``nth`` among those of its length there."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, seen = encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        close = np.array([end], "<u4").tobytes()
        for batch in batches:
            for rows in slices(batch, "text"):
                found = []
                for row, text in enumerate(rows.column("text")):
                    ids = own.encode(text.as_py() or "") + close
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        length = len(part) // 4
                        found.append((row, piece, at // 4, length, part, task, int(seen[length])))
                        seen[length] += 1
                row, *columns = zip(*found)
                kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), *map(pa.array, columns, kinds)], ["doc_id", "piece", "start", "length", "token_ids", "task", "nth"])

    fields = T._parse_datatype_string("piece int, start long, length int, token_ids binary, task int, nth long").fields
    return docs.select("doc_id", "text").mapInArrow(cut, T.StructType([docs.schema["doc_id"], *fields]))


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, long ones first; ``counts`` has the lengths in falling order."""
    reached, steps = 1, []
    for length, count in counts.items():
        left, take = min(count, room // length), 1
        while left:
            take = min(take, left)
            more = reached | (reached << length * take) & ((2 << room) - 1)
            if more != reached:
                steps.append((length, take, reached))
                reached = more
            left, take = left - take, 2 * take
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_bins(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of piece lengths, each with the number of sequences that it fills; together they use up ``counts``."""
    left, plan = {n: counts[n] for n in sorted(counts, reverse=True) if counts[n]}, []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest(size - longest, left)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        plan.append((chosen, times))
        for n, k in chosen.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """The plan by length: from which number on pieces of a length fill which sequences, and where in them."""
    rows, given, sequence = [], {}, 0
    for chosen, times in plan:
        offset = 0
        for length, count in chosen.items():
            first = given.get(length, 0)
            rows.append((length, first, times, sequence, offset))
            given[length] = first + count * times
            offset += length * count
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, token_ids, sequence_id, offset``: where every piece of every document goes.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space.  A document is its
    ids and then ``end``; if that is more than ``size``, it is cut into pieces of ``size`` ids, the
    last one shorter.  ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's ids before it.  NULL and empty texts are an end token only.  Rows that repeat an id
    are documents of their own; an id can be NULL.  Other columns are not read.  An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "token-pieces")
    cut_documents(docs, tokenizer, size, end).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    held = pieces.groupBy("task", "length").agg(F.count("*").alias("held"))
    counts = {r["length"]: r["pieces"] for r in held.groupBy("length").agg(F.sum("held").alias("pieces")).collect()}
    lengths, firsts, times, sequences, offsets = places(plan_bins(counts, size))

    @F.arrow_udf("struct<sequence_id: long, offset: int>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            begin, stop = np.searchsorted(lengths, [n, n + 1])
            at[length == n] = begin + np.searchsorted(firsts[begin:stop], number[length == n], "right") - 1
        turn, nth = np.divmod(number - firsts[at], times[at])
        return pa.StructArray.from_arrays([pa.array(sequences[at] + nth), pa.array((offsets[at] + turn * length).astype(np.int32))], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("task", "length", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "token_ids", "place.*")
