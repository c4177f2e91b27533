"""Groups spelling variants of words: each rare form points to the frequent one beside it.

Two words are near if one inserted, deleted or replaced character turns one into the other.
One error leaves one half of a word intact, so each word is looked up twice: its second half is
matched exactly and its first half with one error, and the other way round.  The lookups run
on FM-indexes of the vocabulary, one word after another with a delimiter: a stretch of
sorted suffixes stands for all places where the characters read so far occur, and one
more character on the left narrows it.  The second lookup is the first one on mirrored words, with
an index of their own.

Near words share the end that is matched exactly, so words meet in tiles by their last
characters, and again, mirrored, by their first ones.  Frequent ends are cut into several
tiles.  A tile returns one row per word, not one per pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.session import pin

_WORD = re.compile("[A-Za-z\\u00C0-\\u00FF]+")
#: Characters of text read at a time, and distinct words counted before they are passed on.
READ_CHARS = 1 << 20
COUNTED_WORDS = 200_000
#: Characters in the index of one tile, and words looked up together.
TILE_CHARS = 1 << 17
TOGETHER = 2048


def _stretches(text: str) -> Iterator[str]:
    """A long text in stretches that don't cut a word."""
    at = 0
    while at < len(text):
        end = at + READ_CHARS
        while end < len(text) and _WORD.match(text[end]):
            end += 1
        yield text[at:end]
        at = end


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in ``text``, A-Z as a-z; NULL texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for stretch in _stretches(text.as_py() or ""):
                    counts.update(_WORD.findall(stretch.encode().lower().decode()))  # bytes: only A-Z change
                    if len(counts) > COUNTED_WORDS:
                        yield told()
                        counts.clear()
        yield told()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """An FM-index of distinct words, each closed by a delimiter, that are given in order.

    A stretch ``low, high`` of the sorted suffixes stands for all that start with the same characters.
    """

    def __init__(self, words: list[str]):
        self.words = words
        sizes = np.array([len(w) + 1 for w in words])
        starts = np.cumsum(sizes) - sizes
        text = np.zeros(int(sizes.sum()), np.int64)
        ends = starts + sizes - 1
        inner = np.ones(len(text), bool)
        inner[ends] = False
        characters, codes = np.unique_inverse(_codes("".join(words)))
        self.characters, text[inner] = characters, codes + 1
        self.size = len(text)
        # Sorted by twice as many characters in each round; delimiters differ by their word.
        rank = text + len(words)
        rank[ends] = np.arange(len(words))
        ahead = 1
        while True:
            later = np.zeros_like(rank)
            later[:-ahead] = rank[ahead:]
            later[rank < len(words)] = 0
            order = np.lexsort((later, rank))
            new = np.r_[False, (rank[order][1:] != rank[order][:-1]) | (later[order][1:] != later[order][:-1])].cumsum()
            rank[order] = new
            if new[-1] == self.size - 1:
                break
            ahead *= 2
        before = np.r_[0, text[:-1]]  # a delimiter before the first character of each word
        before = before[order]
        self.places = np.sort(before * self.size + np.arange(self.size))

    def encode(self, words: list[str]) -> np.ndarray:
        """All characters of ``words`` as the index numbers them, from 1; unknown ones are -1."""
        codes = _codes("".join(words))
        at = np.minimum(np.searchsorted(self.characters, codes), len(self.characters) - 1)
        return np.where(self.characters[at] == codes, at + 1, -1)

    def longer(self, character: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches after reading ``character`` before what was read so far; of 0, the delimiter, the places of whole words."""
        return np.searchsorted(self.places, character * self.size + low), np.searchsorted(self.places, character * self.size + high)

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) that differ by one error before the last ``exact`` characters."""
        sizes = np.array([len(w) for w in words])
        codes, ends = np.r_[self.encode(words), -1], np.cumsum(sizes)
        letters = np.arange(1, len(self.characters) + 1)
        # Words with what they matched so far: without error, and after one.
        word, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(self.words))
        wrong = [np.zeros(0, np.int64)] * 3
        found = []
        for read in range(int(sizes.max()) + 1):
            own = codes[ends[word] - read - 1]
            open_ = read >= exact[word]
            w, a, b, o = word[open_], low[open_], high[open_], own[open_]
            left = read < sizes[w]
            each = np.repeat(np.arange(len(w)), len(letters))
            letter = np.tile(letters, len(w))
            a2, b2 = self.longer(letter, a[each], b[each])
            other = left[each] & (letter != o[each])
            inserted = [w[each], a2, b2]
            replaced = [x[other] for x in inserted]
            skipped = [x[left] for x in (w, a, b)]
            wrong = [np.concatenate(x) for x in zip(wrong, inserted)]
            some = wrong[1] < wrong[2]
            w, a, b = (x[some] for x in wrong)
            done = read == sizes[w]
            first, last = self.longer(np.zeros(int(done.sum()), np.int64), a[done], b[done])
            found.append((w[done][first < last], first[first < last]))
            w, a, b = w[~done], a[~done], b[~done]
            a, b = self.longer(codes[ends[w] - read - 1], a, b)
            wrong = [np.concatenate(x) for x in zip((w, a, b), replaced, skipped)]
            low, high = self.longer(own, low, high)
            going = (low < high) & (read < sizes[word])
            word, low, high = word[going], low[going], high[going]
            if not len(word) and not (wrong[1] < wrong[2]).any():
                break
        pairs = np.unique(np.concatenate([w * len(self.words) + v for w, v in found]))
        return np.divmod(pairs, len(self.words))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def _look_up(tile: pa.Table) -> pa.Table:
    """``word, n_near, best_n, best``: near words of a tile's words, as far as this tile and side finds them."""
    stored = sorted(r for r in zip(*(tile[c].to_pylist() for c in ("read", "word", "n", "stored"))) if r[3])
    asked = [r for r in zip(*(tile[c].to_pylist() for c in ("read", "word", "asked"))) if r[2]]
    out = []
    if stored and asked:
        mirrored = tile["side"][0].as_py() == 1
        index = WordIndex([r[0] for r in stored])
        for at in range(0, len(asked), TOGETHER):
            part = asked[at : at + TOGETHER]
            sizes = np.array([len(r[0]) for r in part])
            best: dict[int, tuple[int, int, str]] = {}
            for i, j in zip(*(x.tolist() for x in index.near([r[0] for r in part], sizes // 2 if mirrored else sizes - sizes // 2))):
                read, (other, word, n, _) = part[i][0], stored[j]
                if mirrored and other.startswith(read[: len(read) - len(read) // 2]):
                    continue  # the other side finds this pair too
                count, most, name = best.get(i, (0, -1, ""))
                best[i] = (count + 1, *((n, word) if (-n, word) < (-most, name) else (most, name)))
            out += [(part[i][1], *told) for i, told in best.items()]
    columns = list(zip(*out)) or [[]] * 4
    return pa.table(list(map(pa.array, columns, [pa.string(), pa.int64(), pa.int64(), pa.string()])), ["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame, least: int) -> DataFrame:
    """``word, n_near, best_n, best``: for each of ``words`` (word, n) with near ones, how many and the most frequent."""
    sides = words.select("word", "n", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "read")).withColumn("end", F.expr(f"right(read, {least // 2})"))
    size = F.sum(F.char_length("read") + 1)
    total = words.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    parts = sides.groupBy("side", "end").agg(F.ceil(size / TILE_CHARS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    meet = lambda i, j, stored, asked: F.struct(i.alias("i"), j.alias("j"), F.lit(stored).alias("stored"), F.lit(asked).alias("asked"))
    tiles = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.when(x == F.col("own"), F.array(meet(x, x, True, True))).otherwise(F.array(meet(F.col("own"), x, True, False), meet(x, F.col("own"), False, True)))))
    dealt = sides.join(parts, ["side", "end"]).withColumn("own", own).withColumn("tile", F.explode(tiles))
    dealt = dealt.select("side", F.pmod(F.xxhash64("end"), F.lit(1 + total // TILE_CHARS)).alias("bucket"), "tile.*", "word", "read", "n")
    found = dealt.groupBy("side", "bucket", "i", "j").applyInArrow(_look_up, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct(-F.col("best_n"), "best")).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("first.col1")).alias("best_n"), "first.best")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links of ``forms`` (word, form) lead in the end; they must not run in circles."""
    found = pin(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.join(found.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        found = pin(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not found.where("moved").take(1):
            return found.select("word", "root")


def spelling_variants(words: DataFrame, least: int = 5, often: int = 3, times: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each of ``words`` (word, n) with ``least`` characters that occurs ``often``.

    ``n_near`` counts the near words.  ``form`` is the most frequent of them, the first in code
    point order of equal ones, if it occurs at least ``times`` as often (more than once) as the
    word; ``root`` is where forms lead in the end, the word itself without one.  Rows that repeat a
    word add up; NULL words and counts are left out.  Other columns are not read.
    """
    if least < 2 or times < 2:
        raise ValueError("least and times must be 2 or more")
    summed = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n"))
    used = pin(summed.where((F.char_length("word") >= least) & (F.col("n") >= often)))
    told = used.join(near_words(used, least), "word", "left")
    better = F.col("best_n") >= times * F.col("n")
    told = pin(told.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best")).alias("form"), F.when(better, F.col("best_n")).alias("form_n")))
    return told.join(roots(told.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
