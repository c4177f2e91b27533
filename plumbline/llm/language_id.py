"""Language of a text, by a bidirectional gated recurrent network over bytes.

The network reads each word's UTF-8 bytes forwards and backwards and gives every letter
position a probability for each language.  A document's probabilities are the mean over all
its letter positions.  As the network starts afresh at each word, words that repeat
are read once per worker and remembered, so whole documents cost little more than their new words.

The network is trained in numpy by backpropagation through time on words of a
bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.words import release_memory, slices

#: Training sample: about so many documents for each language, and at most so many distinct words of them.
SAMPLE_DOCUMENTS = 400
SAMPLE_WORDS = 20_000
#: Longer words, such as whole sentences in scripts without blanks, are read in pieces of so many letters.
PIECE_LETTERS = 24
HIDDEN = 16
#: Words a worker remembers before it starts anew; bounds its memory, not the result.
REMEMBERED = 150_000
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Network:
    """Weights: per direction a table of byte inputs and a recurrent matrix, then one output layer."""

    languages: list[str]
    inputs: np.ndarray  # direction, byte, gates
    recurrent: np.ndarray  # direction, hidden, gates
    output: np.ndarray  # hidden of both directions and a constant, language

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> Network:
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(languages, draw(2, 256, 3 * HIDDEN), draw(2, HIDDEN, 3 * HIDDEN), draw(2 * HIDDEN + 1, len(languages)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def pad(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as rows of bytes, read forwards and backwards, with their lengths; empty places are 0."""
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max())
    forward = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    backward = np.frombuffer(b"".join(w[::-1].ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    return forward, backward, sizes


def _read(net: Network, side: int, letters: np.ndarray, kept: list | None = None) -> np.ndarray:
    """The hidden state after each byte: place, word, hidden.  ``kept`` collects what training needs."""
    state = np.zeros((len(letters), HIDDEN), np.float32)
    out = np.empty((letters.shape[1], *state.shape), np.float32)
    for t in range(letters.shape[1]):
        given, own = net.inputs[side][letters[:, t]], state @ net.recurrent[side]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if kept is not None:
            kept.append((state, own[:, 2 * HIDDEN :], update, reset, new))
        state = new + update * (state - new)
        out[t] = state
    return out


def _turned(states: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Brings states read backwards to the places of their letters, and the other way round."""
    place = np.arange(len(states))[:, None]
    return states[np.where(place < sizes, sizes - 1 - place, place), np.arange(len(sizes))]


def label(net: Network, words: list[bytes], kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language probabilities of every position (place, word, language), the joined states and a mask of real places."""
    forward, backward, sizes = pad(words)
    ahead, back = _read(net, 0, forward, kept and kept[0]), _turned(_read(net, 1, backward, kept and kept[1]), sizes)
    states = np.concatenate([ahead, back, np.ones((*ahead.shape[:2], 1), np.float32)], 2)
    scores = states @ net.output
    scores = np.exp(scores - scores.max(2, keepdims=True))
    return scores / scores.sum(2, keepdims=True), states, np.arange(len(states))[:, None] < sizes


def _learn_back(net: Network, side: int, letters: np.ndarray, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction, from the last byte to the first."""
    inputs, recurrent = np.zeros_like(net.inputs[side]), np.zeros_like(net.recurrent[side])
    carried = np.zeros_like(wanted[0])
    for t in range(len(kept) - 1, -1, -1):
        before, own, update, reset, new = kept[t]
        total = wanted[t] + carried
        on_new = total * (1 - update) * (1 - new * new)
        on_update = total * (before - new) * update * (1 - update)
        on_reset = on_new * own * reset * (1 - reset)
        np.add.at(inputs, letters[:, t], np.concatenate([on_update, on_reset, on_new], 1))
        through = np.concatenate([on_update, on_reset, on_new * reset], 1)
        recurrent += before.T @ through
        carried = total * update + through @ net.recurrent[side].T
    return inputs, recurrent


def gradients(net: Network, words: list[bytes], languages: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Gradients of the mean cross-entropy over all letter positions, and that mean."""
    kept: tuple[list, list] = ([], [])
    forward, backward, sizes = pad(words)
    chances, states, real = label(net, words, kept)
    right = chances[:, np.arange(len(words)), languages]
    wrong = chances.copy()
    wrong[:, np.arange(len(words)), languages] -= 1
    wrong *= (real / real.sum())[:, :, None]
    wrong = wrong.astype(np.float32)
    on_output = np.einsum("twh,twl->hl", states, wrong)
    on_states = wrong @ net.output.T
    ahead = _learn_back(net, 0, forward, kept[0], on_states[:, :, :HIDDEN])
    back = _learn_back(net, 1, backward, kept[1], _turned(on_states[:, :, HIDDEN:-1], sizes))
    return [np.stack([ahead[0], back[0]]), np.stack([ahead[1], back[1]]), on_output], float(-np.log(right[real] + 1e-9).mean())


def fit(words: list[tuple[str, str, int]], steps: int = 500, size: int = 512, rate: float = 0.01) -> Network:
    """Train on ``(language, word, times)``; languages count alike, words by how often they occur."""
    rng = np.random.default_rng(7)
    net = Network.fresh(sorted({w[0] for w in words}), rng)
    if not words:
        return net
    spoken = np.array([net.languages.index(w[0]) for w in words])
    texts = [w[1].encode() for w in words]
    weight = np.array([w[2] for w in words], float)
    weight /= np.bincount(spoken, weight)[spoken] * len(net.languages)
    weights = [net.inputs, net.recurrent, net.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.choice(len(words), size, p=weight)
        found, _ = gradients(net, [texts[i] for i in chosen], spoken[chosen])
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, found, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def training_words(docs: DataFrame) -> list[tuple[str, str, int]]:
    """Distinct words with their counts from a bounded sample of ``docs`` (doc_id, text, lang), for each language.

    Long words are cut into pieces as in a prediction.
    """
    counts = {r["lang"]: r["n"] for r in docs.where("lang is not null and text is not null").groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_DOCUMENTS / n))]), F.col("lang"))
    chosen = docs.where("lang is not null and text is not null").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{PIECE_LETTERS}}}"), F.lit(0))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("times"))
    ranked = words.withColumn("rank", F.expr("row_number() over (partition by lang order by xxhash64(word))"))
    return [tuple(r) for r in ranked.where(F.col("rank") <= SAMPLE_WORDS).orderBy("lang", "word").select("lang", "word", "times").collect()]


class Reader:
    """Applies a network to whole texts and remembers the words it has read."""

    def __init__(self, net: Network):
        self.net = net
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.sums = np.zeros((0, len(self.net.languages) + 1), np.float32)

    def _learn(self, words: list[str]) -> None:
        """Sums of probabilities over the letters of each word, and how many letters' bytes there are."""
        pieces, owner = [], []
        for i, word in enumerate(words):
            for run in _LETTERS.findall(word):
                letters = run if run.isalpha() else "".join(c for c in run if c.isalpha())
                for at in range(0, len(letters), PIECE_LETTERS):
                    pieces.append(letters[at : at + PIECE_LETTERS].encode())
                    owner.append(i)
        sums = np.zeros((len(words), self.sums.shape[1]), np.float32)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        for at in range(0, len(order), 2048):
            part = order[at : at + 2048]
            chances, _, real = label(self.net, [pieces[i] for i in part])
            found = np.concatenate([np.einsum("twl,tw->wl", chances, real.astype(np.float32)), real.sum(0)[:, None]], 1)
            np.add.at(sums, [owner[i] for i in part], found)
        self.sums = np.concatenate([self.sums, sums])

    def read(self, texts: list[str | None]) -> np.ndarray:
        """Per text the summed probabilities of each language and the number of positions."""
        if len(self.places) > REMEMBERED:
            self._forget()
        words = [(t or "").lower().split() for t in texts]
        new = list({w for own in words for w in own if w not in self.places})
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self._learn(new)
        return np.array([self.sums[[*map(self.places.__getitem__, own)]].sum(0, dtype=np.float64) if own else np.zeros(self.sums.shape[1]) for own in words])


def language(text: Column, net: Network) -> Column:
    """``struct(lang, score)`` of a text: the likeliest language and its mean probability.

    NULL texts and texts without a letter are ``und`` with score 0.  Equally likely languages go by name.
    """
    held: list[Reader] = []

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not held:
            release_memory()
            held.append(Reader(net))
        names, scores = [], []
        for rows in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            for sums in held[0].read(rows.column(0).to_pylist()):
                known = sums[-1] > 0 and len(sums) > 1
                names.append(net.languages[int(sums[:-1].argmax())] if known else UNKNOWN)
                scores.append(min(1.0, float(sums[:-1].max() / sums[-1])) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Otherwise Spark may read the texts once for a filter on the result and once more for the result.
    return predict.asNondeterministic()(text)


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from ``labelled`` (doc_id, text, lang).

    Columns of these names are replaced; the other columns of ``docs`` don't influence a prediction.
    """
    net = fit(training_words(labelled))
    found = docs.withColumn("found", language(F.col("text"), net))
    return found.select(*[F.col(c) for c in docs.columns if c not in ("lang_pred", "score")], F.col("found.lang").alias("lang_pred"), "found.score")
