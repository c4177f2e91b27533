import random

import pytest

from plumbline.llm import spelling

LETTERS = "abceé"


def errors(word):
    """All texts one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + c + b for a, b in cuts for c in LETTERS} | {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in LETTERS}
    return found - {word}


def brute_force(counts, least, often, times):
    used = {w: n for w, n in counts.items() if len(w) >= least and n >= often}
    out = {}
    for w, n in used.items():
        near = errors(w) & set(used)
        best = min(near, key=lambda v: (-used[v], v), default=None)
        out[w] = (n, len(near), best, used[best]) if best and used[best] >= times * n else (n, len(near), None, None)

    def root(w):
        return root(out[w][2]) if out[w][2] else w

    return {w: (*found, root(w)) for w, found in out.items()}


@pytest.mark.parametrize("least, tile", [(5, None), (5, 300), (2, 200)])
def test_same_variants_as_brute_force(spark, monkeypatch, least, tile):
    if tile:
        monkeypatch.setattr(spelling, "TILE_CHARS", tile)
    rng = random.Random(least)
    words = {"".join(rng.choices(LETTERS, k=rng.randint(1, 9))) for _ in range(500)}
    words |= {rng.choice(sorted(errors(w))) for w in words} | {"a" * k for k in range(1, 30)}
    counts = {w: int(rng.paretovariate(0.7)) for w in words if w}
    rows = [*counts.items(), (None, 9), ("aaaaaaab", None)]
    table = spark.createDataFrame([(w, n, "x") for w, n in rows], "word string, n long, best string").repartition(3)
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(table, least=least, often=2).collect()}
    assert found == brute_force(counts, least, 2, 2)


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    rows = [("Été, ÉTÉ été! x2y", 1), (None, 2), ("", 3), ("12 ß×ÿ Жук", 4), ("ab" * 700_000 + " " + "tail " * 300_000, 5)]
    found = {r["word"]: r["n"] for r in spelling.count_words(spark.createDataFrame(rows, "text string, word int")).collect()}
    assert found == {"Été": 1, "ÉtÉ": 1, "été": 1, "x": 1, "y": 1, "ß×ÿ": 1, "ab" * 700_000: 1, "tail": 300_000}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
