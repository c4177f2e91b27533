import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from plumbline.llm import packing
from plumbline.llm.queries import word_tokenizer

ODD = [None, "", " \t\n", "a\x1c\x1cb", "É é́ é", "ΑΣ ΑΣ,", "x<|endoftext|>y <|startoftext|>", "it's IT'S don't''s", "\x00 \x85a\xa0b　c", "H̱ ẖ", "12,34 ½²", "ﬁ", "a‍b", " ́ á ́b"]


def test_pieces_are_the_tokenizers_and_lie_side_by_side(spark, texts):
    rows = [(i, t, 0) for i, t in [*texts.items(), *enumerate(ODD, 1000), (None, "no id"), (3, "an id again")]]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(4), word_tokenizer(), size=300, end=7).collect()
    library = Tokenizer.from_str(word_tokenizer())
    wanted = []
    for i, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 7]
        wanted += [(i or -1, k, at, ids[at : at + 300]) for k, at in enumerate(range(0, len(ids), 300))]
    assert sorted((r["doc_id"] or -1, r["piece"], r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()) for r in packed) == sorted(wanted)
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["length"] == len(r["token_ids"]) // 4
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 300
    # No packing needs fewer: pieces of more than half a sequence never share one.
    assert len(ends) == max(-(-sum(ends.values()) // 300), sum(r["length"] > 150 for r in packed))


def test_words_are_looked_up_whole():
    encoder, text = packing.WordEncoder(word_tokenizer()), "It's here, it's\there,\xa0É½"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == Tokenizer.from_str(word_tokenizer()).encode(text, add_special_tokens=False).ids
    assert [w.decode("latin-1") for w in encoder.plain] == ["it's", "here,", "here,\xa0é½"]


def test_no_documents_no_pieces(no_documents):
    assert packing.pack_documents(no_documents, word_tokenizer()).collect() == []


def reachable(counts, room):
    """All sums up to ``room``, one piece after another."""
    sums = {0}
    for length, count in counts.items():
        for _ in range(count):
            sums |= {s + length for s in sums if s + length <= room}
    return sums


@pytest.mark.parametrize("seed", range(20))
def test_bins_are_as_full_as_can_be(seed):
    rng = random.Random(seed)
    counts = {n: rng.randint(1, 5) for n in sorted(rng.sample(range(1, 60), rng.randint(1, 8)), reverse=True)}
    chosen = packing.fullest(60, counts)
    assert all(k <= counts[n] for n, k in chosen.items())
    assert sum(n * k for n, k in chosen.items()) == max(reachable(counts, 60))
    used = {}
    for combination, times in packing.plan_bins(counts, 60):
        assert sum(n * k for n, k in combination.items()) <= 60 and times > 0
        for n, k in combination.items():
            used[n] = used.get(n, 0) + k * times
    assert used == counts
