import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from plumbline.llm import decontamination, exact_dedup, jaccard_join, language_id, piece_bpe, quality, sharding, substring_dedup, token_counts, warc
from plumbline.llm.components import components
from plumbline.llm.queries import PIECE_MODEL, piece_model
from plumbline.session import scratch_path
from tests.llm import plain


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(documents, texts):
    found = by_id(exact_dedup.find_copies(documents))
    wanted = plain.exact_copies(texts)
    assert {i: (r["keep_id"], r["group_size"]) for i, r in found.items()} == wanted
    assert all(r["kept"] == (r["keep_id"] == i) for i, r in found.items())


def test_digest_index_inserts_and_deletes(spark):
    batch = lambda rows: spark.createDataFrame([(i, hashlib.sha256(t.encode()).digest(), len(t)) for i, t in rows], "doc_id long, digest binary, n_chars long")
    index = exact_dedup.insert(batch([(1, "a"), (2, "b"), (3, "a")]), buckets=3)
    index = exact_dedup.insert(batch([(0, "b"), (9, "c")]), buckets=3, index=index)
    index = exact_dedup.delete(index, batch([(0, "a"), (0, "never seen")]), buckets=3)
    live = {bytes(r["digest"]): (r["keep_id"], r["copies"]) for r in index.where("digest is not null").collect()}
    assert live == {hashlib.sha256(b"b").digest(): (0, 2), hashlib.sha256(b"c").digest(): (9, 1)}


def test_cuckoo_filter_overflows_and_returns():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    small = exact_dedup.CuckooFilter(10)
    assert not all(small.add(d) for d in digests)
    large = exact_dedup.CuckooFilter(len(digests))
    assert all(large.add(d) for d in digests)
    large = exact_dedup.CuckooFilter.from_bytes(large.to_bytes())
    assert all(d in large for d in digests)
    for d in digests[:2500]:
        large.remove(d)
    assert all(d in large for d in digests[2500:])
    assert sum(d in large for d in digests[:2500]) < 50


def test_repeated_passages(documents, texts):
    found = by_id(substring_dedup.remove_repeats(documents, size=13))
    wanted = plain.without_repeats(texts, 13)
    assert {i: r["kept"] for i, r in found.items()} == {i: " ".join(w) for i, w in wanted.items()}
    for i, r in found.items():
        assert r["n_words"] - len(wanted[i]) == r["n_removed"] == sum(s["end"] - s["start"] for s in r["removed"])
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (2, 50)])
def test_near_copies(documents, texts, n, percent):
    found = by_id(jaccard_join.near_copies(documents, n, percent))
    assert {i: (r["n_shingles"], r["component_id"], r["n_links"]) for i, r in found.items()} == plain.near_copies(texts, n, percent)


def test_near_copies_in_many_tiles(documents, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_GRAMS", 300)
    monkeypatch.setattr(jaccard_join, "TILE_DOCS", 3)
    found = by_id(jaccard_join.near_copies(documents, 3, 90))
    assert {i: (r["n_shingles"], r["component_id"], r["n_links"]) for i, r in found.items()} == plain.near_copies(texts, 3, 90)


def test_every_link_counts(spark):
    words = [f"w{i}" for i in range(60)]
    near = [" ".join([*words, end]) for end in ("a", "b", "c", "c")]
    rows = [*enumerate(near, 1), (5, "something else"), (5, near[0]), (None, near[0])]
    found = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["n_links"]) for r in found) == [(0, 0, 0), (1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 1, 4), (5, 5, 0)]


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(100), 100)
    chain = [(a, b) for a, b in zip(order, order[1:])] + [(200, 201), (201, 202), (300, 300)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 100)} | {201: 200, 202: 200}


def test_benchmark_hits(spark, documents, texts):
    words = texts[12].split()
    items = [(1, " ".join(words[3:40]).upper()), (2, "word"), (2, " ".join(words[60:73])), (3, None), (4, "..."), (None, texts[13]), (5, " ".join(words[:12])), (6, "Two words"), (7, " ".join(words[3:40]))]
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc string")
    found = by_id(decontamination.find_contamination(documents, table))
    wanted = plain.benchmark_hits(texts, items, 13)
    assert {i: (r["n_words"], r["n_hit"], r["item_ids"]) for i, r in found.items()} == wanted
    assert all(r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"]) for r in found.values())


def test_terms_near_each_other(spark):
    found = spark.createDataFrame([(1, 5, 10), (2, 5, 14), (1, 6, 0), (2, 6, 30), (2, 7, 3), (1, 7, 5)], "word long, doc long, place int")
    queries = spark.createDataFrame([("q", 1), ("q", 2)], "query string, word long")
    rows = decontamination.proximity_matches(found, queries, slop=5).collect()
    assert sorted((r["doc"], r["start"]) for r in rows) == [(5, 10), (7, 3)]


def test_terms_near_each_other_in_texts(spark):
    rare, fill = "zeta", " ".join(["filler"] * 30)
    texts = [(1, f"{rare} {fill} gamma x Alpha y beta"), (2, f"alpha {fill} beta gamma"), (3, f"alpha {' '.join(['between'] * 17)} gamma, beta"), (4, None)]
    queries = [("q", "alpha beta gamma"), ("r", "zeta alpha"), ("s", None)]
    found = decontamination.find_nearby_terms(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string"), slop=20)
    assert sorted(map(tuple, found.collect())) == [("q", 1, 31), ("q", 3, 0)]


def test_encoding_matches_the_library(documents, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    found = by_id(piece_bpe.encode_documents(documents, piece_model()))
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == ids
        assert (found[i]["n_tokens"], found[i]["decoded"]) == (len(ids), library.decode(ids))


def test_encoding_of_random_texts_matches_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    own, rng = piece_bpe.encoder(piece_model()), random.Random(2)
    parts = [*"abcdefgh  .,-_'\"123²½\n\t▁éü日本\U0001f600́*#&!/\\<>s ", "the ", "ing", "http://", "<s>", "<0x41>"]
    for text in ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)] + [" " * n for n in range(70)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text


def test_context_limits(spark, documents, texts):
    own = piece_bpe.encoder(piece_model())
    sizes = sorted(len(own.encode(t or "")) // 4 for t in texts.values())
    rows = token_counts.context_limits(token_counts.length_histogram(documents, piece_model())).collect()
    assert {r["n_tokens"] for r in rows} == set(sizes)
    for r in rows:
        limit = r["n_tokens"]
        assert r["longer"] == sum(s > limit for s in sizes)
        assert r["tokens_total"] == sum(s for s in sizes if s <= limit)
        assert r["tokens_within"] == sum(min(s, limit) for s in sizes)


def test_shards_have_equal_bytes_and_no_gaps(spark, documents, texts):
    rows = sharding.shard_by_bytes(documents.where("length(text) < 2000 or text is null"), 4, scratch_path(spark, "map")).collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t in texts.items() if len(t or "") < 2000}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    shards = [[r for r in rows if r["shard"] == s] for s in range(4)]
    totals = [sum(r["size"] for r in own) for own in shards]
    assert max(totals) - min(totals) <= max(sizes.values())
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards)


def test_a_new_shard_takes_slots_only_into_itself(spark):
    slots = spark.range(4096).select(F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 16).cast("int").alias("shard"), F.lit(1).alias("rows"), (F.col("id") % 7 + 1).alias("bytes"))
    folder = scratch_path(spark, "map")
    sharding.store_map(slots, folder)
    sharding.store_map(sharding.add_shard(sharding.load_map(spark, folder, 0), 16), folder)
    old, new = ({r["virtual_slot"]: r["shard"] for r in sharding.load_map(spark, folder, v).collect()} for v in (0, 1))
    assert len(new) == 4096 and all(new[s] in (old[s], 16) for s in old)
    assert 200 < sum(s == 16 for s in new.values()) < 260


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ x\r\n", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "ü" * 100_000), (None, "http://f", "<p>same</p>")]
    folder = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, offset string"), folder)
    index = warc.read_index(spark, folder)
    found = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {"1": ("revisit", "2"), "2": ("response", None), "3": ("revisit", "4"), "4": ("response", None), "5": ("response", None), None: ("response", None)}
    assert bytes(found["5"]["payload"]).decode() == "ü" * 100_000 and found["1"]["payload"] is None
    assert found["1"]["payload_bytes"] == 11 and found["1"]["payload_digest"] == warc.digest(b"<p>same</p>")
    assert [r["page_id"] for r in warc.read_records(index.where("url = 'http://e'"), folder).collect()] == ["5"]


def test_neighbouring_records_are_read_together():
    places = [("a", 0, 10), ("a", 10, 5), ("a", 15 + warc.GAP_BYTES + 1, 5), ("b", 0, warc.RANGE_BYTES), ("b", warc.RANGE_BYTES, 1)]
    assert [r[3] for r in warc.ranges(places)] == [[0, 1], [2], [3], [4]]


def test_network_gradients():
    rng = np.random.default_rng(1)
    net = language_id.Network.fresh(["a", "b", "c"], rng)
    for name in ("inputs", "recurrent", "output"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    words, kinds = [b"abc", b"ca", b"bbbbb"], np.array([0, 2, 1])
    found, _ = language_id.gradients(net, words, kinds)
    for weight, slope in zip((net.inputs, net.recurrent, net.output), found):
        for at in [np.unravel_index(i, slope.shape) for i in np.argsort(-abs(slope).ravel())[:5]]:
            old, losses = weight[at], []
            for step in (1e-3, -1e-3):
                weight[at] = old + step
                losses.append(language_id.gradients(net, words, kinds)[1])
            weight[at] = old
            assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slope[at], rel=0.05, abs=1e-4)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    speak = {"xx": ["kra", "tok", "zuk", "rik"], "yy": ["ela", "omi", "una", "ile"]}
    say = lambda lang: " ".join("".join(rng.choices(speak[lang], k=rng.randint(1, 4))) for _ in range(12))
    rows = [(i, say(lang), lang) for i in range(200) for lang in ["xx" if i % 2 else "yy"]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = [(i, say("xx" if i % 2 else "yy"), "nonsense") for i in range(100)] + [(100, None, "xx"), (101, "12 ² !", None), (102, "", None), (103, "krazuk" * 50_000, None)]
    found = by_id(language_id.identify(spark.createDataFrame(asked, "doc_id long, text string, score string"), labelled))
    assert sum(found[i]["lang_pred"] == ("xx" if i % 2 else "yy") for i in range(100)) >= 99
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "und", "xx"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_quality_of_unseen_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 6)))
    write = lambda good: " ".join(word() + ("" if good else rng.choice(["$$$", "###"])) for _ in range(30))
    docs = spark.createDataFrame([(i, write(i % 3 > 0)) for i in range(300)] + [(300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(300)] + [(None, 1, 1), (5, None, 1), (300, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit(*quality.training_sample(docs, labels))
    score = lambda text: model.score(quality.Indicators().read(pa.array([text], pa.string()))[0])
    assert all(score(write(True)) > 0.5 > score(write(False)) for _ in range(50))
    assert 0 <= score(None) <= 1 and 0 <= score("") <= 1
    assert quality.fit([], []).score(np.zeros(0, int)) == 0.5


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = scratch_path(spark, "archives")
    warc.write_archives(pages, folder)
    for found in (
        warc.read_records(warc.read_index(spark, folder), folder),
        exact_dedup.find_copies(no_documents),
        substring_dedup.remove_repeats(no_documents),
        jaccard_join.near_copies(no_documents),
        decontamination.find_contamination(no_documents, items),
        piece_bpe.encode_documents(no_documents, piece_model()),
        language_id.identify(no_documents, no_documents),
        token_counts.context_limits(token_counts.length_histogram(no_documents, piece_model())),
        sharding.shard_by_bytes(no_documents, 4, scratch_path(spark, "map")),
    ):
        assert found.collect() == []


def test_no_benchmark_items(spark, documents):
    found = decontamination.find_contamination(documents, spark.createDataFrame([], "item_id long, text string")).collect()
    assert found and not any(r["contaminated"] or r["n_hit"] for r in found)


def test_language_written_without_blanks():
    """Made-up sentences, each one long word; their ends tell the two languages apart, their beginnings don't."""
    rng = random.Random(2)
    sentence = lambda letters: "а" * 30 + "".join(rng.choices(letters, k=40))
    pieces = [(lang, text[at : at + language_id.PIECE_LETTERS], 1) for lang, letters in (("x", "бвгд"), ("y", "жзик")) for text in [sentence(letters) for _ in range(50)] for at in range(0, 70, language_id.PIECE_LETTERS)]
    reader = language_id.Reader(language_id.fit(pieces, steps=60))
    sums = reader.read([sentence("бвгд"), sentence("жзик")])
    assert sums[:, :2].argmax(1).tolist() == [0, 1]


def test_training_reads_whole_words(spark):
    word = "".join(chr(0x430 + i % 32) for i in range(100))
    docs = spark.createDataFrame([(i, word, "x") for i in range(3)], "doc_id long, text string, lang string")
    pieces = {w: n for _, w, n in language_id.training_words(docs)}
    assert sum(len(w) * n for w, n in pieces.items()) == 300 and max(map(len, pieces)) <= language_id.PIECE_LETTERS


def test_any_context_limit_and_quantile(spark):
    lengths = [2, 2, 5, 9, 9, 9, 40]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens long, documents long")
    found = token_counts.totals_at(histogram, [1, 2, 7, 40, 100]).collect()
    assert {r["context_limit"]: tuple(r)[1:] for r in found} == {
        limit: (sum(n <= limit for n in lengths), sum(n for n in lengths if n <= limit), sum(min(n, limit) for n in lengths)) for limit in (1, 2, 7, 40, 100)
    }
    quantiles = token_counts.length_quantiles(token_counts.context_limits(histogram), [0.1, 0.5, 0.9, 1]).collect()
    assert {r["share"]: r["n_tokens"] for r in quantiles} == {0.1: 2, 0.5: 9, 0.9: 40, 1.0: 40}


def test_negative_ids_link(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(-5, text), (3, text), (-1, text + " a"), (-2, "something else"), (0, text + " b")]
    found = by_id(jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90))
    assert {i: (r["component_id"], r["n_links"]) for i, r in found.items()} == {-5: (-5, 3), 3: (-5, 3), -1: (-5, 3), 0: (-5, 3), -2: (-2, 0)}
