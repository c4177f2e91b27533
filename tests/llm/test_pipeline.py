import pytest

import corpus_pipeline
from tests.llm import plain


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("benchmark"))
    words = texts[12].split()
    spark.createDataFrame([(1, " ".join(words[3:40])), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_drops_what_it_finds(spark, documents, texts, folder):
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda name: {r["doc_id"] for r in stages[name](spark, documents, folder).collect()}
    everything = set(texts)
    assert ids("language ID") == everything - {0, 1, 2, 6}
    assert ids("exact dedup") == {i for i, (keep, _) in plain.exact_copies(texts).items() if keep == i}
    assert ids("n-gram Jaccard join") == {i for i, (_, first, _) in plain.near_copies(texts, 5, 80).items() if first == i}
    hits = plain.benchmark_hits(texts, [(1, " ".join(texts[12].split()[3:40]))], 13)
    assert ids("benchmark decontamination") == {i for i, (n, hit, _) in hits.items() if not hit or 20 * hit < n}
    assert ids("SentencePiece encoding and decoding") == everything


def test_rows_are_dropped_by_their_own_text(spark, texts, folder):
    words = texts[12].split()
    copied, near, alone, taken = texts[13], texts[13] + " end", texts[14], " ".join(words[3:40])
    stages = dict(corpus_pipeline.STAGES)

    def left(name, rows):
        return sorted(((r["doc_id"], r["text"]) for r in stages[name](spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()), key=str)

    unnamed = [(None, texts[15]), (None, texts[15])]
    assert left("exact dedup", [(1, copied), (2, copied), (2, alone), (None, copied), *unnamed]) == sorted([(1, copied), (2, alone), (None, texts[15])], key=str)
    near_rows = [(1, copied), (2, near), (2, alone), (None, near)]
    assert left("n-gram Jaccard join", near_rows) == sorted([(1, copied), (2, alone)], key=str)
    assert left("benchmark decontamination", [(2, taken), (2, alone), (None, taken), (None, alone)]) == sorted([(2, alone), (None, alone)], key=str)


def test_stages_keep_columns(spark, documents, no_documents, folder):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).dtypes == documents.dtypes, name
        assert stage(spark, no_documents, folder).collect() == [], name
    last = corpus_pipeline.STAGES[-1][1](spark, documents, folder)
    assert {"doc_id", "text", "n_tokens", "token_ids"} <= set(last.columns)
