"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage is written as Parquet and read again as the next one's input, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.columns import free_name
from plumbline.llm import decontamination, exact_dedup, jaccard_join, language_id, piece_bpe
from plumbline.llm.queries import piece_model
from plumbline.session import scratch_path
from plumbline.sources.landing import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, that is without any letter, and fill in missing ``lang`` values."""
    net = language_id.fit(language_id.training_words(docs))
    found = free_name(docs, "found")
    kept = docs.withColumn(found, language_id.language(F.col("text"), net)["lang"]).where(F.col(found) != language_id.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", found)).drop(found)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return jaccard_join.drop_near_copies(docs, n=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is taken from benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document; ``text`` becomes what they decode to, the text that a model sees."""
    return piece_bpe.encode_documents(docs, piece_model()).drop("text").withColumnRenamed("decoded", "text")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of the last one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, "corpus/" + name.replace(" ", "-").lower())
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
