"""Corpus jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import decontamination, exact_dedup, jaccard_join, language_id, packing, piece_bpe, quality, sharding, substring_dedup, token_counts, warc
from plumbline.session import scratch_path
from plumbline.sources.landing import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model of a tokenizer folder, by default that in TOKENIZER_DIR."""
    return piece_bpe.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def word_tokenizer(folder: str | None = None) -> str:
    """The lower-casing tokenizer of a tokenizer folder, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    pages, folder = read_table(spark, root, "pages"), scratch_path(spark, "archives")
    warc.write_archives(pages, folder)
    records = warc.read_records(warc.read_index(spark, folder), folder, payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "url")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of exact copies stays."""
    found = exact_dedup.find_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, root, "documents"), size=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share at least 90 % of their runs of three words, directly or through others."""
    return jaccard_join.near_copies(read_table(spark, root, "documents"), n=3, percent=90)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    found = decontamination.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    listed = F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), listed, "contaminated")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = piece_bpe.encode_documents(docs, piece_model())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def context_limit_totals(spark: SparkSession, root: str) -> DataFrame:
    """How many documents and tokens of the corpus fit each context limit."""
    return token_counts.context_limits(token_counts.length_histogram(read_table(spark, root, "documents"), piece_model()))


def totals_of_common_limits(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens of the corpus that fit common context limits, from 512 to 131,072 tokens."""
    histogram = token_counts.length_histogram(read_table(spark, root, "documents"), piece_model())
    return token_counts.totals_at(histogram, [512 << i for i in range(9)])


def shards_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, root, "documents"), 16, scratch_path(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), word_tokenizer(), size=2048, end=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def _part(parts: int) -> Column:
    """A fixed part of the documents, by checksum of the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit(*quality.training_sample(docs, labels.where(_part(5) != 0)))
    scored = docs.select("doc_id", (_part(5) == 0).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), docs.where(_part(4) != 2))
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")
