"""Token totals for every context limit from an exact histogram of document lengths.

Each document is encoded once and only its length is kept.  The table of documents
per length then answers, without another look at the texts, how many tokens there
are, how many remain when documents are cut at a limit, and any length quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.piece_bpe import token_ids
from plumbline.session import pin

#: Lengths whose sums are run through in one task.
BLOCK = 4096


def length_histogram(docs: DataFrame, model: bytes) -> DataFrame:
    """``n_tokens, documents``: how many documents have each encoded length.

    NULL and empty texts have the begin and end ids only, so their length is 2.
    """
    return docs.select(token_ids(F.col("text"), model)["n_tokens"].alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length in the histogram means as a context limit.

    ``longer`` documents exceed the limit; ``tokens_within`` is what is left of all
    documents when each is cut at the limit; ``tokens_total`` counts uncut documents up
    to this length; ``share_within`` is the share of documents that fit, so the
    smallest limit with ``share_within >= q`` is the q quantile.  An empty histogram
    gives no rows.
    """
    histogram = pin(histogram)  # read twice below; the texts must be encoded once
    tokens = F.col("n_tokens") * F.col("documents")
    blocked = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    # One row per BLOCK lengths: sums of all blocks up to and with each one, and over all.
    ahead = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    offsets = blocks.select("block", F.coalesce(F.sum("d").over(ahead), F.lit(0)).alias("docs_before"), F.coalesce(F.sum("t").over(ahead), F.lit(0)).alias("tokens_before"), F.sum("d").over(Window.partitionBy()).alias("all_docs"))
    within = Window.partitionBy("block").orderBy("n_tokens")
    summed = blocked.join(offsets, "block").withColumns({"fit": F.col("docs_before") + F.sum("documents").over(within), "tokens_total": F.col("tokens_before") + F.sum(tokens).over(within)})
    longer = F.col("all_docs") - F.col("fit")
    return summed.select("n_tokens", "documents", longer.alias("longer"), "tokens_total", (F.col("tokens_total") + longer * F.col("n_tokens")).alias("tokens_within"), (F.col("fit") / F.col("all_docs")).alias("share_within"))


def totals_at(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``context_limit, documents, tokens_fitting, tokens_within`` for any limits, whether a document has that length or not.

    ``documents`` counts those that fit and ``tokens_fitting`` their tokens; ``tokens_within`` is what
    is left of all documents when each is cut at the limit.  An empty histogram gives no rows.
    """
    asked = histogram.withColumn("context_limit", F.explode(F.array(*map(F.lit, sorted(set(limits))))))
    fits, documents = F.col("n_tokens") <= F.col("context_limit"), F.col("documents")
    return asked.groupBy("context_limit").agg(
        F.sum(F.when(fits, documents).otherwise(0)).alias("documents"),
        F.sum(F.when(fits, F.col("n_tokens") * documents).otherwise(0)).alias("tokens_fitting"),
        F.sum(F.least("n_tokens", "context_limit") * documents).alias("tokens_within"),
    )


def length_quantiles(limits: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``share, n_tokens``: the smallest context limit that holds each share of the documents, from ``context_limits``."""
    asked = limits.withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in sorted(set(shares))])))
    return asked.where(F.col("share_within") >= F.col("share")).groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
