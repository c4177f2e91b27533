"""Shards of nearly equal size through fixed virtual slots.

Every document hashes to one of a few thousand slots, for good.  Bytes are added up
per slot, and a small map says which shard holds each slot.  The map is stored in
versions: adding a shard writes a new version that moves whole slots to the new
shard and leaves all others where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Virtual slots; the slot map never has more rows than this.
SLOTS = 4096


def slot_of(doc_id: Column, slots: int = SLOTS) -> Column:
    """The slot of a document, decided by its id alone."""
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def measured(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, virtual slot, size (UTF-8 bytes plus one) and CRC-32 of each text; NULL counts as empty."""
    return docs.select(
        "doc_id",
        slot_of(F.col("doc_id"), slots).alias("virtual_slot"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )


def assign_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Version 0 of a slot map: ``version, virtual_slot, shard, rows, bytes``.

    The slots go one by one, largest first, to the shard that is smallest so far.
    Only the slot totals are gathered for this, at most one row per slot.
    """
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    ordered = totals.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "rows")), asc=False).alias("slots"))
    smallest = "array_position(acc.loads, array_min(acc.loads))"
    dealt = ordered.select(
        "slots",
        F.expr(
            f"""aggregate(slots,
                named_struct('loads', array_repeat(0L, {int(shards)}), 'chosen', cast(array() as array<bigint>)),
                (acc, s) -> named_struct(
                    'loads', concat(slice(acc.loads, 1, int({smallest}) - 1), array(array_min(acc.loads) + s.bytes),
                                    slice(acc.loads, int({smallest}) + 1, {int(shards)})),
                    'chosen', concat(acc.chosen, array({smallest} - 1))),
                acc -> acc.chosen)"""
        ).alias("chosen"),
    )
    return dealt.select(F.inline(F.arrays_zip("slots", "chosen"))).select(
        F.lit(0).alias("version"), F.col("slots.virtual_slot"), F.col("chosen").cast("int").alias("shard"), F.col("slots.rows"), F.col("slots.bytes")
    )


def add_shard(slot_map: DataFrame, new_shard: int) -> DataFrame:
    """The next version of a slot map, with one more shard.

    Each old shard gives up its first slots until it has handed over its fair part
    of bytes; slots move to the new shard only.
    """
    by_slot = Window.partitionBy("shard").orderBy("virtual_slot")
    before = F.sum("bytes").over(by_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fair = F.sum("bytes").over(Window.partitionBy("shard")) / F.lit(new_shard + 1)
    return slot_map.withColumns({"version": F.col("version") + 1, "shard": F.when(before <= fair, F.lit(new_shard)).otherwise(F.col("shard"))})


def store_map(slot_map: DataFrame, folder: str) -> None:
    """Add one version of a slot map to a table; versions written before stay."""
    slot_map.coalesce(1).write.partitionBy("version").mode("append").parquet(folder)


def load_map(spark, folder: str, version: int) -> DataFrame:
    """One stored version of a slot map."""
    return spark.read.parquet(folder).where(F.col("version") == version)


def place(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Each measured row with its ``shard`` and its ``slot``, the row's place in the shard, counted from 0 without gaps.

    Rows are numbered within their virtual slot, and the slot map tells where each
    virtual slot begins in its shard, so no task sorts a whole shard.
    """
    begins = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(begins), F.lit(0)).alias("begins"))
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    # The slot map has at most SLOTS rows.
    return rows.withColumn("number", number - 1).join(F.broadcast(offsets), "virtual_slot").select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("begins") + F.col("number")).alias("slot"))


def shard_by_bytes(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """Deal all documents into ``shards`` shards with nearly equal bytes and store the slot map under ``folder``.

    Equal texts need not share a shard.  NULL texts have size 1.  Documents without an
    id share one slot.  An empty table gives an empty result, and other columns are not read.
    """
    rows = measured(docs)
    store_map(assign_slots(rows, shards), folder)
    slot_map = docs.sparkSession.read.schema("virtual_slot int, shard int, rows long, bytes long, version int").parquet(folder).where(F.col("version") == 0)
    return place(rows, slot_map)
