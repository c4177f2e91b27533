"""The arrival side of the landing zone: notifications, admission and object state.

Object-store notifications arrive as JSON bodies holding one or more
records; every record is handled (not just the first).  Redelivered
messages repeat a body; jobs that count records identify a record by
(message_id, record_index) and count it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.functions import paths
from plumbline.functions.json_docs import parse_event
from plumbline.functions.text import seconds_between, utc_date
from plumbline.operators.ranks import at_ranks, ceil_fraction
from plumbline.session import scratch_path
from plumbline.sources import batches
from plumbline.sources.landing import INBOX_EVENTS, listing, read_table

CREATED = "ObjectCreated:"


def event_time(text: Column) -> Column:
    """An ISO-8601 instant (``...Z`` or with an offset) with any fraction of a second; NULL when it does not parse.

    Digits after the microseconds are dropped.
    """
    iso = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$")
    return F.when(iso, F.regexp_replace(text, r"(\.\d{6})\d+", "$1").try_cast("timestamp"))


def explode_records(events: DataFrame, *carry: str) -> DataFrame:
    """One row per Records entry of bodies that are JSON objects with a Records array.

    Output: carried columns, record_index (0-based), event_name, event_time,
    bucket, key (URL-decoded), size, version_id, sequencer, path.
    """
    parsed = events.select(*carry, parse_event(F.col("body")).alias("_doc"))
    exploded = parsed.select(*carry, F.posexplode(F.col("_doc.Records")).alias("record_index", "r"))
    key = paths.decode_key(F.col("r.s3.object.key"))
    bucket = F.col("r.s3.bucket.name")
    return exploded.select(
        *carry,
        F.col("record_index").cast("int").alias("record_index"),
        F.col("r.eventName").alias("event_name"),
        event_time(F.col("r.eventTime")).alias("event_time"),
        bucket.alias("bucket"),
        key.alias("key"),
        F.col("r.s3.object.size").cast("long").alias("size"),
        F.col("r.s3.object.versionId").alias("version_id"),
        F.col("r.s3.object.sequencer").alias("sequencer"),
        paths.s3_path(bucket, key).alias("path"),
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Every delivery's records: message_id, attempt, record_index, received_at,
    event_name, event_time, bucket, key, size, path."""
    return explode_records(events, "message_id", "attempt", "received_at").select(
        "message_id",
        "attempt",
        "record_index",
        "received_at",
        "event_name",
        "event_time",
        "bucket",
        "key",
        "size",
        "path",
    )


def unique_records(events: DataFrame) -> DataFrame:
    """Records counted once per (message_id, record_index), with the message's first_received.

    Every delivery is read, so a record that the first body lost is taken from a later one;
    of several, the earliest attempt counts.
    """
    first = F.min("received_at").over(Window.partitionBy("message_id")).alias("first_received")
    records = explode_records(events.select("message_id", "attempt", "body", first), "message_id", "attempt", "first_received")
    rest = [c for c in records.columns if c not in ("message_id", "record_index", "attempt")]
    kept = records.groupBy("message_id", "record_index").agg(F.min_by(F.struct(*rest), "attempt").alias("r"))
    return kept.select("message_id", "record_index", "r.*")


def arrival_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every delivered notification, with bucket, decoded key and path."""
    return flatten_events(read_table(spark, root, INBOX_EVENTS))


def admission(listed: DataFrame) -> DataFrame:
    """version_id, path, length, status_code, reason for each listed object version."""
    reason = paths.rejection_reason(F.col("object_key"), F.col("size"))
    return listed.select(
        "version_id",
        "bucket",
        paths.s3_path(F.col("bucket"), F.col("object_key")).alias("path"),
        F.col("size").alias("length"),
        reason.alias("reason"),
    ).withColumn("status_code", paths.status_code(F.col("reason")))


def file_admission(spark: SparkSession, root: str) -> DataFrame:
    """Admission decision (status and reason) for every listed object version."""
    return admission(listing(spark, root)).select("version_id", "path", "length", "status_code", "reason")


def admission_summary(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes the profiler would admit or reject, by bucket and reason."""
    a = admission(listing(spark, root))
    return a.groupBy("bucket", "status_code", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("objects"),
        F.sum(F.coalesce(F.col("length"), F.lit(0))).cast("long").alias("bytes"),
    )


def listed_lengths(records: DataFrame, listed: DataFrame) -> DataFrame:
    """Attach ``length`` and ``listed_version``: those of the version named by the record, else of
    the newest listed version of its bucket and key, else NULL."""
    by_version = listed.select(
        F.col("version_id").alias("_vid"), F.col("size").alias("_size_by_version")
    )
    newest = listed.groupBy("bucket", F.col("object_key").alias("key")).agg(
        F.max_by(F.struct("size", "version_id"), F.struct("last_modified", "version_id")).alias("_newest")
    )
    joined = records.join(by_version, records["version_id"] == by_version["_vid"], "left").join(
        newest, ["bucket", "key"], "left"
    )
    named = F.col("_vid").isNotNull()
    return joined.withColumns(
        {
            "length": F.when(named, F.col("_size_by_version")).otherwise(F.col("_newest.size")),
            "listed_version": F.when(named, F.col("_vid")).otherwise(F.col("_newest.version_id")),
        }
    ).drop("_vid", "_size_by_version", "_newest")


def handle_notifications(events: DataFrame, listed: DataFrame) -> DataFrame:
    """The arrival handler over notification rows (batch or stream micro-batch).

    One row per created-object record, plus one ``no_records`` row for each
    body that is not a JSON object with a non-empty Records array.  Columns:
    message_id, attempt, record_index, bucket, key, path, length,
    status_code, reason.
    """
    doc = parse_event(F.col("body"))
    tagged = events.select("message_id", "attempt", "body", doc.alias("_doc"))
    unusable = tagged.where(
        F.col("_doc").isNull() | F.col("_doc.Records").isNull() | (F.size("_doc.Records") == 0)
    ).select(
        "message_id",
        "attempt",
        F.lit(None).cast("int").alias("record_index"),
        F.lit(None).cast("string").alias("bucket"),
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("long").alias("length"),
        F.lit(None).cast("int").alias("status_code"),
        F.lit(paths.NO_RECORDS).alias("reason"),
    )
    records = explode_records(events, "message_id", "attempt").where(
        F.col("event_name").startswith(CREATED)
    )
    sized = listed_lengths(records, listed)
    reason = paths.rejection_reason(F.col("key"), F.col("length"))
    handled = sized.withColumn("reason", reason).select(
        "message_id",
        "attempt",
        "record_index",
        "bucket",
        "key",
        "path",
        "length",
        paths.status_code(F.col("reason")).alias("status_code"),
        "reason",
    )
    return handled.unionByName(unusable)


def admit_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Admission decisions for every delivered notification; admitted rows get a run id.

    The run id is derived from (message_id, attempt, record_index), so a
    recomputed task dispatches the same run rather than a new one.
    """
    handled = handle_notifications(read_table(spark, root, INBOX_EVENTS), listing(spark, root))
    run_id = F.when(
        F.col("status_code") == 200,
        paths.run_id_for(F.col("message_id"), F.col("attempt").cast("string"), F.col("record_index").cast("string")),
    )
    return handled.withColumn("run_id", run_id)


def event_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Notification messages delivered more than once, which would start duplicate runs."""
    events = read_table(spark, root, INBOX_EVENTS)
    grouped = events.groupBy("message_id").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.min("body") == F.max("body")).alias("same_body"),
        F.min_by("body", "attempt").alias("_first_body"),
    ).where(F.col("deliveries") >= 2)
    doc = parse_event(F.col("_first_body"))
    return grouped.select(
        "message_id",
        "deliveries",
        "first_received",
        "last_received",
        "same_body",
        F.when(doc["Records"].isNotNull(), F.size(doc["Records"])).cast("int").alias("records"),
    )


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of creation: record count, exact p50/p95 and max lag, late records.

    Percentiles come from the rank operator keyed by day, so no task sorts a busy day.
    """
    recs = unique_records(read_table(spark, root, INBOX_EVENTS)).where(
        F.col("event_name").startswith(CREATED) & F.col("event_time").isNotNull()
    )
    lags = recs.select(
        utc_date(F.col("event_time")).alias("day"),
        seconds_between(F.col("first_received"), F.col("event_time")).alias("value"),
    )
    per_day = lags.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.max("value").alias("max_seconds"),
        F.count_if(F.col("value") > 3600).cast("long").alias("late_records"),
    )
    pct = at_ranks(
        lags, ["day"], {"p50_seconds": ceil_fraction(1, 2), "p95_seconds": ceil_fraction(95, 100)}
    )
    return per_day.join(pct.select("day", "p50_seconds", "p95_seconds"), "day").select(
        "day", "records", "p50_seconds", "p95_seconds", "max_seconds", "late_records"
    )


def unlisted_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Created-object notifications whose object is not in the current listing."""
    recs = unique_records(read_table(spark, root, INBOX_EVENTS)).where(
        F.col("event_name").startswith(CREATED)
    )
    listed = listing(spark, root).select("bucket", F.col("object_key").alias("key")).distinct()
    return recs.join(listed, ["bucket", "key"], "left_anti").select(
        "message_id", "record_index", "event_time", "bucket", "key", "path"
    )


def report_write_echoes(spark: SparkSession, root: str) -> DataFrame:
    """Notifications caused by the profiler's own report writes under metrics/, per day."""
    recs = unique_records(read_table(spark, root, INBOX_EVENTS)).where(
        F.col("event_name").startswith(CREATED) & F.col("key").startswith("metrics/")
    )
    return recs.groupBy(utc_date(F.col("event_time")).alias("day"), "bucket").agg(
        F.count(F.lit(1)).cast("long").alias("echo_records"),
        F.count_if(F.col("key").endswith(".csv")).cast("long").alias("admitted"),
    )


OBJECT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("seq_len", T.IntegerType()),
        T.StructField("seq_digits", T.StringType()),
        T.StructField("last_event", T.StringType()),
        T.StructField("last_event_time", T.TimestampType()),
        T.StructField("event_size", T.LongType()),
    ]
)

_STATE_FIELDS = ("last_event", "last_event_time", "event_size")


def _latest_per_object(rows: DataFrame) -> DataFrame:
    """Keep each (bucket, key)'s entry with the greatest sequencer."""
    order = F.struct("seq_len", "seq_digits", "last_event", "last_event_time", "event_size")
    best = F.max_by(F.struct("seq_len", "seq_digits", *_STATE_FIELDS), order)
    return rows.groupBy("bucket", "key").agg(best.alias("s")).select(
        "bucket", "key", "s.seq_len", "s.seq_digits", *[f"s.{f}" for f in _STATE_FIELDS]
    )


def object_state_updates(events: DataFrame) -> DataFrame:
    """Per (bucket, key), the newest entry among these notifications (by sequencer)."""
    recs = explode_records(events).where(F.col("sequencer").isNotNull())
    order = paths.hex_order(F.col("sequencer"))
    rows = recs.select(
        "bucket",
        "key",
        order["len"].cast("int").alias("seq_len"),
        order["digits"].alias("seq_digits"),
        F.col("event_name").alias("last_event"),
        F.col("event_time").alias("last_event_time"),
        F.col("size").alias("event_size"),
    )
    return _latest_per_object(rows)


def merge_object_state(spark: SparkSession, table_path: str, events: DataFrame, batch_id: int) -> None:
    """Upsert notifications into the object-state table; older events never win."""
    batches.append_batch(object_state_updates(events), table_path, batch_id)


def read_object_state(spark: SparkSession, table_path: str) -> DataFrame:
    """Current state per (bucket, key): the entry with the greatest sequencer over all merges."""
    latest = _latest_per_object(batches.read_batches(spark, table_path, OBJECT_STATE_SCHEMA))
    exists = F.col("last_event").startswith(CREATED)
    return latest.select(
        "bucket",
        "key",
        "last_event",
        "last_event_time",
        exists.alias("exists"),
        F.when(exists, F.col("event_size")).alias("size"),
    )


def object_state_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the object-state table from the notification log.

    The log is merged in two batches, later delivery attempts before first
    ones, so the result shows that merge order does not matter: the entry
    with the greatest sequencer wins.
    """
    events = read_table(spark, root, INBOX_EVENTS)
    table_path = scratch_path(spark, "object_state")
    merge_object_state(spark, table_path, events.where(F.col("attempt") > 1), 1)
    merge_object_state(spark, table_path, events.where(~(F.col("attempt") > 1)), 2)
    return read_object_state(spark, table_path)


def missed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Stored files that would be admitted but that no readable notification announced.

    A record announces the version that it names or, without one, every version of its bucket and key.
    """
    listed = listing(spark, root).where(paths.rejection_reason(F.col("object_key"), F.col("size")).isNull())
    created = explode_records(read_table(spark, root, INBOX_EVENTS)).where(F.col("event_name").startswith(CREATED))
    versions = created.where("version_id is not null").select("version_id").distinct()
    keys = created.where("version_id is null").select("bucket", F.col("key").alias("object_key")).distinct()
    missed = listed.join(versions, "version_id", "left_anti").join(keys, ["bucket", "object_key"], "left_anti")
    return missed.select("version_id", paths.s3_path(F.col("bucket"), F.col("object_key")).alias("path"), F.col("size").alias("length"), "last_modified")
