"""Notification parsing and the admission rule, on made-up notifications."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from plumbline.plans.arrivals import admission, event_time, explode_records, handle_notifications, object_state_updates, unique_records

UTC = dt.timezone.utc


def record(bucket, key, name="ObjectCreated:Put", size=None, version=None, seq=None, time="2026-05-01T10:00:00.123Z"):
    obj = {"key": key}
    if size is not None:
        obj["size"] = size
    if version is not None:
        obj["versionId"] = version
    if seq is not None:
        obj["sequencer"] = seq
    return {"eventName": name, "eventTime": time, "s3": {"bucket": {"name": bucket}, "object": obj}}


@pytest.fixture()
def events(spark):
    # Made-up notification bodies, including broken and test messages.
    bodies = [
        ("m1", 1, json.dumps({"Records": [record("inbox", "data/a.csv", size=8), record("inbox", "data/b.csv")]})),
        ("m2", 1, json.dumps({"Records": [record("inbox", "data/Lieferung+M%C3%A4rz.csv", size=4)]})),
        ("m3", 1, '{"Records": [{"eventName": "ObjectCreated:Put", "s3": {"bucket"'),
        ("m4", 1, json.dumps({"Service": "objectstore", "Event": "TestEvent"})),
        ("m5", 1, json.dumps({"Records": []})),
        ("m6", 1, json.dumps({"Records": [record("inbox", "data/gone.csv", name="ObjectRemoved:Delete")]})),
    ]
    t = dt.datetime(2026, 5, 1, 11, tzinfo=UTC)
    return spark.createDataFrame(
        [(m, t, a, b) for m, a, b in bodies], "message_id string, received_at timestamp, attempt int, body string"
    )


def test_every_record_of_a_message_is_handled(events):
    rows = explode_records(events, "message_id").collect()
    keys = sorted((r["message_id"], r["record_index"], r["key"]) for r in rows)
    assert keys == [
        ("m1", 0, "data/a.csv"),
        ("m1", 1, "data/b.csv"),
        ("m2", 0, "data/Lieferung März.csv"),
        ("m6", 0, "data/gone.csv"),
    ]
    (a,) = [r for r in rows if r["key"] == "data/a.csv"]
    assert a["path"] == "s3://inbox/data/a.csv"
    assert a["event_time"] == dt.datetime(2026, 5, 1, 10, 0, 0, 123000, tzinfo=UTC).astimezone().replace(tzinfo=None)


def test_handler_admits_rejects_and_keeps_unusable_bodies(spark, events):
    listed = spark.createDataFrame(
        [("v1", "inbox", "data/a.csv", 8, dt.datetime(2026, 5, 1, 9)), ("v2", "inbox", "data/b.csv", 0, dt.datetime(2026, 5, 1, 9))],
        "version_id string, bucket string, object_key string, size bigint, last_modified timestamp",
    )
    got = {(r["message_id"], r["record_index"]): (r["length"], r["status_code"], r["reason"]) for r in handle_notifications(events, listed).collect()}
    assert got[("m1", 0)] == (8, 200, None)
    assert got[("m1", 1)] == (0, 400, "empty")
    assert got[("m2", 0)] == (None, 400, "empty")
    for m in ("m3", "m4", "m5"):
        assert got[(m, None)] == (None, None, "no_records")
    assert ("m6", 0) not in got


@pytest.mark.parametrize(
    "key,size,status,reason",
    [
        ("data/ok.csv", 8, 200, None),
        ("data/header_only.csv", 4, 200, None),
        ("data/empty.csv", 0, 400, "empty"),
        ("data/unlisted.csv", None, 400, "empty"),
        ("data/UP.CSV", 4, 400, "not_csv"),
        ("data/empty.txt", 0, 400, "not_csv"),
        ("metrics/run.json", 900, 400, "not_csv"),
    ],
)
def test_admission_rule(spark, key, size, status, reason):
    listed = spark.createDataFrame([("v", "b", key, size)], "version_id string, bucket string, object_key string, size bigint")
    (r,) = admission(listed).collect()
    assert (r["status_code"], r["reason"]) == (status, reason)


def test_greatest_sequencer_wins_whatever_the_order(spark):
    bodies = [
        json.dumps({"Records": [record("b", "k", seq="00FF")]}),
        json.dumps({"Records": [record("b", "k", name="ObjectRemoved:Delete", seq="0100")]}),
        json.dumps({"Records": [record("b", "k", seq="0F")]}),
    ]
    df = spark.createDataFrame([(f"m{i}", b) for i, b in enumerate(bodies)], "message_id string, body string")
    (r,) = object_state_updates(df).collect()
    assert r["last_event"] == "ObjectRemoved:Delete"


def test_a_later_delivery_completes_a_broken_first_one(spark):
    # Made up: the first delivery's body is cut short.
    body = json.dumps({"Records": [record("inbox", "a.csv"), record("inbox", "b.csv")]})
    t = [dt.datetime(2026, 5, 1, h, tzinfo=UTC) for h in (10, 11, 12)]
    rows = [("m", t[0], 1, body[:40]), ("m", t[1], 2, body), ("m", t[2], 3, body)]
    found = unique_records(spark.createDataFrame(rows, "message_id string, received_at timestamp, attempt int, body string"))
    got = found.select("record_index", "key", F.unix_seconds("first_received").alias("at")).orderBy("record_index").collect()
    assert [tuple(r) for r in got] == [(0, "a.csv", int(t[0].timestamp())), (1, "b.csv", int(t[0].timestamp()))]


def test_event_times_with_any_fraction(spark):
    texts = ["2026-05-01T10:00:00Z", "2026-05-01T10:00:00.5Z", "2026-05-01T10:00:00.123456Z", "2026-05-01T12:00:00.123456789+02:00", "2026-05-01", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(event_time(F.col("t"))).alias("m")).collect()
    base = int(dt.datetime(2026, 5, 1, 10, tzinfo=UTC).timestamp()) * 10**6
    assert [r["m"] for r in rows] == [base, base + 500000, base + 123456, base + 123456, None, None, None]
