"""Column helpers: exact percentage rounding, value text and UTC days."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.functions.numbers import percent_of
from plumbline.functions.text import utc_date, utc_iso, value_text


def expected_percent(part, whole):
    if whole == 0:
        return 0.0
    q = Fraction(1000 * part, whole)
    floor = q.numerator // q.denominator
    rest = q - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        floor += 1
    return floor / 10


def test_percentages_round_exact_halves_to_even(spark):
    rng = random.Random(11)
    pairs = [(1, 16), (7, 20), (3, 40), (0, 0), (5, 0), (1, 3), (2, 3)]
    pairs += [(rng.randint(0, 10**6), rng.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = [r["p"] for r in df.select(percent_of(F.col("part"), F.col("whole")).alias("p")).collect()]
    assert got == [expected_percent(a, b) for a, b in pairs]
    assert expected_percent(1, 16) == 6.2 and expected_percent(7, 20) == 35.0


def test_timestamp_text_and_day_are_utc_whatever_the_session_zone(spark):
    ts = dt.datetime(2024, 1, 2, 23, 30, 5, 120000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (ts.replace(microsecond=0),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(
                value_text(F.col("t"), T.TimestampType()).alias("v"), utc_date(F.col("t")).alias("d")
            ).collect()
            assert [r["v"] for r in rows] == ["2024-01-02 23:30:05.12", "2024-01-02 23:30:05"], zone
            assert {r["d"] for r in rows} == {dt.date(2024, 1, 2)}, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_text_at_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    at = dt.datetime(2026, 3, 8, 2, 30, 0, 120000, tzinfo=dt.timezone.utc)
    try:
        for name in ("America/New_York", "UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            df = spark.createDataFrame([(at,)], "t timestamp")
            row = df.select(value_text(F.col("t"), T.TimestampType()).alias("text"), utc_iso(F.col("t")).alias("iso")).first()
            assert (row["text"], row["iso"]) == ("2026-03-08 02:30:00.12", "2026-03-08T02:30:00.120000Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_percentages_of_very_large_counts(spark):
    whole = 8 * 10**14
    row = spark.createDataFrame([(whole // 16, whole), (whole // 16 + 1, whole)], "part long, whole long").select(percent_of(F.col("part"), F.col("whole")).alias("p")).collect()
    assert [r["p"] for r in row] == [6.2, 6.3]
