"""Text forms of values and time helpers independent of the session time zone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_wall_clock(ts: Column) -> Column:
    """UTC wall-clock time of an instant, as a timestamp without a time zone.

    Counted from the epoch, so clock changes of the session's zone play no part.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def value_text(c: Column, data_type: T.DataType) -> Column:
    """The text form used for frequent values.

    Strings are unchanged, booleans are ``true``/``false``, dates ``yyyy-MM-dd``
    and timestamps ``yyyy-MM-dd HH:mm:ss`` in UTC followed by any nonzero
    fraction of a second without trailing zeros.  NULL stays NULL.
    """
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return c.cast("string")
    if isinstance(data_type, T.TimestampType):
        return utc_wall_clock(c).cast("string")
    if isinstance(data_type, (T.BooleanType, T.DateType, T.TimestampNTZType, T.NumericType)):
        return c.cast("string")
    if isinstance(data_type, T.BinaryType):
        return F.hex(c)
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_iso(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC, with microseconds and a ``Z`` suffix."""
    seconds = F.translate(F.substring_index(utc_wall_clock(ts).cast("string"), ".", 1), " ", "T")
    micros = F.lpad(F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(seconds, F.lit("."), micros, F.lit("Z"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
