"""Rounding rules used by the report.

Statistics are rounded half up to one decimal (Spark's ``round``).
Percentages are rounded to one decimal with exact halves going to the
even neighbour; they are computed from the integer counts so that a
half is detected exactly rather than through a binary fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAT_DECIMALS = 1


def round_stat(c: Column, decimals: int = STAT_DECIMALS) -> Column:
    """Round half up, keeping NaN and infinities as they are."""
    return F.round(c, decimals)


def percent_of(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to one decimal, halves to even; 0.0 when whole is 0.

    With N = 1000 * part and D = whole, the answer is round_half_even(N / D) / 10,
    evaluated with integer division and remainder so ties are exact.
    """
    n = part.cast("long") * F.lit(1000)
    d = whole.cast("long")
    q = F.call_function("div", n, F.when(d != 0, d))
    r = n - q * d
    twice = r * 2
    up = F.when(twice > d, F.lit(1)).when(
        (twice == d) & (F.pmod(q, F.lit(2)) == 1), F.lit(1)
    ).otherwise(F.lit(0))
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(
        ((q + up).cast("double") / F.lit(10.0))
    )
