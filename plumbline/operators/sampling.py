"""Fair samples that can be drawn again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import column


def repeatable_sample(df: DataFrame, group: str, identity: Sequence[str], n: int, seed: int = 0) -> DataFrame:
    """``n`` different rows of each group, or all if it has fewer, in the columns of ``df``.

    Rows get a random number from the seed, their group and the columns ``identity``, and the smallest
    numbers win.  So the order of rows, their split over files and copies of them don't
    matter, and every row is as likely as any other.  Rows equal in group and identity are copies.
    Each task passes on its own winners only, so a large group isn't gathered in one place.
    """
    keys = [column(group), *map(column, identity)]
    order = Window.partitionBy(column(group)).orderBy(F.xxhash64(F.lit(seed), *keys), *keys)
    drawn = df.select(F.struct(*map(column, df.columns)).alias("row"), F.dense_rank().over(order).alias("place")).where(F.col("place") <= n)
    return drawn.select("row.*").dropDuplicates([group, *identity])
