"""Append-only tables written in numbered batches.

A batch is written to its own folder ``batch=<id>``; writing the same id
again replaces that folder, so a replayed stream micro-batch or a repeated
merge leaves the table as it was.  Readers see the union of all batches
and resolve keys themselves (newest version wins, counts are summed...),
which makes an upsert a cheap append instead of a rewrite of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={int(batch_id):020d}"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _names(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _merged(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The newest finished merge of a table: the last batch in it, and its folder."""
    root = f"{path.rstrip('/')}.merged"
    for name in reversed(_names(spark, root)):
        if exists(spark, f"{root}/{name}/_SUCCESS"):
            return int(name.split("-")[0]), f"{root}/{name}"
    return None


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of all batches, with a ``batch`` column; empty when nothing was written.

    After ``merge_batches`` only the merged rows and the batches since then are read.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    merged = _merged(spark, path)
    if merged is None:
        if not exists(spark, path):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", path).parquet(path)
    last, folder = merged
    newer = [f"{path.rstrip('/')}/{n}" for n in _names(spark, path) if n.startswith("batch=") and int(n[6:]) > last]
    rows = spark.read.schema(full).parquet(folder)
    return rows.unionByName(spark.read.schema(full).option("basePath", path).parquet(*newer)) if newer else rows


def merge_batches(spark: SparkSession, path: str, schema: T.StructType | str, resolve: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write the rows of all batches so far to one folder, which readers then use instead.

    ``resolve`` can drop rows that newer ones replace; it must keep the ``batch`` column.
    A batch that is replayed later changes nothing, as its rows are in the merge.  The
    old batch folders stay where they are, for whoever owns the storage to remove.
    """
    ids = [int(n[6:]) for n in _names(spark, path) if n.startswith("batch=")]
    if ids:
        rows = read_batches(spark, path, schema)
        (resolve(rows) if resolve else rows).write.parquet(f"{path.rstrip('/')}.merged/{max(ids):020d}-{uuid.uuid4().hex}")
