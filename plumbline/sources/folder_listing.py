"""A streaming source that lists a folder: every trigger gives one row per stored file.

Spark's file sources emit no row for a zero-byte file and hide names starting with
``_``, yet the arrival handler must judge every object.  This source lists the folder
through Arrow's file systems (local, S3, GCS, HDFS) and emits ``path``, ``length`` and
``modification_time`` without reading contents.  Each folder directly below the
watched one is listed by a task of its own.

The source keeps no memory of files: which ones are new is decided against the table
of files already handled (see ``streaming.watcher``), so a file that appears late with an
old modification time is found like any other.  Register with ``register(spark)`` and
read with ``spark.readStream.format(FORMAT).option("path", folder)``.
"""

from __future__ import annotations

import datetime as dt
import sys
import time

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "plumbline_folder_listing"
SCHEMA = "path string, length bigint, modification_time timestamp"


def list_folder(folder: str, recursive: bool):
    """(path, is a folder, size, modification time) of what a folder holds; a missing folder holds nothing."""
    import pyarrow.fs as pafs

    if folder.startswith("file:"):
        folder = "/" + folder[len("file:") :].lstrip("/")
    if "://" in folder:
        scheme = folder.split("://", 1)[0] + "://"
        fs, base = pafs.FileSystem.from_uri(folder)
    else:
        scheme, fs, base = "", pafs.LocalFileSystem(), folder
    for info in fs.get_file_info(pafs.FileSelector(base, recursive=recursive, allow_not_found=True)):
        changed = dt.datetime.fromtimestamp((info.mtime_ns or 0) // 1000 / 1e6, tz=dt.timezone.utc)
        yield scheme + info.path, info.type == pafs.FileType.Directory, int(info.size or 0), changed


class FolderPart(InputPartition):
    """A folder whose files one task lists; ``deep`` includes those in folders below."""

    def __init__(self, folder: str, deep: bool):
        super().__init__(folder)
        self.folder = folder
        self.deep = deep


class FolderListingReader(DataSourceStreamReader):
    def __init__(self, options):
        self.root = options["path"]

    def initialOffset(self):
        return {"listed_at": 0}

    def latestOffset(self):
        return {"listed_at": time.time_ns()}

    def partitions(self, start, end):
        below = [path for path, is_folder, _, _ in list_folder(self.root, recursive=False) if is_folder]
        return [FolderPart(self.root, False), *(FolderPart(path, True) for path in below)]

    def read(self, partition):
        for path, is_folder, size, changed in list_folder(partition.folder, recursive=partition.deep):
            if not is_folder:
                yield path, size, changed


class FolderListingSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return SCHEMA

    def streamReader(self, schema):
        return FolderListingReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source with the session.

    The source's code is shipped with the query (pickled by value), so Python
    workers need no installed copy of this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FolderListingSource)
