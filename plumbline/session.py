"""Session helpers: where intermediate tables and stream state are stored.

All intermediate data (checkpoints that pin a partitioning, stream sinks,
keyed logs) goes under the session's checkpoint directory, which on a
cluster is a shared folder named by ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="plumbline-checkpoints-")
    log.warning("spark.checkpoint.dir unset; using local folder %s", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint directory for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/plumbline/{purpose}/{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage.

    Used where a result is read more than once and must be identical each
    time (for example a range partitioning whose partition ids are used as
    data), and where a long lineage would be recomputed after a lost executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
