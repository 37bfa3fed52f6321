"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickhouse.session import is_local_mode
from wickhouse.storage.files import hadoop_path, join_path, save_table

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return join_path(scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The files are deleted on application exit.

    This truncates the lineage and avoids recomputation on reuse. It also gives the planner
    accurate size statistics for choosing between a broadcast and a shuffle.
    """
    scratch_path = new_scratch_path(df.sparkSession, prefix)
    materialized_df = save_table(df, scratch_path)
    file_system, fs_path = hadoop_path(df.sparkSession, scratch_path)
    file_system.deleteOnExit(fs_path)
    return materialized_df


@contextmanager
def staged(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on block exit so streams do not accumulate files."""
    scratch_path = new_scratch_path(df.sparkSession, prefix)
    try:
        yield save_table(df, scratch_path)
    finally:
        file_system, fs_path = hadoop_path(df.sparkSession, scratch_path)
        file_system.delete(fs_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and sort order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint()
