"""The cluster's shared folder, and cutting long lineages by checkpointing into it."""

from __future__ import annotations

import logging
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``).

    When the session names none, a local run gets a fresh local folder; on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        path = tempfile.mkdtemp(prefix="rollcall-")
        spark.conf.set("spark.checkpoint.dir", path)
        log.warning("spark.checkpoint.dir is unset; using local folder %s", path)
    return path


def existing(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """Paths that match ``pattern`` on any file system that Spark reads, each with whether it is a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [(str(f.getPath()), f.isDirectory()) for f in found or []]


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there.

    For an intermediate table that a plan reads more than once: each reader
    scans the files instead of recomputing the upstream plan, and a lost
    executor's work is redone from the files, not from the source tables.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def checkpointed(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """``df`` written to the shared checkpoint folder, then cached at ``level``.

    Jobs that pass over the same rows many times (the model fit) read the cache;
    a lost executor's blocks are rebuilt from the checkpoint files rather than
    from the whole upstream plan. Call ``unpersist`` on the result when done.
    """
    return written(df).persist(level)
