"""Session helpers: a shared scratch folder for checkpoints and work tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage is cut only with reliable checkpoints or tables written there.  The
    setting is read from the session.  Only a local-mode session with no setting
    gets a private folder, so that tests and single-machine runs work; a cluster
    without the setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for work tables."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/salesmart-{purpose}-{uuid.uuid4().hex[:12]}"


def work_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared work table and read it back, so that its lineage ends there."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-supported file system."""
    lp = local_path(path)
    if lp is not None and not lp.startswith("//"):
        return os.path.exists(lp)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def path_stamp(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...] | None:
    """Name, size and time of change of a file, or of each file in a folder; None where nothing is."""
    if not path_exists(spark, path):
        return None
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(jpath)))
