"""Shared working folder for persisted tables and lineage cuts.

A cluster names its shared, fault-tolerant folder in ``spark.checkpoint.dir``.
Every table this library persists on its own (checkpoints, neighbour tables,
submission files written by the end-to-end runs) goes below that folder, so
a lost executor never takes data with it.  Only a local-mode session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_root = spark.conf.get(_CONF, None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return sc.getCheckpointDir() or conf_root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and work tables"
        )
    local_root = tempfile.mkdtemp(prefix="cadenza-checkpoints-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir() or local_root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cadenza-work/{name}-{uuid.uuid4().hex[:12]}"


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Have the session's own JVM delete ``path``, a work table of this run, when it ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the new folder ``path``, which stays for later sessions, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder below the checkpoint folder and
    read it back.

    Like a reliable checkpoint, the table cuts the lineage and survives lost
    executors, but ``df`` is computed only once.  It goes when the session ends.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    remove_on_exit(spark, path)
    return spark.read.parquet(path)
