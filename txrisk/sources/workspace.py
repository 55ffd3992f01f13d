"""Scratch and output locations for jobs that write data.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``, so that
written tables and checkpoints survive the loss of any executor. Only a session without
that setting (a local test session) gets a private folder, set once on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a new local one if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="txrisk-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/txrisk/{job}/{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared checkpoint folder, computed once.

    The rows are cached while the checkpoint is written (otherwise Spark computes them a
    second time for the write) and released afterwards; the result reads the checkpoint
    files, so its lineage is cut and it survives the loss of any executor.
    """
    from pyspark import StorageLevel

    shared_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it back.

    Later steps read the files instead of repeating the work, and the loss of an executor
    costs nothing that was stored.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
