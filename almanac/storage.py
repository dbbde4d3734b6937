"""Where jobs keep tables they write, and how they cut long lineages.

Every written table lives under the shared folder that the cluster names in
``spark.checkpoint.dir``. The setting is read from the session, never invented
here: a folder on one machine would not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        # getCheckpointDir() names a per-application subfolder; keep its parent.
        return directory.rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder for job tables")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable, from spark.checkpoint.dir."""
    if not spark.sparkContext.getCheckpointDir():
        shared_root(spark)


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job table under the shared folder."""
    return "/".join([shared_root(spark), "almanac", *parts])


def input_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """Path of a job table that belongs to one input folder, so that jobs on other inputs leave it alone."""
    return table_path(spark, "inputs", hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12], *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's intermediate table."""
    return table_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of df with a reliable checkpoint in the shared folder.

    The checkpoint keeps df's partitioning and in-partition order, and its
    files outlive any single executor. df is persisted while the checkpoint
    is taken, so writing the checkpoint files reads the computed rows instead
    of running the plan a second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
