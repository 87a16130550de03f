"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings for the jobs: adaptive execution re-plans joins and partition counts at run time,
# and splits skewed join partitions; the session time zone is fixed so timestamps do not move.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state lives in RocksDB (on local disk, checkpointed), not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a running session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that keep tables between runs (candidate sets, models, label logs) write under it,
    and lineage is cut with ``DataFrame.checkpoint`` into it. It must be set on the session.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def local_session(app: str = "kinlink", cores: str = "*") -> SparkSession:
    """A local session with the job settings, for running the jobs on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.driver.memory", os.environ.get("KINLINK_DRIVER_MEMORY", "8g"))
    builder = builder.config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
