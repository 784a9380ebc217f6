"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "sitelens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    Timestamps are interpreted in UTC, AQE re-plans joins, splits skewed
    partitions and coalesces small ones at run time, and Arrow carries the
    HTML extraction batches. Arrow batches are capped at 64 MiB as well as
    at the default row count, so a batch of large pages stays small in the
    Python worker while batches of short tokens stay long. Streaming
    state (seen URLs, running counts) lives in RocksDB on local disk
    instead of the executor heap. On a cluster pass the cluster's master
    and a larger ``shuffle_partitions``; AQE coalesces small partitions
    either way.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return root or None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs write intermediate tables and streaming checkpoints here, so that
    they survive the loss of an executor. The root comes from
    ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets one in the machine's temporary folder.
    """
    root = _checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="sitelens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, "sitelens", f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpointed(df):
    """``df`` materialised under the checkpoint directory, lineage cut.

    The files live under the cluster's shared ``spark.checkpoint.dir``, so
    they survive the loss of the executor that wrote them.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        work_dir(spark, "checkpoints")
    return df.checkpoint(eager=True)
