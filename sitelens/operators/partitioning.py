"""Spreading small inputs before CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """``df`` over at least ``minimum`` partitions (default: the cluster's
    parallelism), for CPU-heavy per-row steps such as tokenising.

    A small table stored as one file is scanned by one task; this deals its
    rows round-robin over the cores. A large table already has that many
    splits, so it is returned unchanged and no shuffle is added.
    """
    minimum = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= minimum:
        return df
    return df.repartition(minimum)
