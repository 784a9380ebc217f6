"""Positions in one global order without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here a range-partitioned sort spreads the rows over many tasks in order; each
row takes its index inside its partition, and each partition the number of
rows in all earlier partitions, from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import checkpointed

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def global_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """``df`` with ``name``: the 0-based position of each row when sorted by ``order``.

    Rows that tie under ``order`` get distinct positions in an unspecified
    order, so pass a total order when positions must be repeatable. The
    tagged rows are checkpointed before they are counted, so both uses see
    the same partitions.
    """
    tagged = checkpointed(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    inside = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    # One row per partition of the sort: a size bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_offset") + inside).alias(name))


def dense_rank_desc(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """``df`` with ``name``: the dense rank from 1 of ``column``, largest first.

    Only the distinct values are ordered; each row then joins its value's rank.
    The rows are stored first: a sum of fractions that was worked out twice
    might differ in its last digit, and a row would miss its rank.
    """
    df = checkpointed(df)
    ranks = global_positions(df.select(column).distinct(), [F.col(column).desc()], "_pos").select(
        column, (F.col("_pos") + 1).alias(name))
    return df.join(ranks, column)
