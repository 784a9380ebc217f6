"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import checkpointed


def balanced_shards(rows: DataFrame, size: Column | str, order: list, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    In the order given, each row's place is the total size of the rows before
    it, and the shards are cut where that sum passes equal parts of the whole.
    A shard is off its target by one row at most. The sums come from a sorted
    table: each partition adds up its own rows, and the totals of the
    partitions before it are added to that. So no task sees more than its part,
    and a group of equal rows is spread like any other.

    Rows with a null size count as empty. Only ``rows`` as given are moved, so
    pass narrow rows and join large columns later. An empty table stays empty;
    existing columns ``shard`` and ``slot`` are replaced.
    """
    size = F.col(size) if isinstance(size, str) else size
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    sorted_rows = rows.select(F.struct(*columns).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                              *_named(order))
    keys = [c for c in sorted_rows.columns if c.startswith("_order")]
    placed = checkpointed(sorted_rows.orderBy(*keys).select(
        "row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))

    # One row for each partition, which bounds both the window and the broadcast.
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"))

    own = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (placed.withColumn("through", F.sum("size").over(own))
              .withColumn("index", F.row_number().over(own) - 1)
              .join(F.broadcast(before), "part"))
    middle = (F.col("bytes_before") + F.col("through")) * 2 - F.col("size")
    cut = summed.select(
        "row", (F.col("rows_before") + F.col("index")).alias("place"),
        F.least(F.lit(shards - 1), F.floor(middle * shards / (2 * F.greatest(F.col("all_bytes"), F.lit(1))))
                ).cast("int").alias("shard"))
    first = cut.groupBy("shard").agg(F.min("place").alias("first"))  # a row for each shard
    return cut.join(F.broadcast(first), "shard").select(
        "row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def _named(order: list) -> list[Column]:
    return [(F.col(o) if isinstance(o, str) else o).alias(f"_order{i}") for i, o in enumerate(order)]
