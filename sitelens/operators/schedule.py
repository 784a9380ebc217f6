"""A plan for a crawl round that never asks one site twice within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.crawl import fetch_order
from sitelens.operators.ordering import global_positions


def fetch_schedule(frontier: DataFrame, gap: int = 20) -> DataFrame:
    """``url``, ``origin`` and ``slot`` of each URL: the shortest plan that keeps ``gap`` slots between URLs of one origin.

    Slots count from 0 and hold one request each. The origins with the most
    URLs, ``most``, set the pace: they take the first places of ``most`` equal
    frames. The other URLs, origin by origin, are dealt to all frames but the
    last, a place further to the front after each deal. So the URLs of an
    origin lie in different frames, at least a frame's width apart.
    """
    sizes = frontier.groupBy("origin").agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.max("size").alias("most"), F.sum("size").alias("urls")).first()
    if not total.urls:
        return frontier.select("url", "origin", F.lit(0).cast("bigint").alias("slot"))
    most = total.most
    busiest = sizes.where(F.col("size") == most).count()
    sized = frontier.select("url", "origin").join(sizes, "origin").select(
        (F.col("size") < most).alias("rest"), "origin", fetch_order().alias("turn"), "url")
    at = F.col("at")
    placed = global_positions(sized, ["rest", "origin", "turn", "url"], "at")
    if most == 1:
        return placed.select("url", "origin", at.cast("bigint").alias("slot"))

    frames, others = most - 1, total.urls - busiest * most
    dealt, over = divmod(others, frames)  # each frame's share of the other URLs; the first ones have one more
    frame = F.when(F.col("rest"), (at - busiest * most) % frames).otherwise(at % most)
    extra = F.least(frame, F.lit(over))
    start = frame * max(gap, busiest + dealt) + (extra if busiest + dealt >= gap else F.lit(0))
    width = F.greatest(F.lit(gap), busiest + dealt + (frame < over).cast("int"))
    place = F.when(F.col("rest"), width - 1 - F.floor((at - busiest * most) / frames)).otherwise(F.floor(at / most))
    return placed.select("url", "origin", (start + place).cast("bigint").alias("slot"))
