"""Robots operators: rules per origin and the per-origin verdict report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.robots import disallowed_paths, disallowed_paths_compat
from sitelens.operators.responses import latest_by


def latest_robots(robots: DataFrame) -> DataFrame:
    """Each origin's latest robots fetch (by fetched_at, ties: larger fetch_id),
    with ``fetch_error`` set when it has an error or no body."""
    latest = latest_by(robots.select("origin", "fetch_id", "fetched_at", "body", "error"),
                       "origin", F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return latest.withColumn("fetch_error", F.col("error").isNotNull() | F.col("body").isNull())


def robots_rules(robots: DataFrame, compat: bool = False) -> DataFrame:
    """Distinct (origin, path) disallowed for every crawler.

    Default: an unreadable robots file blocks the whole site (path '/').
    compat: it gives the origin itself as the only path, which matches no
    link and blocks nothing, as the original crawler does.
    """
    latest = latest_robots(robots)
    if compat:
        on_error = F.array(F.col("origin"))
        parsed = disallowed_paths_compat("body")
    else:
        on_error = F.array(F.lit("/"))
        parsed = disallowed_paths("body")
    paths = F.when(F.col("fetch_error"), on_error).otherwise(parsed)
    return latest.select("origin", F.explode(paths).alias("path")).distinct()


def robots_block_report(robots: DataFrame) -> DataFrame:
    """Per origin: fetch error, rule count and whole-site block in both modes."""
    origins = latest_robots(robots).select("origin", "fetch_error")
    default = robots_rules(robots).groupBy("origin").agg(
        F.count(F.lit(1)).alias("rules"), F.max(F.col("path") == "/").alias("blocked"))
    compat = robots_rules(robots, compat=True).groupBy("origin").agg(
        F.count(F.lit(1)).alias("compat_rules"), F.max(F.col("path") == "/").alias("compat_blocked"))
    report = origins.join(default, "origin", "left").join(compat, "origin", "left")
    return report.select(
        "origin", "fetch_error",
        F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
        F.coalesce("blocked", F.lit(False)).alias("blocked"),
        F.coalesce("compat_rules", F.lit(0)).cast("bigint").alias("compat_rules"),
        F.coalesce("compat_blocked", F.lit(False)).alias("compat_blocked"),
    )
