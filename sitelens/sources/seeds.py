"""Seed lists: one URL per line, kept exactly as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.urls import is_blank, url_origin


def read_seeds(seed_lines: DataFrame) -> DataFrame:
    """Non-blank seed lines with their origin and a validity flag.

    URLs are kept exactly: no trimming, case change or de-duplication, so
    repeated lines give repeated rows and trailing white space makes a
    different URL. A line without '//' has a null origin and is not valid.
    """
    seeds = seed_lines.where(F.col("url").isNotNull() & ~is_blank("url"))
    return seeds.select(
        "seed_id", "list_name", "url",
        url_origin("url").alias("origin"),
        url_origin("url").isNotNull().alias("valid"),
    )


def read_seed_lists(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Seed list text files, one URL per line, as seed rows.

    The list name is the file name without its extension. Seed ids increase
    in file and line order and stay the same across runs over the same files
    and split size.
    """
    lines = (
        spark.read.text(paths)
        .select(
            F.regexp_extract(F.input_file_name(), r"([^/]*?)(\.[^./]*)?$", 1).alias("list_name"),
            F.col("value").alias("url"),
        )
        .withColumn("seed_id", F.monotonically_increasing_id())
    )
    return read_seeds(lines.select("seed_id", "list_name", "url"))
