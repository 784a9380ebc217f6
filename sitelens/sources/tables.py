"""Reading the crawl's input tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitelens import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema.

    The schema is given, not inferred, so a scan costs no footer sampling and
    column pruning and filter pushdown reach the Parquet reader.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def seed_urls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seed_urls")


def robots_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "robots_files")


def page_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_responses")


def raw_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_pages")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def term_stems(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "term_stems")
