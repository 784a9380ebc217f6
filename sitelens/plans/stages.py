"""Storage jobs: the merged response table, raw-table checks, upserts,
backups and stage round trips. Each takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import quality
from sitelens.operators.responses import latest_responses as latest
from sitelens.session import work_dir
from sitelens.sources import stages, tables


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Merge repeated fetches into one current response per URL and store it."""
    path = os.path.join(work_dir(spark, "responses"), "latest_responses")
    latest(tables.page_responses(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def check_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """Report emptiness, null cells and whole-row repeats of the raw table;
    fails when it has no rows."""
    return quality.validate_raw(tables.raw_pages(spark, root))


def merge_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the raw table so each page keeps only its latest version."""
    stage_root = work_dir(spark, "stages")
    merged = quality.merge_raw_pages(tables.raw_pages(spark, root))
    stages.write_stage(merged, stage_root, "raw", "merged", mode="overwrite")
    return stages.read_stage(spark, stage_root, "raw", "merged")


def write_raw_backup(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw table as tab-separated text and read it back."""
    path = stages.backup_path(work_dir(spark, "backup"), "raw", "pages")
    stages.write_backup(tables.raw_pages(spark, root), path, "raw")
    return stages.read_backup(spark, path, "raw")


def stage_roundtrip(spark: SparkSession, root: str, name: str = "pages") -> DataFrame:
    """Store the raw pages as the raw stage of a new dataset and read it back."""
    stage_root = work_dir(spark, "stages")
    stages.write_stage(tables.raw_pages(spark, root), stage_root, "raw", name)
    return stages.read_stage(spark, stage_root, "raw", name)

# DuckDB statements of the same results over the input tables, for tests.
LATEST_RESPONSES_SQL = """
SELECT fetch_id, url, status, body, error, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS n
  FROM page_responses)
WHERE n = 1
"""

CHECK_RAW_TABLE_SQL = """
SELECT 'rows' AS "check", COUNT(*) AS value, COUNT(*) > 0 AS passed FROM raw_pages
UNION ALL SELECT 'null_main', COUNT(*) - COUNT(main), COUNT(*) = COUNT(main) FROM raw_pages
UNION ALL SELECT 'null_url', COUNT(*) - COUNT(url), COUNT(*) = COUNT(url) FROM raw_pages
UNION ALL SELECT 'null_title', COUNT(*) - COUNT(title), COUNT(*) = COUNT(title) FROM raw_pages
UNION ALL SELECT 'null_text', COUNT(*) - COUNT(text), COUNT(*) = COUNT(text) FROM raw_pages
UNION ALL SELECT 'null_date', COUNT(*) - COUNT(date), COUNT(*) = COUNT(date) FROM raw_pages
UNION ALL SELECT 'duplicate_rows', COALESCE(SUM(n - 1), 0), COALESCE(SUM(n - 1), 0) = 0
  FROM (SELECT COUNT(*) AS n FROM raw_pages GROUP BY main, url, title, text, date)
"""

MERGE_RAW_PAGES_SQL = """
SELECT main, url, title, text, date FROM (
  SELECT *, row_number() OVER (PARTITION BY url
    ORDER BY date DESC, title DESC NULLS LAST, text DESC NULLS LAST, main DESC NULLS LAST) AS n
  FROM raw_pages)
WHERE n = 1
"""
