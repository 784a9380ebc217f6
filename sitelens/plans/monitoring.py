"""Crawl monitoring jobs over a folder holding page_responses. Each takes
(spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import monitoring
from sitelens.operators.pages import page_records, successful_pages
from sitelens.sources import tables


def crawl_site_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site: URLs, successes, HTTP and fetch errors, stored pages, body volume."""
    responses = tables.page_responses(spark, root)
    return monitoring.crawl_site_summary(responses, page_records(successful_pages(responses)))


def site_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per site: anchors, followed internal links, and how many were fetched or broken."""
    responses = tables.page_responses(spark, root)
    return monitoring.site_link_counts(successful_pages(responses), responses)


def daily_fetch_volume(spark: SparkSession, root: str) -> DataFrame:
    """Fetches, URLs and bytes per UTC day and status class."""
    return monitoring.daily_fetch_volume(tables.page_responses(spark, root))


# DuckDB statement of daily_fetch_volume over the page_responses table.
DAILY_FETCH_VOLUME_SQL = """
WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, url,
         CAST(timezone('UTC', fetched_at) AS DATE) AS day,
         CASE WHEN error IS NOT NULL THEN 'error'
              WHEN status IS NULL THEN 'none'
              ELSE CAST(status // 100 AS VARCHAR) || 'xx' END AS status_class,
         COALESCE(strlen(body), 0) AS bytes
  FROM page_responses
)
SELECT day, status_class, COUNT(*) AS fetches, COUNT(DISTINCT url) AS urls, SUM(bytes) AS bytes
FROM f GROUP BY day, status_class
"""
