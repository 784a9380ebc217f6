"""Crawl monitoring over the fetch log: per-site health, link structure and
daily volume. All three are grouped aggregates with map-side partial
aggregation; only small per-group rows cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.urls import is_internal_href, url_origin, utc_date
from sitelens.operators.responses import is_success, latest_responses, status_class


def _count_when(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def crawl_site_summary(responses: DataFrame, records: DataFrame) -> DataFrame:
    """origin, urls, ok, http_errors, fetch_errors, pages, body_chars, last_fetch.

    Each URL counts once, with its current response; ``records`` are the raw
    rows of the current successful pages (:func:`sitelens.operators.pages.page_records`),
    counted per origin and joined on the small per-origin result.
    """
    # The body shrinks to its length before the shuffle by url.
    sized = responses.withColumn("chars", F.coalesce(F.length("body"), F.lit(0)))
    current = latest_responses(sized, ["url", "status", "error", "chars", "fetched_at"])
    status = F.col("status")
    summary = (
        current.select(url_origin("url").alias("origin"), "status", "error", "fetched_at", "chars")
        .where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            _count_when(is_success()).alias("ok"),
            _count_when(status.isNotNull() & ~status.between(200, 299)).alias("http_errors"),
            _count_when(F.col("error").isNotNull()).alias("fetch_errors"),
            F.sum("chars").cast("bigint").alias("body_chars"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )
    pages = records.groupBy(F.col("main").alias("origin")).agg(F.count(F.lit(1)).alias("pages"))
    return summary.join(pages, "origin", "left").select(
        "origin", "urls", "ok", "http_errors", "fetch_errors",
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        "body_chars", "last_fetch",
    )


def site_link_counts(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """origin, anchors, internal, fetched, broken over the successful pages.

    ``pages`` are extracted current successful pages (url, hrefs) and are
    read once: links are counted by origin and URL before they meet the fetch
    log, which is first reduced to one current row per URL.
    """
    origin = url_origin("url")
    hrefs = pages.select(origin.alias("origin"), F.explode_outer("hrefs").alias("href"))
    link = F.when(is_internal_href("href"), F.concat("origin", "href"))
    links = hrefs.groupBy("origin", link.alias("link_url")).agg(F.count("href").alias("anchors"))
    current = latest_responses(responses, ["url", "status", "error"]).select(
        F.col("url").alias("link_url"), F.lit(True).alias("seen"), is_success().alias("ok"))
    return links.join(current, "link_url", "left").groupBy("origin").agg(
        F.sum("anchors").cast("bigint").alias("anchors"),
        F.count("link_url").alias("internal"),
        _count_when(F.col("seen").isNotNull()).alias("fetched"),
        _count_when(F.col("seen").isNotNull() & ~F.col("ok")).alias("broken"),
    )


def daily_fetch_volume(responses: DataFrame) -> DataFrame:
    """day, status_class, fetches, urls, bytes per UTC fetch day.

    Each fetch_id counts once: the log is projected to the few columns the
    counts need (the body shrinks to its byte length before any shuffle),
    then repeated deliveries are dropped by fetch_id.
    """
    fetches = responses.select(
        "fetch_id", "url",
        utc_date("fetched_at").alias("day"),
        status_class().alias("status_class"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("bytes"),
    ).dropDuplicates(["fetch_id"])
    return fetches.groupBy("day", "status_class").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("url").alias("urls"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )
