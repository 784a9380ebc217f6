"""Page operators over the fetch log: extraction, raw records and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.urls import is_internal_href, url_origin, utc_date
from sitelens.operators.extract import extract_pages
from sitelens.operators.responses import latest_responses, successful


def successful_pages(responses: DataFrame) -> DataFrame:
    """Extracted pages of the current successful response of every URL.

    Columns: url, fetched_at, title, text, hrefs. The dedupe and the status
    filter run before the Python extraction, so each current 2xx body is
    parsed once and old or failed fetches are never parsed.
    """
    current = latest_responses(responses, ["url", "status", "error", "body", "fetched_at"])
    return extract_pages(successful(current).select("url", "fetched_at", "body"))


def page_extract(pages: DataFrame) -> DataFrame:
    """Title and paragraph text per page: url, title, text."""
    return pages.select("url", "title", "text")


def page_records(pages: DataFrame) -> DataFrame:
    """Raw-table rows of pages that have a title element and some text.

    main is the URL's origin and date the UTC date of the fetch.
    """
    return pages.where(F.col("title").isNotNull() & (F.col("text") != "")).select(
        url_origin("url").alias("main"), "url", "title", "text",
        utc_date("fetched_at").alias("date"),
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Every anchor href of every page with its number of occurrences there."""
    return (
        pages.select("url", F.explode("hrefs").alias("href"))
        .groupBy("url", "href").agg(F.count(F.lit(1)).alias("occurrences"))
    )


def internal_links(pages: DataFrame) -> DataFrame:
    """Distinct (url, link_url) for hrefs that lead to another page of the site.

    An href is followed when it starts with '/', is longer than one
    character and has no '.'; it is prefixed with the page's origin. Query,
    fragment, trailing slash and case stay.
    """
    hrefs = pages.select("url", F.explode("hrefs").alias("href"))
    return (
        hrefs.where(is_internal_href("href"))
        .select("url", F.concat(url_origin("url"), F.col("href")).alias("link_url"))
        .distinct()
    )


def drop_self_links(links: DataFrame) -> DataFrame:
    """Internal links that do not point back to the page they are on."""
    return links.where(F.col("link_url") != F.col("url"))


def url_origins(responses: DataFrame) -> DataFrame:
    """Every fetched URL with its origin and number of log rows."""
    return responses.groupBy("url").agg(F.count(F.lit(1)).alias("pages")).select(
        "url", url_origin("url").alias("origin"), "pages"
    )
