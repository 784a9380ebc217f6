"""Live fetching: one GET per URL through a supplied transport.

URLs are grouped by origin, so one task talks to one host at a time and can
keep a delay between its requests to it; within a host the order is the
stable pseudo-random fetch order. A failed request is recorded, not
retried, and the fetch time is stamped when the answer arrives. The rows
have the fetch log's columns, so every crawl step reads them exactly as it
reads stored responses.

Fetching is a side effect: store the result (the crawl job writes each
round) before more than one step reads it, or a re-evaluation would send
the requests again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.functions.urls import url_origin

# Seconds to wait for an answer, as the original crawler did.
TIMEOUT = 3.0
# Seconds between two requests to one host.
HOST_DELAY = 1.0

# A transport takes (url, timeout) and returns (status, body); it raises on
# a failed request.
Transport = Callable[[str, float], tuple[int, str]]


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; an HTTP error status is an answer."""
    request = urllib.request.Request(url, headers={"User-Agent": "sitelens"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            charset = answer.headers.get_content_charset() or "utf-8"
            return answer.status, answer.read().decode(charset, errors="replace")
    except urllib.error.HTTPError as answer:
        return answer.code, answer.read().decode("utf-8", errors="replace")


def _fetcher(transport: Transport, timeout: float, host_delay: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_origin, last_time = None, 0.0
        for batch in batches:
            out = {"url": [], "status": [], "body": [], "error": [], "fetched_at": []}
            for url, origin in zip(batch["url"], batch["origin"]):
                if origin == last_origin and host_delay > 0:
                    time.sleep(max(0.0, last_time + host_delay - time.monotonic()))
                status, body, error = None, None, None
                try:
                    status, body = transport(url, timeout)
                except Exception as exc:  # a failed request is a row, not a failed task
                    error = f"{type(exc).__name__}: {exc}"
                last_origin, last_time = origin, time.monotonic()
                out["url"].append(url)
                out["status"].append(status)
                out["body"].append(body)
                out["error"].append(error)
                out["fetched_at"].append(datetime.now(timezone.utc))
            frame = pd.DataFrame(out)
            frame["status"] = frame["status"].astype("Int32")
            frame["fetched_at"] = pd.to_datetime(frame["fetched_at"], utc=True)
            yield frame

    return fetch


def fetch_live(urls: DataFrame, transport: Transport = urllib_transport, timeout: float = TIMEOUT,
               host_delay: float = HOST_DELAY, partitions: int | None = None) -> DataFrame:
    """fetch_id, url, status, body, error, fetched_at, logged_at for each distinct URL.

    ``urls`` has a ``url`` column. URLs without an origin are not requested.
    ``fetch_id`` is derived from the URL and the fetch time, and
    ``logged_at`` equals ``fetched_at``.
    """
    partitions = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    targets = (
        urls.select("url").distinct()
        .select("url", url_origin("url").alias("origin"))
        .where(F.col("origin").isNotNull())
        .repartition(partitions, "origin")
        .sortWithinPartitions("origin", F.xxhash64(F.lit(42), F.col("url")))
    )
    fetched = targets.mapInPandas(
        _fetcher(transport, timeout, host_delay),
        "url string, status int, body string, error string, fetched_at timestamp")
    return fetched.select(
        F.xxhash64("url", "fetched_at").alias("fetch_id"), "url", "status", "body", "error", "fetched_at",
        F.col("fetched_at").alias("logged_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAGE_RESPONSES.fields])


def fetch_robots_live(seeds: DataFrame, transport: Transport = urllib_transport, timeout: float = TIMEOUT,
                      host_delay: float = HOST_DELAY) -> DataFrame:
    """The robots file of every seed origin, as robots_files rows."""
    origins = seeds.where("valid").select("origin").distinct()
    urls = origins.select(F.concat("origin", F.lit("/robots.txt")).alias("url"))
    fetched = fetch_live(urls, transport, timeout, host_delay)
    return fetched.select(
        "fetch_id", F.regexp_replace("url", "/robots\\.txt$", "").alias("origin"), "url", "status",
        "body", "error", "fetched_at",
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.ROBOTS_FILES.fields])
