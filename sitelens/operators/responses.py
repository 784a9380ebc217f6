"""Fetch-log operators: the current response per URL and its status tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESPONSE_COLUMNS = ["fetch_id", "url", "status", "body", "error", "fetched_at"]


def latest_by(df: DataFrame, key: str | list[str], *order: Column) -> DataFrame:
    """The first row of every ``key`` group under ``order``.

    Written as ``row_number() == 1``, which Spark plans as a partial
    per-partition group limit before the shuffle, so only one candidate per
    key and partition crosses the network. Groups are keys such as a URL,
    so no group is large.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def latest_responses(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per URL: the latest fetch, ties broken by the larger fetch_id.

    Rows delivered twice are whole copies, so keeping one of them is the
    same as counting them once. ``logged_at`` plays no part: a late arrival
    still wins when its ``fetched_at`` is latest. ``columns`` prunes the
    output (and so the shuffle) to what the caller needs.
    """
    columns = columns or RESPONSE_COLUMNS
    needed = list(dict.fromkeys(["url", "fetched_at", "fetch_id"] + columns))
    latest = latest_by(responses.select(*needed), "url",
                       F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return latest.select(*columns)


def is_success(status="status", error="error") -> Column:
    """A 2xx answer without a fetch error."""
    status = F.col(status) if isinstance(status, str) else status
    error = F.col(error) if isinstance(error, str) else error
    return error.isNull() & status.isNotNull() & status.between(200, 299)


def successful(responses: DataFrame) -> DataFrame:
    """Responses with status 200-299 and no fetch error."""
    return responses.where(is_success())


def status_class(status="status", error="error") -> Column:
    """'error' for a fetch error, else '2xx'..'5xx' from the status, else 'none'."""
    status = F.col(status) if isinstance(status, str) else status
    error = F.col(error) if isinstance(error, str) else error
    return (
        F.when(error.isNotNull(), F.lit("error"))
        .when(status.isNull(), F.lit("none"))
        .otherwise(F.concat(F.floor(status / 100).cast("string"), F.lit("xx")))
    )
