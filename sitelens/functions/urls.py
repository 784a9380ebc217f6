"""URL Column functions: site origin, path and internal-link tests.

A site is identified by its origin: everything before the first ``//``, the
``//`` itself and what follows up to the next ``/``. Nothing is normalised,
so scheme, case, port, query and ``www.`` each make a different site.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text up to and including the first '//', then everything up to the next '/'.
# (?s) lets '.' cross a CR or LF that a dirty seed line may carry.
ORIGIN_PATTERN = r"(?s)^(.*?//[^/]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_origin(url) -> Column:
    """Origin of ``url``, or null when it has no ``//``."""
    url = _col(url)
    return F.when(url.contains("//"), F.regexp_extract(url, ORIGIN_PATTERN, 1))


def url_path(url, origin=None) -> Column:
    """The part of ``url`` after its origin, ``'/'`` when that part is empty."""
    url = _col(url)
    origin = url_origin(url) if origin is None else _col(origin)
    rest = F.substring(url, F.length(origin) + 1, F.length(url))
    return F.when(origin.isNotNull(), F.when(rest == "", F.lit("/")).otherwise(rest))


def is_blank(text) -> Column:
    """True for an empty value or one made only of white space."""
    return F.regexp_replace(_col(text), r"(?U)\s+", "") == ""


def is_internal_href(href) -> Column:
    """An href the crawler follows: starts with '/', longer than one
    character and without a '.' anywhere (so no files, no version paths)."""
    href = _col(href)
    return href.startswith("/") & (F.length(href) > 1) & ~href.contains(".")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
