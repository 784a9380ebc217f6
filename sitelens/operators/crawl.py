"""Depth-one crawl over stored responses, as joins.

A fetch is a lookup of a URL's current response in the fetch log, so every
crawl round is a semi-join of the round's URLs with the log followed by the
latest-response dedupe; both shuffle on ``url`` and share one exchange. The
robots gate runs before any page is looked up, and each URL is looked up once.

Default mode follows the stated intent of the original crawler (prefix
matching of robots paths, blocked sites on robots fetch errors, each URL
fetched once). ``compat`` functions reproduce its actual behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.urls import is_internal_href, url_origin, url_path
from sitelens.operators.extract import extract_pages
from sitelens.operators.pages import page_records
from sitelens.operators.responses import is_success, latest_responses

# Seed of the pseudo-random fetch order of the second round.
FRONTIER_SEED = 42


def responses_for(urls: DataFrame, responses: DataFrame, columns: list[str]) -> DataFrame:
    """Current responses (latest by fetched_at, ties: larger fetch_id) of ``urls``.

    The log is first cut down to the wanted URLs, then deduplicated; both
    steps are keyed on url, so Spark shuffles the log once.
    """
    wanted = responses.join(urls.select("url").distinct(), "url", "left_semi")
    return latest_responses(wanted, columns)


def fetch_pages(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Look up ``urls`` in the log and extract their successful pages.

    Columns: url, fetched_at, title, text, hrefs; URLs without a 2xx
    response have no row.
    """
    current = responses_for(urls, responses, ["url", "status", "error", "body", "fetched_at"])
    return extract_pages(current.where(is_success()).select("url", "fetched_at", "body"))


def nonblank_seed_urls(seeds: DataFrame) -> DataFrame:
    """Distinct seed URLs of non-blank lines, valid or not."""
    return seeds.select("url").distinct()


def allowed_seeds(seeds: DataFrame, rules: DataFrame, robots: DataFrame) -> DataFrame:
    """Distinct valid seed URLs that robots rules let the crawler fetch.

    ``seeds`` is :func:`sitelens.sources.seeds.read_seeds` output. A seed is
    blocked when a rule path of its origin prefixes its path ('/' blocks the
    site, '/x' blocks '/x' and '/x/y'), or when its origin has no robots
    file at all. Comparison is exact.
    """
    valid = seeds.where("valid").select("url", "origin").distinct()
    valid = valid.withColumn("path", url_path("url", "origin"))
    known = robots.select("origin").distinct()
    r = rules.select(F.col("origin").alias("r_origin"), F.col("path").alias("r_path"))
    gated = valid.join(known, "origin", "left_semi").join(
        r, (F.col("origin") == F.col("r_origin")) & F.col("path").startswith(F.col("r_path")),
        "left_anti")
    return gated.select("url", "origin")


def allowed_seeds_compat(seeds: DataFrame, rules_compat: DataFrame) -> DataFrame:
    """Seed lines the original crawler fetches, repeats kept.

    Only a rule that is exactly '/' blocks a seed, and the seed's own path
    is not checked; lines without '//' are skipped.
    """
    blocked = rules_compat.where(F.col("path") == "/").select("origin").distinct()
    return seeds.where("valid").select("url", "origin").join(blocked, "origin", "left_anti")


def internal_hrefs(pages: DataFrame) -> DataFrame:
    """Distinct (url, href, link_url) of internal hrefs on ``pages``."""
    hrefs = pages.select("url", F.explode("hrefs").alias("href")).where(is_internal_href("href"))
    return hrefs.distinct().withColumn("link_url", F.concat(url_origin("url"), F.col("href")))


def allowed_links(seed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (seed_url, link_url) of internal links that no rule of the
    seed's origin prefixes."""
    links = internal_hrefs(seed_pages).withColumn("origin", url_origin("url"))
    r = rules.select(F.col("origin").alias("r_origin"), F.col("path").alias("r_path"))
    kept = links.join(
        r, (F.col("origin") == F.col("r_origin")) & F.col("href").startswith(F.col("r_path")),
        "left_anti")
    return kept.select(F.col("url").alias("seed_url"), "link_url").distinct()


def allowed_links_compat(seed_pages: DataFrame, rules_compat: DataFrame) -> DataFrame:
    """Internal links dropped only when the href equals a rule exactly."""
    links = internal_hrefs(seed_pages).withColumn("origin", url_origin("url"))
    r = rules_compat.select(F.col("origin").alias("r_origin"), F.col("path").alias("r_path"))
    kept = links.join(r, (F.col("origin") == F.col("r_origin")) & (F.col("href") == F.col("r_path")),
                      "left_anti")
    return kept.select(F.col("url").alias("seed_url"), "link_url").distinct()


def fetch_order(url="url", seed: int = FRONTIER_SEED):
    """A stable pseudo-random sort key: the same on every run and for every
    partitioning, and uncorrelated with the host, so one host's URLs are
    spread over the round instead of coming back to back."""
    return F.xxhash64(F.lit(seed), F.col(url) if isinstance(url, str) else url)


def crawl_frontier(links: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Distinct link URLs for the second round, in fetch order.

    URLs that are also non-blank seed lines are left out when ``seeds`` is
    given (they were the first round's business).
    """
    urls = links.select(F.col("link_url").alias("url")).distinct()
    if seeds is not None:
        urls = urls.join(nonblank_seed_urls(seeds), "url", "left_anti")
    return urls.select("url", url_origin("url").alias("origin")).orderBy(fetch_order(), "url")


def crawl_rows(seed_pages: DataFrame, link_pages: DataFrame) -> DataFrame:
    """Raw rows of both crawl rounds, sorted by main and url."""
    rows = page_records(seed_pages).unionByName(page_records(link_pages))
    return rows.orderBy("main", "url")


def crawl_outcomes(seeds: DataFrame, allowed: DataFrame, frontier: DataFrame,
                   responses: DataFrame, seed_pages: DataFrame | None = None) -> DataFrame:
    """One row per seed URL and per second-round link URL with its outcome.

    The first applicable of: invalid_url, disallowed (seeds only),
    fetch_error, http_error, no_text, ok. Rows with 'ok' are exactly the
    crawl's raw rows. ``seed_pages``, the extracted seed pages the frontier
    was built from, are reused when given, so seed bodies are parsed once;
    otherwise they are looked up and extracted here.
    """
    seed_rows = seeds.select("url", "origin").distinct().withColumn("level", F.lit("seed"))
    seed_rows = seed_rows.join(allowed.select("url", F.lit(True).alias("allowed")), "url", "left")
    link_rows = frontier.select("url", "origin", F.lit("link").alias("level"),
                                F.lit(True).alias("allowed"))
    targets = seed_rows.unionByName(link_rows)
    status_columns = ["url", "status", "error"]
    if seed_pages is None:
        current = responses_for(targets.where(F.col("allowed")), responses, status_columns + ["body", "fetched_at"])
        pages = extract_pages(current.where(is_success()).select("url", "body")).select("url", "title", "text")
    else:
        seed_current = responses_for(allowed, responses, status_columns + ["fetched_at"]).select(*status_columns)
        link_current = responses_for(frontier, responses, status_columns + ["body", "fetched_at"])
        link_pages = extract_pages(link_current.where(is_success()).select("url", "body"))
        current = seed_current.unionByName(link_current.select(*status_columns))
        pages = seed_pages.select("url", "title", "text").unionByName(link_pages.select("url", "title", "text"))
    current = current.select(*status_columns).join(pages, "url", "left")
    joined = targets.join(current.withColumn("responded", F.lit(True)), "url", "left")
    outcome = (
        F.when(F.col("origin").isNull(), "invalid_url")
        .when(F.col("allowed").isNull(), "disallowed")
        .when(F.col("responded").isNull() | F.col("error").isNotNull(), "fetch_error")
        .when(~is_success(), "http_error")
        .when(F.col("title").isNull() | (F.col("text") == ""), "no_text")
        .otherwise("ok")
    )
    status = F.when(F.col("allowed").isNotNull() & F.col("origin").isNotNull(), F.col("status"))
    return joined.select("url", "level", outcome.alias("outcome"), status.cast("int").alias("status"))


def prefer_locale(allowed: DataFrame, responses: DataFrame, suffix: str = "/de") -> DataFrame:
    """Each allowed seed with the URL to crawl: ``url + suffix`` when that
    answers 2xx without error, otherwise the seed itself."""
    candidates = allowed.select("url", F.concat(F.col("url"), F.lit(suffix)).alias("candidate"))
    current = responses_for(candidates.select(F.col("candidate").alias("url")), responses,
                            ["url", "status", "error"])
    ok = current.where(is_success()).select(F.col("url").alias("candidate"), F.lit(True).alias("ok"))
    joined = candidates.join(ok, "candidate", "left")
    return joined.select("url", F.when(F.col("ok"), F.col("candidate")).otherwise(F.col("url"))
                         .alias("chosen_url"))


def localized_seeds(allowed: DataFrame, rules: DataFrame, responses: DataFrame, suffix: str = "/de") -> DataFrame:
    """``seed``, ``url`` and ``origin``: each allowed seed with the page to fetch in its place.

    That is the :func:`prefer_locale` choice, unless a rule of its origin
    prefixes the choice's path; then it is the seed.
    """
    chosen = prefer_locale(allowed, responses, suffix).select(
        F.col("url").alias("seed"), "chosen_url", url_origin("url").alias("origin"))
    r = rules.select(F.col("origin").alias("r_origin"), F.col("path").alias("r_path"))
    open_pages = chosen.where("chosen_url <> seed").join(
        r, (F.col("origin") == F.col("r_origin")) & url_path("chosen_url", "origin").startswith(F.col("r_path")), "left_anti")
    kept = chosen.select("seed", "origin").join(open_pages.select("seed", "chosen_url"), "seed", "left")
    return kept.select("seed", F.coalesce("chosen_url", "seed").alias("url"), "origin")


def seeds_after_localizing(seeds: DataFrame, localized: DataFrame) -> DataFrame:
    """The URLs that the first round has dealt with: all seed lines, replaced ones swapped for what replaced them."""
    replaced = localized.where("url <> seed")
    return nonblank_seed_urls(seeds).join(replaced.select(F.col("seed").alias("url")), "url", "left_anti").unionByName(
        replaced.select("url"))
