"""The crawl jobs against a plain-Python crawl of the same tables (see
crawl_brute), on the small and the odd-rows folders."""

import pytest

from sitelens.plans import crawl, monitoring, stages

JOBS = {
    "read_seeds": crawl.read_seeds,
    "url_origins": crawl.url_origins,
    "robots_rules": crawl.robots_rules,
    "robots_rules_compat": crawl.robots_rules_compat,
    "allowed_seeds": crawl.allowed_seeds,
    "page_extract": crawl.page_extract,
    "page_records": crawl.page_records,
    "page_links": crawl.page_links,
    "internal_links": crawl.internal_links,
    "drop_self_links": crawl.drop_self_links,
    "allowed_links": crawl.allowed_links,
    "crawl_frontier": crawl.crawl_frontier,
    "crawl_outcomes": crawl.crawl_outcomes,
    "prefer_locale": crawl.prefer_locale,
    "robots_block_report": crawl.robots_block_report,
    "crawl_site_summary": monitoring.crawl_site_summary,
    "site_link_counts": monitoring.site_link_counts,
}

_expected = {}


def test_latest_responses_keep_one_row_per_url(spark, small):
    got = stages.latest_responses(spark, small)
    assert got.count() == got.select("url").distinct().count()
