"""Robots parsing, link rules and the crawl's laws."""

import pytest

from sitelens.functions.robots import disallowed_paths, disallowed_paths_compat
from sitelens.functions.urls import is_internal_href, url_origin
from sitelens.plans import crawl


def _paths(spark, body, parser):
    df = spark.createDataFrame([(body,)], "body string")
    return df.select(parser("body").alias("p")).first()["p"]


# Made-up robots files covering the shapes a crawler meets.
ROBOTS_CASES = [
    ("User-agent: *\nDisallow: /private\nAllow: /private/open\n", ["/private"]),
    ("USER-AGENT: *\r\ndisallow:  /a # comment\r\nDisallow:\r\n", ["/a"]),
    ("User-agent: bot\nDisallow: /bot-only\n\nUser-agent: *\nDisallow: /x*$\n", ["/x*$"]),
    ("User-agent: other\nUser-agent: *\nDisallow: /shared\n", ["/shared"]),
    ("User-agent: *\nDisallow: /one\nUser-agent: *\nDisallow: /two\n", ["/one", "/two"]),
    ("User-agent: *\nDisallow: /one\nUser-agent: bot\nDisallow: /bot\n", ["/one"]),
    ("", []),
]


@pytest.mark.parametrize("body,expected", ROBOTS_CASES)
def test_disallowed_paths(spark, body, expected):
    assert _paths(spark, body, disallowed_paths) == expected


def test_compat_parser_is_case_and_space_sensitive(spark):
    body = "User-agent: *\nDisallow: /a\r\nDisallow:\ndisallow: /b\nUser-agent: bot\nDisallow: /c\n"
    assert _paths(spark, body, disallowed_paths_compat) == ["/a\r", "Disallow:"]


@pytest.mark.parametrize("href,followed", [
    ("/team", True), ("/team/", True), ("/#top", True), ("/?p=2", True),
    ("/", False), ("team", False), ("/a.html", False), ("/v1.2/docs", False),
    ("https://x.example/a", False),
])
def test_internal_href_rule(spark, href, followed):
    df = spark.createDataFrame([(href,)], "h string")
    assert df.select(is_internal_href("h").alias("f")).first()["f"] is followed


@pytest.mark.parametrize("url,origin", [
    ("https://Shop.example:8080/a/b?q=1", "https://Shop.example:8080"),
    ("http://x.test", "http://x.test"),
    ("x.test/path", None),
])
def test_origin(spark, url, origin):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(url_origin("u").alias("o")).first()["o"] == origin


def test_frontier_leaves_out_seeds(spark, small):
    frontier = crawl.crawl_frontier(spark, small)
    seeds = crawl.read_seeds(spark, small).select("url")
    assert frontier.join(seeds, "url").count() == 0
    assert frontier.count() == frontier.select("url").distinct().count()


def test_seed_list_files_keep_lines_as_written(spark, tmp_path):
    from sitelens.sources.seeds import read_seed_lists

    # Made-up seed list lines: a repeat, a trailing space, a blank line and a line without a scheme.
    (tmp_path / "shops.txt").write_text("https://a.example\nhttps://a.example\nhttps://b.example/x \n   \nc.example\n")
    rows = read_seed_lists(spark, str(tmp_path / "shops.txt")).orderBy("seed_id").collect()
    assert [(r["list_name"], r["url"], r["origin"], r["valid"]) for r in rows] == [
        ("shops", "https://a.example", "https://a.example", True),
        ("shops", "https://a.example", "https://a.example", True),
        ("shops", "https://b.example/x ", "https://b.example", True),
        ("shops", "c.example", None, False),
    ]
