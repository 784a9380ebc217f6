"""Robots verdicts with Allow lines and wildcards, on made-up files."""

import datetime as dt

import pytest

from sitelens import schemas
from sitelens.operators.audit import robots_verdicts

SITE = "https://a.example"
CASES = [
    # robots file, path, allowed, deciding rule
    ("Disallow: /shop\nAllow: /shop/open", "/shop/open/1", True, "/shop/open"),
    ("Disallow: /shop\nAllow: /shop/open", "/shop/x", False, "/shop"),
    ("Disallow: /shop\nAllow: /shop", "/shop", True, "/shop"),
    ("Disallow: /*.pdf$", "/a/b.pdf", False, "/*.pdf$"),
    ("Disallow: /*.pdf$", "/a/b.pdf?x", True, None),
    ("Disallow: /a*c", "/abbbcd", False, "/a*c"),
    ("Disallow: /a$b", "/a$bc", False, "/a$b"),
    ("Disallow: /a.b\nDisallow: /q\\E(", "/aXb", True, None),
    ("Disallow: /q\\E(", "/q\\E(1", False, "/q\\E("),
    ("Disallow: /a*", "/b", True, None),
    ("Disallow: /ab\nDisallow: /a*", "/abc", False, "/a*"),
    ("Disallow: /$", "", False, "/$"),
    ("Disallow: /x", "/#/x", True, None),
    ("Disallow: /x", "/x#y", False, "/x"),
    ("Disallow: /X", "/x", True, None),
    ("Disallow:\nAllow:", "/", True, None),
    ("Disallow: /ä\nAllow: /*", "/äx", False, "/ä"),
    ("Disallow: /ä\nAllow: /*x", "/äx", True, "/*x"),
]


def _verdicts(spark, files, urls):
    robots = spark.createDataFrame([(i, o, o + "/robots.txt", s, b, e, dt.datetime(2026, 3, 1 + i % 20))
                                    for i, (o, s, b, e) in enumerate(files)], schemas.ROBOTS_FILES)
    found = robots_verdicts(spark.createDataFrame([(u,) for u in urls], "url string"), robots).collect()
    return {r.url: (r.allowed, r.rule) for r in found}


def test_the_longest_matching_rule_decides(spark):
    files = [(f"https://s{i}.example", 200, f"User-agent: *\n{rules}\n", None) for i, (rules, *_) in enumerate(CASES)]
    found = _verdicts(spark, files, [f"https://s{i}.example{path}" for i, (_, path, *_) in enumerate(CASES)])
    assert [found[f"https://s{i}.example{path}"] for i, (_, path, *_) in enumerate(CASES)] == [tuple(c[2:]) for c in CASES]


@pytest.mark.parametrize("status,body,error,allowed", [
    (200, None, None, False), (None, None, "timeout", False), (503, "User-agent: *", None, False),
    (404, "User-agent: *\nDisallow: /", None, True), (200, "", None, True)])
def test_files_that_give_no_rules(spark, status, body, error, allowed):
    assert _verdicts(spark, [(SITE, status, body, error)], [SITE + "/a", SITE + "/a", "no url", "https://b.example/"]) == {
        SITE + "/a": (allowed, None), "https://b.example/": (False, None)}
