"""Live fetching and the live crawl through a made-up transport (no network)."""

import datetime
from sitelens.sources import fetch
from sitelens.sources.seeds import read_seeds

# Made-up sites for the test: a robots file, a seed page with links, a page
# that answers 404, one whose request fails and a host whose robots file
# cannot be fetched.
PAGES = {
    "https://a.example/robots.txt": (200, "User-agent: *\nDisallow: /private\n"),
    "https://a.example/": (200, '<title>A</title><p>Seed page text</p>'
                                '<a href="/about">a</a><a href="/private/x">p</a>'
                                '<a href="/missing">m</a><a href="/boom">b</a>'),
    "https://a.example/about": (200, "<title>About</title><p>About text</p>"),
    "https://a.example/private/x": (200, "<title>Secret</title><p>never fetched</p>"),
    "https://a.example/missing": (404, "<title>Not found</title>"),
    "https://b.example/": (200, "<title>B</title><p>blocked site</p>"),
}
FAILING = {"https://a.example/boom", "https://b.example/robots.txt"}


def make_transport(call_log=None):
    """A transport serving PAGES; ``call_log`` is a file that gets one line
    per request (the transport runs in the Python workers, not here)."""

    def transport(url, timeout):
        if call_log is not None:
            with open(call_log, "a") as f:
                f.write(url + "\n")
        if url in FAILING or url not in PAGES:
            raise ConnectionError(f"cannot reach {url}")
        return PAGES[url]

    return transport


def test_fetch_live_records_answers_and_failures(spark):
    urls = spark.createDataFrame([(u,) for u in ["https://a.example/", "https://a.example/boom",
                                                 "https://a.example/missing", "https://a.example/"]], "url string")
    rows = {r["url"]: r for r in fetch.fetch_live(urls, make_transport()).collect()}
    assert set(rows) == {"https://a.example/", "https://a.example/boom", "https://a.example/missing"}
    assert rows["https://a.example/"]["status"] == 200 and rows["https://a.example/"]["error"] is None
    assert rows["https://a.example/missing"]["status"] == 404
    assert rows["https://a.example/boom"]["status"] is None and "ConnectionError" in rows["https://a.example/boom"]["error"]
    assert all(isinstance(r["fetched_at"], datetime.datetime) for r in rows.values())
