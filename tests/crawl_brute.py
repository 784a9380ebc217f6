"""A plain-Python crawl over a folder of the tables: the expected results of
the crawl jobs, computed row by row from the stated rules.

It reads the Parquet files with pandas and shares nothing with the Spark jobs
except the per-page HTML helper, which has its own tests.
"""

import re

import pandas as pd


def _plain(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo is not None else v).to_pydatetime()
    return v


def load(root, table):
    frame = pd.read_parquet(f"{root}/{table}.parquet")
    return [{k: _plain(v) for k, v in r.items()} for r in frame.to_dict("records")]


def origin(url):
    if url is None or "//" not in url:
        return None
    start = url.index("//") + 2
    end = url.find("/", start)
    return url if end < 0 else url[:end]


def path(url):
    return url[len(origin(url)):] or "/"


def internal(href):
    return href.startswith("/") and len(href) > 1 and "." not in href


def success(r):
    return r is not None and r["error"] is None and r["status"] is not None and 200 <= r["status"] <= 299


def latest_by_key(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = r
    return best


def parse_robots(body):
    paths, in_agents, star = [], False, False
    for line in body.split("\n"):
        line = line.replace("\r", "").split("#", 1)[0]
        if ":" not in line:
            continue
        field, value = line.split(":", 1)
        field, value = field.strip().lower(), value.strip()
        if field == "user-agent":
            star = (star or value == "*") if in_agents else value == "*"
            in_agents = True
        else:
            in_agents = False
            if field == "disallow" and star and value:
                paths.append(value)
    return paths


def parse_robots_compat(body):
    text = re.sub(r"<[^>]*>", "", body)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = text.replace(entity, char)
    for piece in text.split("User-"):
        if "agent: *" in piece:
            return [line.replace("Disallow: ", "") for line in piece.split("\n") if "Disallow" in line]
    return []
