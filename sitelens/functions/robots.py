"""robots.txt parsing as Column functions over the file body.

Both parsers return ``array<string>`` of disallowed paths for one body and
run as JVM expressions on each robots row, so parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _parsed_lines(body: Column) -> Column:
    """array<struct<field, value>>: lines split at LF, CR dropped, cut at '#',
    split at the first ':', both parts trimmed, the field lower-cased.
    A line without ':' has a null field."""
    lines = F.split(body, "\n")

    def parse(line: Column) -> Column:
        line = F.substring_index(F.regexp_replace(line, "\r", ""), "#", 1)
        has_field = F.instr(line, ":") > 0
        field = F.when(has_field, F.lower(_trim(F.substring_index(line, ":", 1))))
        value = F.when(has_field, _trim(F.substr(line, F.instr(line, ":") + 1)))
        return F.struct(field.alias("field"), value.alias("value"))

    return F.transform(lines, parse)


def crawler_rules(body) -> Column:
    """Rules that apply to every crawler ('*'), as ``array<struct<allow, value>>`` in file order.

    A group is a run of User-agent lines and the rule lines after them;
    every group naming '*' counts. Field names compare case-insensitively,
    values are trimmed and empty values ignored. Sitemap and other fields are
    ignored, and '*' and '$' inside values are kept literally.
    """
    body = _col(body)
    start = F.struct(
        F.lit(False).alias("in_agents"),
        F.lit(False).alias("star"),
        F.array().cast("array<struct<allow:boolean,value:string>>").alias("rules"),
    )

    def step(acc: Column, line: Column) -> Column:
        field, value = line["field"], line["value"]
        is_agent = field == "user-agent"
        star = (
            F.when(is_agent & acc["in_agents"], acc["star"] | (value == "*"))
            .when(is_agent, value == "*")
            .otherwise(acc["star"])
        )
        in_agents = F.when(field.isNull(), acc["in_agents"]).otherwise(is_agent)
        take = field.isin("allow", "disallow") & acc["star"] & (value != "")
        rule = F.struct((field == "allow").alias("allow"), value.alias("value"))
        rules = F.when(take, F.array_append(acc["rules"], rule)).otherwise(acc["rules"])
        return F.struct(in_agents.alias("in_agents"), star.alias("star"), rules.alias("rules"))

    return F.aggregate(_parsed_lines(body), start, step, lambda acc: acc["rules"])


def disallowed_paths(body) -> Column:
    """Disallow paths that apply to every crawler; see :func:`crawler_rules`."""
    return F.transform(F.filter(crawler_rules(body), lambda r: ~r["allow"]), lambda r: r["value"])


def _strip_markup(body: Column) -> Column:
    text = F.regexp_replace(body, r"<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def disallowed_paths_compat(body) -> Column:
    """Disallow paths as the original crawler reads them.

    The text (markup removed) is split at every 'User-'. In the first piece
    that contains 'agent: *', each LF-separated line containing 'Disallow'
    gives one path: the line with every 'Disallow: ' removed and nothing
    trimmed, so a CR stays and a bare 'Disallow:' gives 'Disallow:'.
    Matching is case- and space-sensitive.
    """
    pieces = F.split(_strip_markup(_col(body)), "User-")
    group = F.try_element_at(F.filter(pieces, lambda p: p.contains("agent: *")), F.lit(1))
    lines = F.filter(F.split(group, "\n"), lambda line: line.contains("Disallow"))
    paths = F.transform(lines, lambda line: F.replace(line, F.lit("Disallow: "), F.lit("")))
    return F.coalesce(paths, F.array().cast("array<string>"))
