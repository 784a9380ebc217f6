"""Checks fetched URLs against whole robots files, with Allow lines and wildcards.

The crawl's own gate (:func:`sitelens.operators.robots.robots_rules`) knows
Disallow prefixes only. Here the longest matching rule decides, so an Allow
line can open a part of a closed folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.robots import crawler_rules
from sitelens.functions.urls import url_origin, url_path
from sitelens.operators.responses import latest_by


def rule_pattern(value: Column) -> Column:
    """A regular expression for the paths that a rule's value matches.

    '*' stands for any characters and a '$' at the end for the path's end; all
    else is literal.
    """
    literal = F.replace(F.regexp_replace(value, r"\$\z", ""), F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    any_text = F.replace(literal, F.lit("*"), F.lit("\\E.*\\Q"))
    return F.concat(F.lit("(?s)\\A\\Q"), any_text, F.lit("\\E"), F.when(value.endswith("$"), F.lit("\\z")).otherwise(F.lit("")))


def deciding_rule(path: Column, rules: Column) -> Column:
    """The longest of ``rules`` that matches ``path``, in bytes; null if none does.

    Of equally long ones an Allow rule comes first, then the first in order.
    """
    matching = F.filter(rules, lambda r: F.regexp_like(path, rule_pattern(r["value"])))
    ranked = F.transform(matching, lambda r: F.struct(
        (-F.octet_length(r["value"])).alias("length"), (~r["allow"]).alias("disallow"), r["value"].alias("value")))
    return F.array_min(ranked)


def robots_verdicts(urls: DataFrame, robots: DataFrame) -> DataFrame:
    """``url``, ``allowed`` and the deciding ``rule`` for each distinct URL that has an origin.

    The origin's latest robots file counts. Without one, or if it could not be
    read or was answered with a server error, nothing is allowed. Any answer
    from 400 to 499 means that there are no rules. A URL that no rule matches is
    allowed, with a null ``rule``.
    """
    latest = latest_by(robots.select("origin", "fetch_id", "fetched_at", "status", "body", "error"),
                       "origin", F.col("fetched_at").desc(), F.col("fetch_id").desc())
    closed = F.col("error").isNotNull() | F.col("body").isNull() | F.coalesce(F.col("status").between(500, 599), F.lit(False))
    none = F.coalesce(F.col("status").between(400, 499), F.lit(False))
    files = latest.select("origin", (~closed).alias("readable"), F.when(
        ~closed & ~none, crawler_rules("body")).alias("rules"))
    paths = urls.select("url").distinct().select("url", url_origin("url").alias("origin")).where("origin IS NOT NULL")
    path = F.regexp_replace(url_path("url", "origin"), r"(?s)#.*", "")
    paths = paths.withColumn("path", F.when(path == "", F.lit("/")).otherwise(path))
    decided = paths.join(files, "origin", "left").withColumn("by", deciding_rule(F.col("path"), F.col("rules")))
    readable = F.coalesce("readable", F.lit(False))
    return decided.select("url", (readable & ~F.coalesce("by.disallow", F.lit(False))).alias("allowed"),
                          F.when(readable, F.col("by.value")).alias("rule"))
