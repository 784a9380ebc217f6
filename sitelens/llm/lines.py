"""Removes lines that many sites share, such as menus, notices and slogans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import stored

#: HyperLogLog estimates of a line's sites are off by more than this share in fewer
#: than one case in 10,000, at 2^10 registers.
MARGIN = 0.15


def line_places(documents: DataFrame, site: str, key: str) -> DataFrame:
    """One row for each non-blank line: its ``line`` hash, ``site``, ``doc``, ``text_hash`` and ``at``.

    Lines are compared without white space at their ends. Texts stay where
    they are; only these numbers are moved.
    """
    return documents.select(
        F.xxhash64(F.col(site)).alias("site"), F.col(key).alias("doc"), F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n")).alias("at", "words")
    ).select("site", "doc", "text_hash", "at", F.trim(F.translate("words", "\t\r", "  ")).alias("words")
             ).where("words <> ''").select("site", "doc", "text_hash", "at", F.xxhash64("words").alias("line"))


def widespread(places: DataFrame, min_sites: int) -> DataFrame:
    """The lines found on at least ``min_sites`` sites, with ``first_doc``, the smallest document that has each.

    Sites are counted by HyperLogLog sketches, which merge from task to task.
    Where the estimate lies too near ``min_sites`` to tell, the sites are
    counted exactly. Lines on one site only are told apart beforehand by their
    smallest and largest site.
    """
    several = places.groupBy("line").agg(
        F.min("site").alias("low"), F.max("site").alias("high"), F.count(F.lit(1)).alias("n"),
        F.min("doc").alias("first_doc")).where((F.col("low") < F.col("high")) & (F.col("n") >= min_sites))
    several = stored(several.select("line", "first_doc"), "shared-lines")
    on_several = places.join(several, "line").select("line", "site", "first_doc")
    estimated = stored(on_several.groupBy("line", "first_doc").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", 10)).alias("sites")), "line-sites")
    sure = estimated.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line", "first_doc")
    near = estimated.where(F.col("sites").between(min_sites * (1 - MARGIN), min_sites * (1 + MARGIN)))
    counted = (places.join(near.select("line", "first_doc"), "line")
               .groupBy("line", "first_doc").agg(F.count_distinct("site").alias("sites"))
               .where(F.col("sites") >= min_sites).select("line", "first_doc"))
    return sure.unionByName(counted)


def drop_widespread_lines(documents: DataFrame, min_sites: int = 10, site: str = "source",
                          key: str = "doc_id", count: str = "n_lines_dropped", chars: str = "n_chars") -> DataFrame:
    """``documents`` without the lines that at least ``min_sites`` sites share.

    The document with the smallest ``key`` keeps such a line, so nothing that
    was written is lost, and of a text copied to many sites one copy stays
    whole. ``count`` names the column for the number of lines taken out, and a
    column ``chars`` gets the new length of each changed text. A text left with no
    line is empty; a null text stays null and null sites count as one. Rows
    that repeat a document are treated alike.
    """
    places = stored(line_places(documents, site, key), "line-places")
    dropped = (places.join(widespread(places, min_sites), "line")
               .where(~F.col("doc").eqNullSafe(F.col("first_doc")))
               .groupBy("doc", "text_hash").agg(F.array_distinct(F.collect_list("at")).alias("dropped_lines")))
    joined = documents.alias("d").join(
        dropped.alias("x"), F.col(f"d.{key}").eqNullSafe(F.col("x.doc"))
        & (F.xxhash64(F.col("d.text")) == F.col("x.text_hash")), "left")
    lines = F.split("d.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("x.dropped_lines", i)), "\n")
    text = F.when(F.col("x.dropped_lines").isNull(), F.col("d.text")).otherwise(kept)
    changed = {"text": text, chars: F.when(F.col("x.dropped_lines").isNull(), F.col(f"d.`{chars}`")).otherwise(
        F.length(kept).cast(documents.schema[chars].dataType)) if chars in documents.columns else None}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(f"d.`{c}`") for c in documents.columns if c != count],
                         F.coalesce(F.size("x.dropped_lines"), F.lit(0)).alias(count))
