"""Approximate term and crawl statistics in bounded memory.

* distinct counts use HyperLogLog: one of fixed size for each site or origin, and
  for terms, most of which are rare, sketches that start small and grow;
* heavy terms use Spark's frequent-items sketch (``approx_top_k``);
* quantiles use Spark's Greenwald-Khanna based ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.urls import url_origin

# Relative standard deviation of the HyperLogLog++ distinct counts. 2% puts
# two standard deviations at 4%, inside a 5% bound for 95% of the groups.
DISTINCT_RSD = 0.02

QUANTILE_PROBABILITIES = (0.5, 0.75, 0.9, 0.95, 0.99, 0.999)
# percentile_approx accuracy; the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_document_frequency(tokens: DataFrame, n_sites: int) -> DataFrame:
    """term, df_approx, n_sites: estimated number of sites using each term.

    No (site, term) distinct set is built: each term's sites go into one
    HyperLogLog sketch, merged across partitions.
    """
    return tokens.groupBy("term").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("site")), F.lit(1)).cast("bigint").alias("df_approx")
    ).withColumn("n_sites", F.lit(n_sites).cast("bigint"))


def approx_site_vocabulary_size(tokens: DataFrame, sites: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """site, tokens, distinct_approx for every site, empty sites with 0 and 0."""
    sizes = tokens.groupBy("site").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("term", rsd).alias("distinct_approx"),
    )
    return sites.select("site").join(sizes, "site", "left").select(
        "site",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_approx", F.lit(0)).cast("bigint").alias("distinct_approx"),
    )


def approx_crawl_distinct_urls(responses: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """origin, rows, urls_approx over every fetch-log row with an origin."""
    return (
        responses.select(url_origin("url").alias("origin"), "url")
        .where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.greatest(F.approx_count_distinct("url", rsd), F.lit(1)).cast("bigint").alias("urls_approx"),
        )
    )


def approx_heavy_terms(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """term, count_approx for terms holding at least ``share`` of all tokens.

    One pass with Spark's frequent-items sketch. It tracks 64 / ``share`` terms,
    so that each count is right to well within a quarter of ``share``. A term
    is reported from three quarters of ``share`` on: none at or above the share
    is missed, and none below half of it appears.
    """
    most = int(2 / share)
    found = tokens.agg(F.expr(f"approx_top_k(term, {most}, {32 * most})").alias("top"), F.count("term").alias("total"))
    return (found.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= 0.75 * share * F.col("total"))
            .select(F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("count_approx")))


def approx_quantiles(values: DataFrame, column: str, probabilities=QUANTILE_PROBABILITIES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p, <column>_quantile: approximate quantiles of one numeric column."""
    probs = [float(p) for p in probabilities]
    q = values.agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("bigint").alias(f"{column}_quantile"),
    )
