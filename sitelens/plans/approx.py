"""Approximate statistics jobs for sizing large crawls and corpora. Each
takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import sketches
from sitelens.plans.text import Corpus
from sitelens.sources import tables


def approx_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of sites using each term, with the exact N."""
    corpus = Corpus.from_folder(spark, root)
    return sketches.approx_document_frequency(corpus.tokens(), corpus.sites().count())


def approx_site_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Exact token count and estimated distinct terms of every site."""
    corpus = Corpus.from_folder(spark, root)
    return sketches.approx_site_vocabulary_size(corpus.tokens(), corpus.sites())


def approx_heavy_terms(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Terms holding at least ``share`` of all corpus tokens, counted approximately."""
    return sketches.approx_heavy_terms(Corpus.from_folder(spark, root).tokens(), share)


def approx_df_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of the terms' document frequencies."""
    dfs = Corpus.from_folder(spark, root).stats.document_frequency()
    return sketches.approx_quantiles(dfs, "df")


def approx_crawl_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Fetch-log rows and estimated distinct URLs per origin."""
    return sketches.approx_crawl_distinct_urls(tables.page_responses(spark, root))
