"""Approximate statistics against exact counts of the same tables."""

import bisect

from pyspark.sql import functions as F

from sitelens.plans import approx, crawl, text
from sitelens.plans.text import Corpus


def _share_within(pairs, rel):
    good = sum(1 for est, exact in pairs if abs(est - exact) <= rel * exact)
    return good / len(pairs)


def test_document_frequency_estimates(spark, small):
    exact = {r["term"]: r["df"] for r in text.document_frequency(spark, small).collect()}
    got = approx.approx_document_frequency(spark, small).collect()
    assert {r["term"] for r in got} == set(exact)
    assert all(r["df_approx"] >= 1 for r in got)
    assert _share_within([(r["df_approx"], exact[r["term"]]) for r in got], 0.05) >= 0.95


def test_site_vocabulary_sizes(spark, small):
    tokens = {r["site"]: list(r["tokens"]) for r in text.clean_tokens(spark, small).collect()}
    got = approx.approx_site_vocabulary_size(spark, small).collect()
    assert {r["site"] for r in got} == set(tokens)
    for r in got:
        assert r["tokens"] == len(tokens[r["site"]])
        assert (r["distinct_approx"] == 0) == (r["tokens"] == 0)
    assert _share_within([(r["distinct_approx"], len(set(tokens[r["site"]]))) for r in got], 0.05) >= 0.95


def test_heavy_terms_bounds(spark, small):
    counts = {}
    for r in text.term_frequency(spark, small).collect():
        counts[r["term"]] = counts.get(r["term"], 0) + r["tf"]
    total = sum(counts.values())
    share = 0.001
    got = {r["term"]: r["count_approx"] for r in approx.approx_heavy_terms(spark, small, share).collect()}
    assert {t for t, c in counts.items() if c >= share * total} <= set(got)
    assert all(counts[t] >= share * total / 2 for t in got)
    assert all(abs(c - counts[t]) <= 0.0005 * total for t, c in got.items())


def test_heavy_terms_with_many_rare_terms(spark):
    # A skewed token stream, made up for the test.
    terms = ["hot"] * 400 + ["warm"] * 150 + [f"cold{i}" for i in range(450)]
    raw = spark.createDataFrame([(t,) for t in terms], "term string").repartition(7)
    from sitelens.operators.sketches import approx_heavy_terms

    got = {r["term"]: r["count_approx"] for r in approx_heavy_terms(raw, share=0.1).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 400) <= 0.025 * len(terms)
    assert abs(got["warm"] - 150) <= 0.025 * len(terms)


def test_df_quantiles_rank_bound(spark, small):
    dfs = sorted(r["df"] for r in text.document_frequency(spark, small).collect())
    n = len(dfs)
    for r in approx.approx_df_quantiles(spark, small).collect():
        lo = bisect.bisect_left(dfs, r["df_quantile"])
        hi = bisect.bisect_right(dfs, r["df_quantile"])
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_crawl_distinct_urls(spark, small):
    exact = {r["origin"]: r for r in crawl.url_origins(spark, small).groupBy("origin").agg(
        F.sum("pages").alias("rows"), F.count(F.lit(1)).alias("urls")).collect() if r["origin"]}
    got = approx.approx_crawl_distinct_urls(spark, small).collect()
    assert {r["origin"] for r in got} == set(exact)
    assert all(r["rows"] == exact[r["origin"]]["rows"] for r in got)
    assert _share_within([(r["urls_approx"], exact[r["origin"]]["urls"]) for r in got], 0.05) >= 0.95


def test_corpus_totals_match(spark, small):
    stats = Corpus.from_folder(spark, small).stats
    assert stats.n_sites == spark.read.parquet(f"{small}/raw_pages.parquet").select("main").distinct().count()
