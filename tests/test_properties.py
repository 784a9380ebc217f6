"""Properties: term statistics do not depend on partitioning, their laws
hold, and the token rule agrees with a plain-Python statement of it on
random text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitelens.functions import text as tx
from sitelens.operators import documents as docs
from sitelens.operators import features as feat
from sitelens.sources import stopwords


def _stats(raw, words):
    return feat.TermStatistics.build(docs.page_tokens(raw, words), docs.sites(raw))


def test_statistics_do_not_depend_on_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_pages.parquet")
    words = stopwords.standard_stopwords()
    results = []
    for parts in (1, 7):
        stats = _stats(raw.repartition(parts), words)
        rows = stats.dense_features().collect()
        results.append(sorted((r["site"], r["term"], r["tf"], r["rank"], round(r["tfidf"], 12)) for r in rows))
    assert results[0] == results[1]


def test_statistics_laws(spark, small):
    raw = spark.read.parquet(f"{small}/raw_pages.parquet")
    stats = _stats(raw, stopwords.standard_stopwords())
    norms = stats.tfidf().groupBy("site").agg(F.sum(F.col("tfidf") ** 2).alias("n")).collect()
    assert all(math.isclose(r["n"], 1.0, rel_tol=1e-9) or r["n"] == 0 for r in norms)
    rtf = stats.relative_frequency().groupBy("site").agg(F.sum("rtf").alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in rtf)
    dense = stats.dense_features()
    assert dense.count() == stats.n_sites * stats.vocabulary_size
    gaps = dense.groupBy("site").agg(F.max("rank").alias("top"), F.countDistinct("rank").alias("ranks"))
    assert gaps.where(F.col("top") != F.col("ranks")).count() == 0
    sparse = sorted(tuple(r) for r in stats.sparse_features().collect())
    assert sparse == sorted(tuple(r) for r in dense.where("tf > 0").collect())


_SEPARATORS = re.compile(r"[\s()\[\]{}<>\"“”„«»‘’`;@#$%&?!*]|--|\.{2,}")


def _python_tokens(value):
    value = _SEPARATORS.sub(" ", value)
    value = re.sub(r"[,:](?![0-9])", " ", value)
    out = []
    for piece in value.split(" "):
        piece = re.sub(r"('s|'m|'d|'ll|'re|'ve|n't)$", "", re.sub(r"[.']+$", "", piece))
        if piece:
            out.append(piece)
    return out


_ALPHABET = st.sampled_from(list("abcXYZäß9 0.,:;'-/\"!?() \t") + ["--", "...", "n't", "'s", "E-Mail"])


@settings(max_examples=40, deadline=None)
@given(st.lists(_ALPHABET, max_size=30).map("".join))
def test_word_tokens_follow_the_rule(spark, value):
    got = spark.createDataFrame([(value,)], "t string").select(tx.word_tokens("t").alias("x")).first()["x"]
    assert got == _python_tokens(value)
