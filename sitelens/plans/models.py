"""Model jobs over a folder holding raw_pages and stop_words: site vectors,
k-means clustering, similarity and LDA topics. Each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import clustering, similarity, topics
from sitelens.operators import vectors as vec
from sitelens.operators.ordering import global_positions
from sitelens.plans.text import Corpus

CLUSTERS = 8
TOPICS = 4


def _tfidf_rows(corpus: Corpus) -> DataFrame:
    stats = corpus.stats
    return vec.sparse_rows(stats.tfidf(), stats.vocabulary(), stats.sites, "tfidf")


def _count_rows(corpus: Corpus) -> DataFrame:
    stats = corpus.stats
    return vec.sparse_rows(stats.vocabulary_counts(), stats.vocabulary(), stats.sites, "tf")


def site_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One sparse TF-IDF vector per site over the vocabulary."""
    return _tfidf_rows(Corpus.from_folder(spark, root))


def count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One sparse term-count vector per site over the vocabulary."""
    return _count_rows(Corpus.from_folder(spark, root))


def _assignments(corpus: Corpus, k: int = CLUSTERS, n_init: int = 1) -> DataFrame:
    vectors = vec.as_ml_vectors(_tfidf_rows(corpus)).persist()
    return clustering.cluster_sites(vectors, k, n_init=n_init)


def cluster_sites(spark: SparkSession, root: str, k: int = CLUSTERS, n_init: int = 1) -> DataFrame:
    """Each site's k-means cluster (k = 8, seed 42); ``n_init`` seeded
    starts, of which the one with the lowest cost is kept."""
    return _assignments(Corpus.from_folder(spark, root), k, n_init)


def cluster_features(features: DataFrame, k: int = CLUSTERS, n_init: int = 1, sites: DataFrame | None = None) -> DataFrame:
    """Each site's k-means cluster from a stored feature table.

    Nothing is tokenised or counted again. In a table without its zero rows,
    a site without any vocabulary term has no row. It gets a cluster only if
    ``sites`` lists it.
    """
    terms = global_positions(features.select("term").distinct(), ["term"], "term_id")
    rows = vec.sparse_rows(features, terms.withColumn("term_id", F.col("term_id").cast("int")),
                           features.select("site").distinct() if sites is None else sites, "tfidf")
    return clustering.cluster_sites(vec.as_ml_vectors(rows).persist(), k, n_init=n_init)


def inertia_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1 .. min(N // 2, 24)."""
    corpus = Corpus.from_folder(spark, root)
    stats = corpus.stats
    vectors = vec.as_ml_vectors(_tfidf_rows(corpus))
    return clustering.inertia_sweep(spark, vectors, stats.tfidf(), stats.n_sites)


def _centroids(corpus: Corpus, k: int = CLUSTERS) -> DataFrame:
    assignments = _assignments(corpus, k).persist()
    stats = corpus.stats
    return clustering.centroid_weights(stats.tfidf(), assignments, stats.vocabulary())


def centroid_table(spark: SparkSession, root: str) -> DataFrame:
    """Centroid weight of every vocabulary term in every non-empty cluster."""
    return _centroids(Corpus.from_folder(spark, root)).select("cluster", "term", "weight")


def centroid_wide(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """The centroid table with one weight column per cluster (term × cluster)."""
    return clustering.centroid_wide(_centroids(Corpus.from_folder(spark, root), k), list(range(k)))


def cluster_top_terms(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten heaviest centroid terms of each cluster."""
    return clustering.cluster_top_terms(_centroids(Corpus.from_folder(spark, root)), n)


def site_similarity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five most similar other sites of each site."""
    return similarity.site_similarity(_tfidf_rows(Corpus.from_folder(spark, root)), k)


def perplexity_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Training-set perplexity for k = 1 .. 24 topics."""
    corpus = Corpus.from_folder(spark, root)
    stats = corpus.stats
    sites = vec.in_fixed_layout(_count_rows(corpus))
    return topics.perplexity_sweep(spark, sites, stats.vocabulary_counts(), stats.vocabulary_size)


def topic_model(corpus: Corpus, k: int = TOPICS):
    """A corpus's fitted topics and the count vectors behind them."""
    vectors = vec.as_ml_vectors(_count_rows(corpus)).persist()
    return topics.fit_topics(vectors, k), vectors


def topic_table(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten heaviest terms of each of four topics with their pseudo-counts."""
    return corpus_topics(Corpus.from_folder(spark, root), n)


def corpus_topics(corpus: Corpus, n: int = 10) -> DataFrame:
    """The topic table of a corpus, which may start from a stored token table."""
    model, _ = topic_model(corpus)
    return topics.topic_table(topics.topic_terms(corpus.spark, model, corpus.stats.vocabulary(), n), n)


def topic_wide(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The topic table with a term and a weight column per topic, one row per position."""
    return topics.topic_wide(topic_table(spark, root, n), TOPICS)


def site_topic_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Share of each of four topics in each site."""
    corpus = Corpus.from_folder(spark, root)
    model, vectors = topic_model(corpus)
    return topics.site_topic_mixture(model, vectors, TOPICS)
