"""Term statistics per site: TF, relative TF, DF, vocabulary, IDF,
normalised TF-IDF and rank, and the nine-column feature table.

Input is one row per token, ``(site, term)``, and one row per site,
``(site, date)``. Counting is an aggregate on ``(site, term)`` with a
map-side partial count, so even a site holding a large share of all tokens
is spread over many tasks; everything after it works on distinct
``(site, term)`` rows, which a site cannot have more of than there are terms.

Definitions (N is the number of sites, empty sites included):

* tf: occurrences of the term in the site
* rtf: tf over all the site's tokens, pruned terms included; 0 for an empty site
* df: number of sites containing the term
* vocabulary: terms with ``min_df·N <= df <= max_df·N`` (a float bound is a
  share of N, an int a count of sites), ``term_id`` their 0-based position
  in code-point order
* idf: ``ln((1 + N) / (1 + df)) + 1``
* tfidf: ``tf·idf`` over the site's Euclidean norm of ``tf·idf`` across
  vocabulary terms; 0 when that norm is 0
* rank: dense rank from 1 within the site by descending tf over all
  vocabulary terms, absent terms sharing the last rank
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.operators.ordering import global_positions
from sitelens.session import checkpointed

MIN_DF = 0.05
MAX_DF = 0.90


class EmptyVocabularyError(ValueError):
    """No term has a document frequency inside the band."""


def term_frequency(tokens: DataFrame) -> DataFrame:
    """site, term, tf for every term occurring in a site."""
    return tokens.groupBy("site", "term").agg(F.count(F.lit(1)).alias("tf"))


def site_totals(tf: DataFrame, sites: DataFrame) -> DataFrame:
    """site, date, n_tokens for every site; n_tokens is 0 for an empty site."""
    totals = tf.groupBy("site").agg(F.sum("tf").alias("n_tokens"))
    return sites.join(totals, "site", "left").select(
        "site", "date", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"))


def relative_frequency(tf: DataFrame, totals: DataFrame) -> DataFrame:
    """site, term, tf, rtf; rtf sums to 1 over a non-empty site."""
    return tf.join(totals.select("site", "n_tokens"), "site").select(
        "site", "term", "tf", (F.col("tf") / F.col("n_tokens")).alias("rtf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """term, df: number of sites containing each term."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def df_bounds(n_sites: int, min_df=MIN_DF, max_df=MAX_DF) -> tuple[float, float]:
    """The band as site counts: a float is a share of N, an int a count."""
    low = min_df * n_sites if isinstance(min_df, float) else min_df
    high = max_df * n_sites if isinstance(max_df, float) else max_df
    return float(low), float(high)


def idf_expr(df_col, n_sites: int):
    df_col = F.col(df_col) if isinstance(df_col, str) else df_col
    return F.log((F.lit(1.0) + F.lit(n_sites)) / (F.lit(1.0) + df_col)) + F.lit(1.0)


def vocabulary(dfs: DataFrame, n_sites: int, min_df=MIN_DF, max_df=MAX_DF) -> DataFrame:
    """term, term_id, df, idf of the terms inside the document-frequency band.

    ``term_id`` is the term's position in one global order of the kept
    terms (terms are distinct, so the order is total and the ids
    repeatable). The kept terms are counted first: a vocabulary of up to
    a million terms is numbered in one task, a larger one by a distributed
    sort.
    """
    low, high = df_bounds(n_sites, min_df, max_df)
    kept = dfs.where((F.col("df") >= F.lit(low)) & (F.col("df") <= F.lit(high)))
    ordered = global_positions(kept, [F.col("term")], "term_id")
    return ordered.select("term", F.col("term_id").cast("int"), "df", idf_expr("df", n_sites).alias("idf"))


def vocabulary_counts(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """site, term, tf, df, idf for vocabulary terms present in a site."""
    return tf.join(vocab.select("term", "df", "idf"), "term").select("site", "term", "tf", "df", "idf")


def tfidf_weights(counts: DataFrame) -> DataFrame:
    """site, term, tfidf (plus the counts' columns): L2-normalised tf·idf.

    The per-site norm is an aggregate joined back on site, which AQE
    broadcasts while the site table is small and can split when one site's
    rows are skewed.
    """
    weighted = counts.withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("site").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    tfidf = F.when(F.col("norm") > 0, F.col("w") / F.col("norm")).otherwise(F.lit(0.0))
    return weighted.join(norms, "site").withColumn("tfidf", tfidf).drop("w", "norm")


def present_ranks(counts: DataFrame) -> DataFrame:
    """Dense rank by descending tf over the vocabulary terms present in a site.

    Ordering by the integer tf gives the same order as by rtf without
    comparing floats.
    """
    w = Window.partitionBy("site").orderBy(F.col("tf").desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("bigint"))


@dataclass
class TermStatistics:
    """All term statistics of one corpus.

    ``tf`` is checkpointed because every statistic starts from it. It isn't
    cached: a cache would outlive the job and hide rows that are added later.
    N and the vocabulary size are small driver-side numbers.
    """

    tf: DataFrame
    sites: DataFrame
    n_sites: int
    min_df: float | int = MIN_DF
    max_df: float | int = MAX_DF

    @classmethod
    def build(cls, tokens: DataFrame, sites: DataFrame, min_df=MIN_DF, max_df=MAX_DF) -> "TermStatistics":
        tf = checkpointed(term_frequency(tokens))
        sites = sites.select("site", "date")
        n_sites = sites.count()
        return cls(tf, sites, n_sites, min_df, max_df)

    def totals(self) -> DataFrame:
        return site_totals(self.tf, self.sites)

    def relative_frequency(self) -> DataFrame:
        return relative_frequency(self.tf, self.totals())

    def document_frequency(self) -> DataFrame:
        return document_frequency(self.tf).withColumn("n_sites", F.lit(self.n_sites).cast("bigint"))

    _vocab: DataFrame | None = None
    _vocab_size: int | None = None

    def vocabulary(self) -> DataFrame:
        """The vocabulary; raises :class:`EmptyVocabularyError` when empty."""
        if self._vocab is None:
            vocab = vocabulary(document_frequency(self.tf), self.n_sites, self.min_df, self.max_df)
            vocab = checkpointed(vocab)
            size = vocab.count()
            if size == 0:
                raise EmptyVocabularyError(
                    f"no term has a document frequency in [{self.min_df}, {self.max_df}] of {self.n_sites} sites")
            self._vocab, self._vocab_size = vocab, size
        return self._vocab

    @property
    def vocabulary_size(self) -> int:
        self.vocabulary()
        return self._vocab_size

    def vocabulary_counts(self) -> DataFrame:
        return vocabulary_counts(self.tf, self.vocabulary())

    def tfidf(self) -> DataFrame:
        """site, term, tf, df, idf, tfidf for present vocabulary terms."""
        return tfidf_weights(self.vocabulary_counts())

    def sparse_features(self) -> DataFrame:
        """Feature rows with tf > 0, ranks as in the dense grid."""
        present = present_ranks(self.tfidf())
        totals = self.totals()
        return present.join(totals, "site").select(
            "site", "date", "term", "tf", (F.col("tf") / F.col("n_tokens")).alias("rtf"),
            "df", "idf", "tfidf", "rank")

    def dense_features(self) -> DataFrame:
        """One row per site and vocabulary term (N × V rows).

        Absent terms get tf, rtf and tfidf 0 and the rank after the site's
        last present rank.
        """
        dense = self._dense(self.sparse_features().drop("date", "df", "idf"), ["tf", "rtf", "tfidf"], ["df", "idf"])
        return dense.select("site", "date", "term", "tf", "rtf", F.col("df").cast("bigint").alias("df"), "idf", "tfidf", "rank")

    def dense_ranks(self) -> DataFrame:
        """site, term, tf, rank for every site and vocabulary term."""
        counts = self.tf.join(self.vocabulary().select("term"), "term")
        return self._dense(present_ranks(counts), ["tf"], []).select("site", "term", "tf", "rank")

    def _dense(self, present: DataFrame, values: list[str], term_columns: list[str]) -> DataFrame:
        """``present`` with a row for each absent term: ``values`` 0 and the next rank.

        A site's present terms are packed into one row, which is then expanded
        in place, so the N × V rows are never shuffled. The vocabulary is sent
        to the tasks: with a share as ``min_df`` it has at most 1 / ``min_df``
        times the terms of an average site.
        """
        vocab = self.vocabulary()
        types = {f.name: f.dataType for f in present.schema.fields}
        entries = present.join(vocab.select("term", "term_id"), "term").groupBy("site").agg(
            F.collect_list(F.struct("term_id", *values, "rank")).alias("present"), F.max("rank").alias("last"))
        ids = F.coalesce(F.transform("present", lambda p: p["term_id"]), F.array().cast("array<int>"))
        absent = F.transform(
            F.array_except(F.sequence(F.lit(0), F.lit(self.vocabulary_size - 1)), ids),
            lambda i: F.struct(i.alias("term_id"), *[F.lit(0).cast(types[v]).alias(v) for v in values],
                               (F.coalesce("last", F.lit(0)) + 1).cast("bigint").alias("rank")))
        cells = F.when(F.col("present").isNull(), absent).otherwise(F.concat("present", absent))
        grid = self.sites.join(entries, "site", "left").select("site", "date", F.explode(cells).alias("cell"))
        return grid.select("site", "date", "cell.*").join(
            F.broadcast(vocab.select("term_id", "term", *term_columns)), "term_id")


def top_by(df: DataFrame, group: str, n: int, *order) -> DataFrame:
    """The first ``n`` rows of each ``group`` under ``order``, with ``position``.

    ``row_number() <= n`` is planned as a group limit before the shuffle, so
    only ``n`` candidates per group and partition move.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
