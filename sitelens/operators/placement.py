"""Places sites in clusters that were found before, without fitting anything again.

A :class:`SiteModel` keeps what a clustering knew: the vocabulary with its
inverse document frequencies, and the centroid of each cluster. New sites are
weighted and placed by these alone. So they change nothing for known sites, nor
for each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import features as feat


@dataclass
class SiteModel:
    """``terms`` has a row for each vocabulary term: ``term``, ``df``, ``idf``
    and ``centroids``, the term's weight in the centroid of each cluster."""

    terms: DataFrame
    clusters: int

    @classmethod
    def fit(cls, features: DataFrame, assignments: DataFrame) -> "SiteModel":
        """The model of clustered sites.

        ``features`` has ``site``, ``term``, ``df``, ``idf`` and ``tfidf``, zero
        rows or none. ``assignments`` has the ``cluster`` (from 0) of every site,
        also of those without terms. A cluster without sites gets null weights
        and takes no sites.
        """
        sizes = {r.cluster: r["count"] for r in assignments.groupBy("cluster").count().collect()}  # a row for each cluster
        count = max(sizes, default=-1) + 1
        weight = [(F.sum(F.when(F.col("cluster") == c, F.col("tfidf")).otherwise(0.0)) / sizes[c]) if c in sizes
                  else F.lit(None).cast("double") for c in range(count)]
        terms = features.join(assignments, "site").groupBy("term").agg(
            F.max("df").alias("df"), F.max("idf").alias("idf"), F.array(*weight).alias("centroids"))
        return cls(terms, count)

    def save(self, path: str) -> "SiteModel":
        """Stores the model under ``path`` and returns the stored one."""
        self.terms.write.mode("overwrite").parquet(path)
        return self.load(self.terms.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SiteModel":
        terms = spark.read.parquet(path)
        return cls(terms, terms.agg(F.max(F.size("centroids"))).first()[0] or 0)

    def weigh(self, tokens: DataFrame) -> DataFrame:
        """``site``, ``term``, ``tfidf`` of new sites from their tokens (``site``, ``term``), by the known vocabulary."""
        counts = feat.vocabulary_counts(feat.term_frequency(tokens), self.terms)
        return feat.tfidf_weights(counts).select("site", "term", "tfidf")

    def place(self, weights: DataFrame, sites: DataFrame) -> DataFrame:
        """``site``, ``cluster``, ``distance``: the nearest centroid (the lower number of several) of each of ``sites``.

        Sites without ``weights`` are zero vectors. Each cluster's squared
        distance is summed over the site's own terms; the rest of the centroid
        is what the site lacks.
        """
        def entry(c: int) -> Column:
            return F.col("centroids")[c]

        def sums(c: int, own: Column) -> list[Column]:
            """Differences at the site's terms, and length and number of the centroid's weights there."""
            return [F.sum((own - entry(c)) ** 2), F.sum(entry(c) ** 2), F.count_if(entry(c) != 0)]

        whole = self.terms.agg(*[x for c in range(self.clusters) for x in sums(c, F.lit(0.0))[1:]]).first()
        of_site = weights.join(self.terms.select("term", "centroids"), "term").groupBy("site").agg(
            *[x.alias(f"{name}{c}") for c in range(self.clusters) for name, x in zip(("apart", "length", "terms"), sums(c, F.col("tfidf")))])
        away = []
        for c in range(self.clusters):
            length, terms = whole[2 * c], whole[2 * c + 1]
            if length is None:
                continue
            lacking = F.when(F.coalesce(f"terms{c}", F.lit(0)) == terms, 0.0).otherwise(
                F.greatest(F.lit(length) - F.coalesce(f"length{c}", F.lit(0.0)), F.lit(0.0)))
            away.append(F.struct((F.coalesce(f"apart{c}", F.lit(0.0)) + lacking).alias("square"), F.lit(c).alias("cluster")))
        if not away:
            raise ValueError("the model has no clusters")
        nearest = F.array_min(F.array(*away))
        return sites.select("site").join(of_site, "site", "left").select(
            "site", nearest["cluster"].alias("cluster"), F.sqrt(nearest["square"]).alias("distance"))
