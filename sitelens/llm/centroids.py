"""Groups vectors around centroids, in whole numbers and so with the same result on every cluster.

Vectors are turned into integers. Each keeps its dot products with all
centroids in the stored table. After a round, most components of most centroids
are what they were, so a dot product changes only by the vector's components
where its centroid has moved. With the length of the centroids, the dot
products give the nearest one; no distance is worked out anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.session import work_dir


def whole_vectors(vectors: DataFrame, vector: str, dims: int, scale: int, key: str) -> DataFrame:
    """``id`` and ``x``, the components times ``scale`` and rounded down, of the vectors that can be compared.

    Others have another number of components than ``dims``, or one that is
    null, not finite or so large that a squared distance would not fit a long.
    """
    most = (isqrt((1 << 63) // dims) // 2 - 1) / scale
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < most, F.lit(False)))
    return vectors.where((F.size(vector) == dims) & fits).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)


def updated_products(x: np.ndarray, products: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """``products`` of the rows of ``x`` with centroids ``before``, changed to those with ``after``."""
    products = products.copy()
    for c, change in enumerate(after - before):
        moved = np.flatnonzero(change)
        if len(moved):
            products[:, c] += x[:, moved] @ change[moved]
    return products


def _assign(vectors: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``vectors`` with the products for the centroids ``after``, the nearest one and the squared distance to it."""
    lengths = (after * after).sum(axis=1)
    count, dims = after.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dims)
            products = updated_products(x, _matrix(batch.column("products"), count), before, after)
            beyond = lengths - 2 * products  # the squared distance without the vector's own length
            nearest = beyond.argmin(axis=1)  # the first of several
            distance = beyond[np.arange(len(x)), nearest] + (x * x).sum(axis=1)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("x"), pa.ListArray.from_arrays(ends, pa.array(products.ravel())),
                 pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "x", "products", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x", "products").mapInArrow(
        assign, f"id {kind}, x array<long>, products array<long>, cluster int, distance long")


def _remove(spark: SparkSession, path: str) -> None:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def nearest_centroids(vectors: DataFrame, count: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256,
                      seed: int = 2, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The ``cluster`` and squared ``distance`` of each vector after ``rounds``, and the centroids.

    The first centroids are the ``count`` vectors with the smallest SHA-256 of
    seed, colon and ``key``. In each round, every vector goes to its nearest
    centroid (the first of several), and each centroid that has vectors
    becomes their mean, rounded down. Vectors are then assigned once more.

    Vectors that :func:`whole_vectors` can't compare are left out. Repeated
    rows count as often as they occur. With fewer vectors than ``count`` there
    are fewer centroids, and none without vectors.

    Each round's table is stored before the one before it is removed.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, vector, dims, scale, key)
    first = (whole.withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
             .orderBy(F.asc_nulls_last("hash"), "x").limit(count).collect())
    centroids = np.array([row.x for row in first], np.int64).reshape(len(first), dims)
    if not first:
        return whole.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    products = F.array_repeat(F.lit(0).cast("long"), len(first))
    current, before, path = whole.withColumn("products", products), np.zeros_like(centroids), None
    for turn in range(rounds + 1):
        assigned, last_path = _assign(current, before, centroids), path
        path = work_dir(spark, "vector-products")
        assigned.write.parquet(path)
        current = spark.read.schema(assigned.schema).parquet(path)
        if last_path:
            _remove(spark, last_path)
        if turn < rounds:
            before, centroids = centroids, centroids.copy()
            sums = current.groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(dims)])
            for cluster, size, *total in sums.collect():  # a row for each centroid at most
                centroids[cluster] = [t // size for t in total]
    return current.select(F.col("id").alias(key), "cluster", "distance"), centroids


def cluster_report(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` vectors with the summed distances of their cluster and of all, and their centroid's digest.

    ``centroid_sha256`` is that of the centroid's components in decimal with commas between.
    """
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    named = assigned.sparkSession.createDataFrame(list(enumerate(texts)), "cluster int, components string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    clusters = sums.join(named, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select(  # as many rows as centroids
        *assigned.columns, "cluster_inertia", "inertia", "centroid_sha256")
