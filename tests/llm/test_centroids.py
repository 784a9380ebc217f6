"""Whole-number clustering, compared with distances worked out from scratch in plain Python."""

import hashlib
import math
import random

import numpy as np

from sitelens.llm import centroids

VECTORS = "vec_id long, embedding array<float>, cluster string"


def _expected(rows, count, rounds, dims, scale, seed):
    kept = [(i, [math.floor(float(np.float32(c)) * scale) for c in v]) for i, v in rows
            if v is not None and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:count]
    centers = [v for _, v in start]

    def assign():
        found = []
        for i, v in kept:
            away = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers]
            found.append((i, away.index(min(away)), min(away)))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centers)):
            own = [v for (_, v), (_, at, _) in zip(kept, found) if at == c]
            if own:
                centers[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(assign()), centers


def test_clusters_equal_plain_python(spark):
    chance = random.Random(3)
    rows = [(i, [chance.uniform(-1, 1) + i % 3 for _ in range(4)]) for i in range(150)]
    rows += [(150, None), (151, []), (152, [1.0] * 5), (153, [1.0, None, 1.0, 1.0]), (154, [math.nan] * 4),
             (155, [math.inf, 0.0, 0.0, 0.0]), (156, [0.5] * 4), (157, [0.5] * 4), (158, [-0.001] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS).repartition(3)
    found, centers = centroids.nearest_centroids(table, count=6, rounds=3, dims=4, scale=16, seed=2)
    want, want_centers = _expected(rows, 6, 3, 4, 16, 2)
    assert sorted(map(tuple, found.collect())) == want
    assert centers.tolist() == want_centers
    report = centroids.cluster_report(found, centers).collect()
    assert {r.inertia for r in report} == {sum(d for _, _, d in want)}
    for r in report:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, want_centers[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], "x"), (2, [1.0, 0.0], "x")], VECTORS)
    found, centers = centroids.nearest_centroids(two, dims=2)
    assert len(centers) == 2 and {r.distance for r in found.collect()} == {0}
    found, centers = centroids.nearest_centroids(two.where("false"), dims=2)
    assert centroids.cluster_report(found, centers).collect() == []


def test_products_follow_the_moved_components():
    chance = np.random.default_rng(1)
    x, before = chance.integers(-300, 300, (20, 8)), chance.integers(-300, 300, (5, 8))
    after = before.copy()
    after[1, 3], after[4] = 7, -after[4]
    assert (centroids.updated_products(x, x @ before.T, before, after) == x @ after.T).all()
