"""Clustering, topic and similarity jobs checked by their laws on the small
tables: any correct fit must satisfy them, whatever its labels."""

import math

import numpy as np
import pytest
from sitelens.plans import models, text


@pytest.fixture(scope="module")
def dense(spark, small):
    """site -> dense TF-IDF vector, from the registered site vectors."""
    rows = models.site_vectors(spark, small).collect()
    out = {}
    for r in rows:
        v = np.zeros(r["size"])
        v[list(r["indices"])] = r["values"]
        out[r["site"]] = v
    return out


def test_cluster_assignments_obey_k_means_laws(spark, small, dense):
    clusters = {r["site"]: r["cluster"] for r in models.cluster_sites(spark, small).collect()}
    assert set(clusters) == set(dense)
    labels = sorted(set(clusters.values()))
    assert len(labels) <= 8 and all(0 <= c < 8 for c in labels)
    centres = {c: np.mean([dense[s] for s in dense if clusters[s] == c], axis=0) for c in labels}
    for site, v in dense.items():
        distances = {c: float(np.sum((v - centres[c]) ** 2)) for c in labels}
        assert distances[clusters[site]] <= min(distances.values()) + 1e-9


def test_inertia_sweep(spark, small, dense):
    sweep = dict((r["k"], r["inertia"]) for r in models.inertia_sweep(spark, small).collect())
    n = len(dense)
    assert sorted(sweep) == list(range(1, min(n // 2, 24) + 1))
    matrix = np.array(list(dense.values()))
    exact = float(np.sum(matrix ** 2) - np.sum(matrix.sum(axis=0) ** 2) / n)
    assert sweep[1] == pytest.approx(exact, rel=1e-9, abs=1e-9)
    assert all(-1e-9 <= v <= exact + 1e-9 for v in sweep.values())


def test_centroids_are_cluster_means(spark, small, dense):
    vocab = {r["term"]: r["term_id"] for r in text.vocabulary(spark, small).collect()}
    clusters = {r["site"]: r["cluster"] for r in models.cluster_sites(spark, small).collect()}
    table = models.centroid_table(spark, small).collect()
    assert len(table) == len(set(clusters.values())) * len(vocab)
    for r in table:
        members = [dense[s][vocab[r["term"]]] for s in dense if clusters[s] == r["cluster"]]
        assert r["weight"] == pytest.approx(sum(members) / len(members), abs=1e-12)


def test_topic_table_laws(spark, small):
    rows = models.topic_table(spark, small).collect()
    vocab_size = text.vocabulary(spark, small).count()
    assert len(rows) == 4 * min(10, vocab_size)
    for topic in {r["topic"] for r in rows}:
        mine = sorted((r for r in rows if r["topic"] == topic), key=lambda r: r["position"])
        weights = [r["weight"] for r in mine]
        assert all(w > 0 for w in weights) and weights == sorted(weights, reverse=True)
        assert len({r["term"] for r in mine}) == len(mine)


def test_topic_shares_sum_to_one(spark, small):
    shares = {}
    for r in models.site_topic_mixture(spark, small).collect():
        assert 0.0 <= r["share"] <= 1.0
        shares.setdefault(r["site"], []).append(r["share"])
    assert all(len(s) == 4 and math.isclose(sum(s), 1.0, abs_tol=1e-6) for s in shares.values())


def test_perplexity_sweep(spark, small):
    sweep = dict((r["k"], r["perplexity"]) for r in models.perplexity_sweep(spark, small).collect())
    assert sorted(sweep) == list(range(1, 25))
    assert all(math.isfinite(v) and v > 0 for v in sweep.values())


def test_similarity_matches_all_pairs(spark, small, dense):
    got = sorted((r["site"], r["position"], r["other"], round(r["similarity"], 9))
                 for r in models.site_similarity(spark, small).collect())
    nonzero = {s: v for s, v in dense.items() if np.any(v)}
    want = []
    for site, v in nonzero.items():
        others = sorted(((-float(v @ w), o) for o, w in nonzero.items() if o != site))[:5]
        want += [(site, i + 1, o, round(-s, 9)) for i, (s, o) in enumerate(others)]
    assert got == sorted(want)


def test_dot_products_in_column_slices():
    import pandas as pd

    from sitelens.operators.similarity import _dot_products

    rng = np.random.default_rng(3)

    def rows(n):
        out = []
        for _ in range(n):
            idx = np.sort(rng.choice(50, size=rng.integers(0, 8), replace=False))
            out.append((idx.tolist(), rng.random(len(idx)).tolist()))
        return pd.DataFrame({"indices": [i for i, _ in out], "values": [v for _, v in out]})

    def dense(df):
        m = np.zeros((len(df), 50))
        for r, (idx, val) in enumerate(zip(df["indices"], df["values"])):
            m[r, idx] = val
        return m

    left, right = rows(9), rows(6)
    for chunk in (1, 3, 7, 1000):
        assert np.allclose(_dot_products(left, right, chunk), dense(left) @ dense(right).T)


@pytest.fixture(scope="module")
def planted(spark):
    """A corpus of 18 made-up sites on three subjects, six sites each, with words that no other subject uses."""
    from sitelens.plans.text import Corpus

    rng = np.random.default_rng(5)
    subjects = [[f"{name}{letter}" for letter in "abcdefgh"] for name in ("garden", "engine", "violin")]
    rows = [(f"{s}-{i}", f"{s}-{i}/p", "", " ".join(rng.choice(words, 60)), None)
            for s, words in enumerate(subjects) for i in range(6)]
    return Corpus(spark, spark.createDataFrame(rows, "main string, url string, title string, text string, date date"), [])


def test_planted_subjects_become_clusters(planted):
    found = {r.site: r.cluster for r in models._assignments(planted, 3, n_init=5).collect()}
    by_subject = [{found[f"{s}-{i}"] for i in range(6)} for s in range(3)]
    assert all(len(c) == 1 for c in by_subject) and len(set.union(*by_subject)) == 3
    weights = {(r.cluster, r.term): r.weight for r in models._centroids(planted, 3).collect()}
    assert len(weights) == 3 * 24


def test_similarity_does_not_depend_on_the_blocks(planted):
    from sitelens.operators.similarity import site_similarity

    def found(block_size):
        rows = site_similarity(models._tfidf_rows(planted), 5, block_size).collect()
        return sorted((r.site, r.position, r.other, round(r.similarity, 9)) for r in rows)

    one = found(512)
    assert found(4) == one and len(one) == 18 * 5
    assert all(site[0] == other[0] for site, _, other, _ in one)
