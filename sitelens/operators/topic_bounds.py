"""Topic models with different numbers of topics, fitted side by side over the same sites.

Online variational Bayes (Hoffman, Blei and Bach, 2010) with both priors 1/k
and all sites in every pass. Each pass is one Spark job for all models: tasks
infer their sites' topics and add up term weights, which are summed by topic.
Only the sums, one number for each term and topic, reach the driver.

With random first topics a site's shares settle very slowly, after a thousand
updates or more. So after every two updates the next one starts further along
their direction (Varadhan and Roland, 2008), if that doesn't lower the bound.
An ordinary update must still change the shares by less than the tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.gamma import log_gamma_and_slope

TOLERANCE = 1e-3  # mean change of a site's topic counts at which they have settled
TILE = 1 << 17  # cells of a tile of sites × vocabulary, which bounds a task's memory


def _update(near: np.ndarray, counts: np.ndarray, prior: float, gamma: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sites' bounds at ``gamma``, their next topic counts, their topic weights and their terms' likelihoods."""
    k = gamma.shape[1]
    value, slope = log_gamma_and_slope(np.hstack([gamma, gamma.sum(axis=1, keepdims=True)]))
    logs = slope[:, :k] - slope[:, k:]
    weights = np.exp(logs)
    likely = (near @ weights[:, :, None])[:, :, 0] + 1e-100
    bound = ((counts * np.log(likely)).sum(axis=1) + ((prior - gamma) * logs + value[:, :k]).sum(axis=1) - value[:, k]
             + math.lgamma(k * prior) - k * math.lgamma(prior))
    return bound, prior + weights * ((counts / likely)[:, None, :] @ near)[:, 0, :], weights, likely


def infer(near: np.ndarray, counts: np.ndarray, prior: float) -> np.ndarray:
    """Each site's settled topic counts, for its terms' topic weights (site × term × topic) and counts."""
    k = near.shape[2]
    gamma = np.repeat(prior + counts.sum(axis=1, keepdims=True) / k, k, axis=1)
    settled, live = np.empty_like(gamma), np.arange(len(gamma))
    after = _update(near, counts, prior, gamma)[1]
    while True:
        moving = np.abs(after - gamma).mean(axis=1) > TOLERANCE
        settled[live] = after
        if not moving.any():
            return settled
        if 2 * moving.sum() <= len(moving):  # copying the rest costs more than a few needless updates
            live, near, counts, gamma, after = live[moving], near[moving], counts[moving], gamma[moving], after[moving]
        least, second = _update(near, counts, prior, after)[:2]
        step = after - gamma
        bend = second - after - step
        with np.errstate(all="ignore"):  # an endless stride fails the comparison below
            stride = np.maximum(1.0, np.sqrt((step ** 2).sum(axis=1) / (bend ** 2).sum(axis=1)))[:, None]
            gamma = np.maximum(gamma + 2 * stride * step + stride ** 2 * bend, prior)
            bound, after = _update(near, counts, prior, gamma)[:2]
        worse = ~(bound >= least)
        if worse.any():
            gamma[worse] = second[worse]
            after[worse] = _update(near[worse], counts[worse], prior, second[worse])[1]


def _tiles(batch: pa.RecordBatch, vocab_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Term ids and counts of sites with about equally many terms; short rows end in the id ``vocab_size``, counted 0 times."""
    lengths = batch.column("indices").value_lengths().to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    ids, values = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("indices", "values"))
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    rows = max(1, TILE // vocab_size)
    for first in range(0, len(order), rows):
        tile = order[first:first + rows]
        terms = np.full((len(tile), lengths[tile[-1]]), vocab_size)
        counts = np.zeros(terms.shape)
        for r, i in enumerate(tile):
            terms[r, :lengths[i]] = ids[starts[i]:starts[i + 1]]
            counts[r, :lengths[i]] = values[starts[i]:starts[i + 1]]
        yield terms, counts


def _mean_logs(topics: np.ndarray) -> np.ndarray:
    return log_gamma_and_slope(topics)[1] - log_gamma_and_slope(topics.sum(axis=0))[1]


def _term_weights(topics: np.ndarray) -> np.ndarray:
    """exp(E[ln β]) of each term (row) and topic, with a last row for the filler id."""
    return np.vstack([np.exp(_mean_logs(topics)), np.ones(topics.shape[1])])


def _sum_parts(rows: pa.Table) -> pa.Table:
    parts = rows.sort_by("part")  # a fixed order, so that sums are the same on every run
    total = np.sum([np.frombuffer(p.as_buffer()) for p in parts["sums"]], axis=0)
    return pa.table({"k": parts["k"][:1], "topic": parts["topic"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def _next_topics(sites: DataFrame, models: dict[int, np.ndarray], vocab_size: int, rate: float) -> dict[int, np.ndarray]:
    """The models after one pass over all sites."""
    near = {k: _term_weights(topics) for k, topics in models.items()}
    shared = sites.sparkSession.sparkContext.broadcast(near)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros(w.shape) for k, w in shared.value.items()}
        for batch in batches:
            for terms, counts in _tiles(batch, vocab_size):
                ratios = np.zeros((len(terms), vocab_size + 1))
                for k, weights in shared.value.items():
                    mine = weights[terms]
                    _, _, shares, likely = _update(mine, counts, 1.0 / k, infer(mine, counts, 1.0 / k))
                    np.put_along_axis(ratios, terms, counts / likely, axis=1)
                    sums[k] += ratios.T @ shares
        part = TaskContext.get().partitionId()
        for k, total in sums.items():
            columns = [np.ascontiguousarray(total[:vocab_size, t]).tobytes() for t in range(k)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * k, pa.int32()), pa.array(range(k), pa.int32()), pa.array([part] * k, pa.int32()),
                 pa.array(columns, pa.binary())], names=["k", "topic", "part", "sums"])

    parts = sites.mapInArrow(add_up, "k int, topic int, part int, sums binary")
    rows = parts.groupBy("k", "topic").applyInArrow(_sum_parts, "k int, topic int, sums binary").collect()
    shared.destroy()
    found = {k: np.zeros(topics.shape) for k, topics in models.items()}
    for r in rows:
        found[r["k"]][:, r["topic"]] = np.frombuffer(r["sums"])
    return {k: (1 - rate) * topics + rate * (found[k] * near[k][:vocab_size] + 1.0 / k) for k, topics in models.items()}


def _site_bounds(sites: DataFrame, models: dict[int, np.ndarray], vocab_size: int) -> dict[int, float]:
    """The sum of all sites' bounds under each model."""
    shared = sites.sparkSession.sparkContext.broadcast({k: _term_weights(topics) for k, topics in models.items()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = TaskContext.get().partitionId(), dict.fromkeys(shared.value, 0.0)
        for batch in batches:
            for terms, counts in _tiles(batch, vocab_size):
                for k, weights in shared.value.items():
                    mine = weights[terms]
                    sums[k] += float(_update(mine, counts, 1.0 / k, infer(mine, counts, 1.0 / k))[0].sum())
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([part] * len(sums), pa.int32()),
                                          pa.array(list(sums.values()), pa.float64())], names=["k", "part", "bound"])

    ordered = F.array_sort(F.collect_list(F.struct("part", "bound")))
    rows = sites.mapInArrow(add_up, "k int, part int, bound double").groupBy("k").agg(
        F.aggregate(ordered, F.lit(0.0), lambda total, p: total + p["bound"]).alias("bound")).collect()
    shared.destroy()
    return {r["k"]: r["bound"] for r in rows}


def log_perplexities(sites: DataFrame, ks: Sequence[int], vocab_size: int, seed: int, passes: int) -> dict[int, float]:
    """The negative bound per token of a fitted model for each k of at least 2.

    ``sites`` has one row per site with its ascending ``indices`` and their
    counts, ``values``. It is read once in each pass, so persist it.
    """
    tokens = sites.agg(F.sum(F.aggregate("values", F.lit(0.0), lambda total, v: total + v))).first()[0]
    if not ks or not tokens:
        return dict.fromkeys(ks, float("nan"))
    models = {k: np.random.default_rng([seed, k]).gamma(100.0, 0.01, (vocab_size, k)) for k in ks}
    for n in range(1, passes + 1):
        models = _next_topics(sites, models, vocab_size, (1.0 + n) ** -0.51)
    bounds = _site_bounds(sites, models, vocab_size)
    for k, topics in models.items():
        prior = 1.0 / k
        bounds[k] += float(((prior - topics) * _mean_logs(topics) + log_gamma_and_slope(topics)[0]).sum()
                           - log_gamma_and_slope(topics.sum(axis=0))[0].sum()
                           + k * (math.lgamma(prior * vocab_size) - vocab_size * math.lgamma(prior)))
    return {k: -bounds[k] / tokens for k in ks}
