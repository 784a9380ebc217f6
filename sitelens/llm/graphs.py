"""Connected parts of a graph that is too large for one machine.

Each task joins the links that it holds into parts and names each part by one
of its nodes. The names that a node got in different tasks belong together. So
they are the nodes and links of a new, smaller graph, and so on until every
node has one name. A task reports a node once. Even a node that is linked with
all others is therefore a row for each task and never more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import stored

#: Links that a task joins at once where a graph has shrunk.
LINKS = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def scattered(nodes: np.ndarray) -> np.ndarray:
    """The order in which nodes are preferred as names, where their numbers themselves follow some order."""
    return np.argsort(nodes.view(np.uint64) * _ODD, kind="stable")


def joined(a: np.ndarray, b: np.ndarray, hashes: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the links ``a``-``b`` in order, and for each the node that names its part.

    That is the smallest one if nodes are ``hashes``, else the first of
    :func:`scattered` ones. A chain of neighbouring numbers would otherwise
    lose only one name at a time.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.arange(len(nodes)) if hashes else scattered(nodes)
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    a, b = rank[ends[:len(a)]], rank[ends[len(a):]]
    name = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(name[a], name[b]), np.maximum(name[a], name[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(name, high[apart], low[apart])
        while (name[name] < name).any():
            name = name[name]
    return nodes, nodes[order[name[rank]]]


def _held(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    columns = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    a, b = zip(*columns) if columns else ([], [])
    return np.concatenate([np.empty(0, np.int64), *a]), np.concatenate([np.empty(0, np.int64), *b])


def _batches(size: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, size, 100_000):
        yield pa.RecordBatch.from_pydict({name: pa.array(column[at:at + 100_000]) for name, column in columns.items()})


def _named(nodes: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of parts with several nodes, and their names."""
    several = np.isin(names, names[names != nodes])
    return nodes[several], names[several]


def components(links: DataFrame, hashes: bool = False) -> DataFrame:
    """The connected part of each node in ``links`` (integers ``a`` and ``b``), as ``id`` and ``component``.

    ``component`` is one of the part's nodes, not always the smallest. Nodes
    that are only linked with themselves are left out. Links may repeat, but
    not be null.

    ``hashes`` says that nodes are numbered at random. Fewer steps are needed
    when links lead to the smallest node around, or to the first
    :func:`scattered` one without ``hashes``.
    """
    def join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, names = _named(*joined(*_held(batches), hashes))
        yield from _batches(len(nodes), node=nodes, name=names)

    def join_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One name for each node, all of whose names lie here, and the names that this joins as nodes of the next graph."""
        nodes, names = _held(batches)
        order = np.argsort(nodes, kind="stable")
        nodes, names = nodes[order], names[order]
        distinct, first = np.unique(nodes, return_index=True)
        old, new = joined(names, np.repeat(names[first], np.diff(np.append(first, len(nodes)))), hashes)
        yield from _batches(len(distinct), node=distinct, name=new[np.searchsorted(old, names[first])],
                            further=np.zeros(len(distinct), bool))
        old, new = _named(old, new)
        yield from _batches(len(old), node=old, name=new, further=np.ones(len(old), bool))

    links, levels, left = links.select(F.col("a").cast("long"), F.col("b").cast("long")), [], None
    while left != 0:
        names = links.mapInArrow(join_links, "node long, name long").repartition("node")
        levels.append(stored(names.mapInArrow(join_names, "node long, name long, further boolean"), "parts"))
        links = levels[-1].where("further").select("node", "name")
        left = links.count()
        links = links.coalesce(1 + left // LINKS)
    named = levels.pop().where("not further").select(F.col("node").alias("id"), F.col("name").alias("component"))
    while levels:
        later = named.withColumnsRenamed({"id": "name", "component": "later"})
        named = levels.pop().where("not further").join(later, "name", "left").select(
            F.col("node").alias("id"), F.coalesce("later", "name").alias("component"))
    return named


def with_least(parts: DataFrame) -> DataFrame:
    """``parts`` (``id``, ``component``) with the smallest ``id`` of each as ``component``."""
    least = parts.groupBy("component").agg(F.min("id").alias("least"))
    return parts.join(least, "component").select("id", F.col("least").alias("component"))
