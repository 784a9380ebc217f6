"""Near copies by MinHash signatures from two permutations.

The first permutation scatters a text's n-grams over a ring of cells. The
second one gives each cell a rank. A signature has the smallest rank that the
n-grams meet, once for each shift of the ring by one more cell. So the ranks of
neighbouring cells serve as all coordinates, and one look into a table gives
all of them for an n-gram. Runs of coordinates are bands; texts that share a
band are compared by their whole n-gram sets.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import stored, text_function
from sitelens.llm.ngrams import ngram_groups, ngram_sets

#: Cells of the ring: a power of two. Larger sets than this share cells, which only adds candidates.
CELLS = 1 << 20
#: A pair that is just 0.8 similar shares none of 32 bands of 4 with a chance of 5 in 100 million.
BANDS, BAND = 32, 4

_ODD = np.uint64(0xD1342543DE82EF95)


@cache
def ranks(coordinates: int) -> np.ndarray:
    """Row ``c`` has the ranks of cell ``c`` under each of the shifts."""
    ring = np.random.default_rng(12).permutation(CELLS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(ring, ring[:coordinates - 1]), coordinates)


def signature(ngrams: np.ndarray, coordinates: int) -> np.ndarray:
    """The MinHash coordinates of a set of 64-bit hashes that is not empty."""
    cells = ((ngrams * _ODD) >> np.uint64(44)).astype(np.int64)
    table = ranks(coordinates)
    found = table[cells[:4096]].min(axis=0)
    for at in range(4096, len(cells), 4096):
        np.minimum(found, table[cells[at:at + 4096]].min(axis=0), out=found)
    return found


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each signature's bands, different for each place."""
    parts = signatures.reshape(len(signatures), bands, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        keys = (keys ^ parts[:, :, k]) * _ODD
        keys ^= keys >> np.uint64(32)
    return keys * _ODD


def minhash_rows(text: Column | str, n: int, bands: int, band: int) -> Column:
    """``n``, ``low`` and ``high`` (size and 128-bit digest) of each text's n-gram set, and its ``bands``.

    Of the texts that are handled together, only the one with the smallest
    ``low`` lists a certain band in ``bands``. The others have that text's
    ``low`` in ``near``, so a band that very many texts share leaves each batch once.
    """
    def make():
        def of_batch(texts: pa.Array) -> pa.Array:
            sizes, low, high, signatures = [], [], [], []
            for at in range(0, len(texts), 500):
                for s in ngram_sets(texts[at:at + 500], n):
                    sizes.append(len(s))
                    low.append(s.sum(dtype=np.uint64))
                    high.append((s * _ODD ^ (s >> np.uint64(29))).sum(dtype=np.uint64))
                    if len(s):
                        signatures.append(signature(s, bands * band))
            return _row_structs(*(np.array(x, np.uint64).view(np.int64) for x in (sizes, low, high)),
                                band_keys(np.array(signatures, np.uint32).reshape(-1, bands * band), bands))

        return of_batch

    return text_function("struct<n:bigint,low:bigint,high:bigint,bands:array<bigint>,near:array<bigint>>", make)(text)


def _row_structs(sizes: np.ndarray, low: np.ndarray, high: np.ndarray, keys: np.ndarray) -> pa.Array:
    rows = np.repeat(np.flatnonzero(sizes), keys.shape[1])
    keys = keys.ravel().view(np.int64)
    by_low = np.argsort(low[rows], kind="stable")
    _, first, same = np.unique(keys[by_low], return_index=True, return_inverse=True)
    holder = np.empty(len(rows), np.int64)
    holder[by_low] = rows[by_low][first[same]]
    own = holder == rows
    pairs = np.unique(np.stack([rows[~own], holder[~own]]), axis=1)
    pairs = pairs[:, low[pairs[0]] != low[pairs[1]]]

    def lists(values: np.ndarray, of_rows: np.ndarray) -> pa.Array:
        ends = np.searchsorted(of_rows, np.arange(len(sizes) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(low), pa.array(high), lists(keys[own], rows[own]),
                                       lists(low[pairs[1]], pairs[0])], ["n", "low", "high", "bands", "near"])


def near_copies(documents: DataFrame, n: int = 5, similarity: float = 0.8, bands: int = BANDS, band: int = BAND,
                key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Two documents are linked when the overlap of their sets of ``n`` words is
    at least ``similarity`` of their union. This is decided on whole sets, for
    all texts that shared bands connect. ``component_id`` is the smallest
    integer ``key`` that a document reaches over links, its own included, and
    ``kept`` says that it is the document itself.

    Texts with fewer than ``n`` words have one n-gram of all words. Null texts
    and those without words have none and no links. Rows that repeat a document
    are kept and treated alike. Use more ``bands`` for a lower ``similarity``.
    """
    rows = stored(documents.select(F.col(key).alias("id"), minhash_rows("text", n, bands, band).alias("r"))
                  .select("id", "r.*"), "minhash-rows")
    held = rows.select("low", F.explode("bands").alias("band"))
    # A band's smallest set is found before the shuffle in each task, and then goes to its other holders.
    least = held.groupBy("band").agg(F.min("low").alias("b"), F.max("low").alias("most")).where("b < most")
    shared = held.join(least.select("band", "b"), "band").where("low <> b").select(F.col("low").alias("a"), "b")
    near = rows.select(F.col("low").alias("a"), F.explode("near").alias("b"))
    return ngram_groups(documents, rows, shared.unionByName(near), n, similarity, key).withColumn(
        "kept", F.col(key) == F.col("component_id"))
