"""Most similar sites by cosine similarity of their unit TF-IDF vectors.

Exact top-k over all pairs without materialising the pairs: sites are dealt
into blocks, each stored as one row. Every two blocks meet in one task, which
reads them where they are stored, so no vector is copied for each partner. Each
task emits only the k best partners of each of its sites. A final top-k per site
merges the blocks. Blocks are bounded, whatever the number of sites, and
zero-similarity partners are available to fill a site's k rows, which a join on
shared terms could not provide.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.memory import release_memory
from sitelens.operators.features import top_by
from sitelens.session import checkpointed

OUT_SCHEMA = "site string, other string, similarity double"


# Sites in a block, on average. Small inputs get smaller blocks, so that there
# are pairs of blocks for every core.
BLOCK_SIZE = 2048
SMALL_BLOCK = 256

# Term columns multiplied at once inside a block task; with 2048 sites a side
# the two dense slices take 2 × 2048 × 2048 × 8 bytes = 64 MiB, whatever the
# vocabulary size.
COLUMN_CHUNK = 2048


def _coordinates(rows: pd.DataFrame, columns: np.ndarray):
    """Row numbers, column positions (in ``columns``) and values of the
    sparse rows, as flat arrays."""
    lengths = np.array([len(i) for i in rows["indices"]], dtype=np.int64)
    if lengths.sum() == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0)
    indices = np.concatenate([np.asarray(i, dtype=np.int64) for i in rows["indices"]])
    values = np.concatenate([np.asarray(v, dtype=np.float64) for v in rows["values"]])
    return np.repeat(np.arange(len(rows)), lengths), np.searchsorted(columns, indices), values


def _dot_products(left: pd.DataFrame, right: pd.DataFrame, chunk: int = COLUMN_CHUNK) -> np.ndarray:
    """left × right dot products of sparse rows, one slice of term columns at a time."""
    columns = np.unique(np.concatenate(
        [np.asarray(i, dtype=np.int64) for i in list(left["indices"]) + list(right["indices"])]))
    lr, lc, lv = _coordinates(left, columns)
    rr, rc, rv = _coordinates(right, columns)
    sims = np.zeros((len(left), len(right)))
    for start in range(0, len(columns), chunk):
        width = min(chunk, len(columns) - start)
        dense_l = np.zeros((len(left), width))
        dense_r = np.zeros((len(right), width))
        in_l = (lc >= start) & (lc < start + width)
        in_r = (rc >= start) & (rc < start + width)
        dense_l[lr[in_l], lc[in_l] - start] = lv[in_l]
        dense_r[rr[in_r], rc[in_r] - start] = rv[in_r]
        sims += dense_l @ dense_r.T
    return sims


def _nearest(sims: np.ndarray, sites: np.ndarray, others: np.ndarray, k: int) -> pa.RecordBatch:
    """The k most similar ``others`` of each of ``sites``, never the site itself."""
    found: dict[str, list] = {"site": [], "other": [], "similarity": []}
    for site, row in zip(sites, sims):
        keep = others != site
        names, values = others[keep], row[keep]
        if len(values) > k:  # only the best and their ties are put in order
            best = values >= np.partition(values, len(values) - k)[len(values) - k]
            names, values = names[best], values[best]
        order = np.lexsort((names, -values))[:k]
        found["site"].extend([site] * len(order))
        found["other"].extend(names[order])
        found["similarity"].extend(values[order])
    return pa.RecordBatch.from_arrays([pa.array(found["site"], pa.string()), pa.array(found["other"], pa.string()),
                                       pa.array(found["similarity"], pa.float64())], names=list(found))


def _block_rows(block: pa.ListScalar) -> pd.DataFrame:
    """The sites and sparse vectors of one stored block."""
    rows = block.values
    return pd.DataFrame({name: rows.field(name).to_pandas() for name in ("site", "indices", "values")})


def _block_top(k: int):
    def run(batches):
        for batch in batches:
            for same, first, second in zip(*(batch.column(c) for c in ("same", "first", "second"))):
                left, right = _block_rows(first), _block_rows(second)
                sims = _dot_products(left, right)
                sites, others = left["site"].to_numpy(), right["site"].to_numpy()
                yield _nearest(sims, sites, others, k)
                if not same.as_py():
                    yield _nearest(sims.T, others, sites, k)
        release_memory()

    return run


def site_similarity(vectors: DataFrame, k: int = 5, block_size: int | None = None) -> DataFrame:
    """site, position, other, similarity for every site with a non-zero vector.

    ``vectors`` has site, indices, values (unit length or zero). Other
    non-zero sites are ordered by descending similarity, ties by ascending
    site; zero-similarity partners fill the k rows only when needed.
    """
    nonzero = checkpointed(vectors.where(F.size("indices") > 0).select("site", "indices", "values"))
    count = nonzero.count()
    if block_size is None:
        for_each_core = math.ceil(math.sqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism))
        block_size = min(BLOCK_SIZE, max(SMALL_BLOCK, math.ceil(count / for_each_core)))
    blocks = max(1, math.ceil(count / block_size))
    block = F.pmod(F.xxhash64("site"), F.lit(blocks)).cast("int")
    stored = checkpointed(nonzero.groupBy(block.alias("block")).agg(F.collect_list(F.struct("site", "indices", "values")).alias("rows"))
                          .repartitionById(blocks, "block"))
    first = stored.select(F.col("block").alias("low"), F.col("rows").alias("first"))
    second = stored.select(F.col("block").alias("high"), F.col("rows").alias("second"))
    # Both sides are read from storage by each task; the hint keeps either from being sent to all tasks whole.
    paired = first.join(second.hint("shuffle_replicate_nl"), F.col("low") <= F.col("high"))
    pairs = paired.select((F.col("low") == F.col("high")).alias("same"), "first", "second").mapInArrow(_block_top(k), OUT_SCHEMA)
    top = top_by(pairs, "site", k, F.col("similarity").desc(), F.col("other"))
    return top.select("site", F.col("position").cast("int"), "other", "similarity")
