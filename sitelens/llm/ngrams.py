"""Groups documents whose sets of word n-grams are nearly equal.

The documents' n-gram sets form a sparse matrix, one row each. The overlap of
two documents is an entry of the product of that matrix with its transpose,
and most entries are far below what their sizes call for. So the columns are
cut into blocks of a few n-grams: two sets that are similar enough differ in so
few n-grams that some blocks must be equal in both. Documents connected by
equal blocks form a group, which is split by rare n-grams if it is large, and
only rows of one group are multiplied: in tiles
of bounded size, each in one task, which reports how its rows hang together
rather than every pair. Rows that hang together already are not multiplied again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common import free_name, release_memory, stored, text_function
from sitelens.llm.graphs import components, scattered, with_least

#: N-grams in a block of the largest set of its size class, and how often a pair that is
#: just similar enough may share none of its blocks. More similar pairs do so far more rarely.
BLOCK = 7
MISSED = 2e-7
CLASS_RATIO = 1.5

#: Rows and n-grams on either side of a tile, on average.
TILE_ROWS = 1000
TILE_NGRAMS = 1_000_000
#: Bits of the map that keeps texts without candidates from being moved: 16 MB at most.
ID_BITS = 2 ** 27
#: N-grams in fewer rows of a tile than this are counted pair by pair, others by matrix product.
DENSE = 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``n`` words.

    Words lie between white space, with A to Z in lower case. Fewer than ``n``
    words make one run; no words, or a null text, make none.
    """
    words = [t.as_buffer().to_pybytes().translate(_LOWER).split() if t.is_valid else [] for t in texts]
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = [w for of_text in words for w in of_text]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    sets, at = [], 0
    for of_text in words:
        own = hashes[at:at + len(of_text)]
        at += len(of_text)
        size = min(n, len(own))
        runs = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            runs = runs * _A + _mix(own[i:i + len(runs)])
        sets.append(np.unique(_mix(runs)))
    return sets


def _size_class(size: int) -> int:
    return int(np.ceil(np.log(size) / np.log(CLASS_RATIO) - 1e-9))


def blocks_needed(similarity: float) -> int:
    """How many blocks of each set must be compared to miss at most ``MISSED`` of the similar pairs."""
    differing = 2 * (1 - similarity) / (1 + similarity)  # n-grams in one set only, as a share of a set
    return int(np.ceil(np.log(MISSED) / np.log(1 - np.exp(-BLOCK * differing))))


def block_keys(ngrams: np.ndarray, similarity: float) -> np.ndarray:
    """Hashes of whole blocks of a set, in its size class and, near its upper end, in the next one."""
    size = len(ngrams)
    percent = round(similarity * 100)  # whole percents, as for links: 0.8 / (1 - 0.8) is more than 4
    if size * (100 - percent) < percent:  # one n-gram more or less is already too much
        return np.empty(0, np.uint64)
    keys = []
    needed = blocks_needed(similarity)
    first = _size_class(size)
    for c in range(first, _size_class(int(size / similarity)) + 1):
        blocks = max(2, int(np.ceil(CLASS_RATIO ** c / BLOCK)) + 1)
        for deal in range(-(-needed // blocks)):
            salt = _mix(np.array([(c << 20) + deal + 1], np.uint64))
            dealt = _mix(ngrams + salt)
            block = (dealt >> np.uint64(33)) % np.uint64(blocks)
            used = min(blocks, needed - deal * blocks)
            chosen = block < used
            total = np.zeros(used, np.uint64)
            np.add.at(total, block[chosen].astype(np.int64), dealt[chosen])
            filled = np.flatnonzero(total)
            keys.append(_mix(total[filled] + _mix(filled.astype(np.uint64) + salt)))
    return np.concatenate(keys)


_ROW = "struct<n:bigint,low:bigint,high:bigint,blocks:array<bigint>,near:array<bigint>>"


def _lists(values: np.ndarray, rows: np.ndarray, count: int) -> pa.Array:
    """``values`` as one list for each of ``count`` rows; ``rows`` says in ascending order where each belongs."""
    ends = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def ngram_rows(text: Column | str, n: int, similarity: float) -> Column:
    """Size, 128-bit digest and block hashes of each text's n-gram set.

    Of the texts that are handled together, only the one with the smallest
    ``low`` lists a certain block in ``blocks``. The others list that text's ``low`` in
    ``near``. A block that very many texts share thus leaves each batch once.
    """
    def make():
        def of_batch(texts: pa.Array) -> pa.Array:
            sizes, low, high, keys = [], [], [], []
            for at in range(0, len(texts), 500):
                for s in ngram_sets(texts[at:at + 500], n):
                    sizes.append(len(s))
                    low.append(s.sum(dtype=np.uint64))
                    high.append(_mix(s + _A).sum(dtype=np.uint64))
                    keys.append(block_keys(s, similarity))
            count, low = len(sizes), np.array(low, np.uint64)
            rows, blocks = np.repeat(np.arange(count), [len(k) for k in keys]), np.concatenate([*keys, np.empty(0, np.uint64)])
            by_low = np.argsort(low[rows].view(np.int64), kind="stable")
            rows, blocks = rows[by_low], blocks[by_low]
            _, first, same = np.unique(blocks, return_index=True, return_inverse=True)
            holder = rows[first[same]]
            others = holder != rows
            pairs = np.unique(np.stack([rows[others], holder[others]]), axis=1)
            own = np.flatnonzero(~others)
            own = own[np.argsort(rows[own], kind="stable")]
            pairs = pairs[:, low[pairs[0]] != low[pairs[1]]]
            return pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(low.view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                 _lists(blocks[own], rows[own], count), _lists(low[pairs[1]], pairs[0], count)],
                ["n", "low", "high", "blocks", "near"])

        return of_batch

    return text_function(_ROW, make)(text)


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The product of the sets' incidence matrix with its transpose: how many n-grams each two sets share."""
    size = len(sets)
    rows = np.repeat(np.arange(size), [len(s) for s in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams, kind="stable")
    rows, ngrams = rows[order], ngrams[order]
    column = np.cumsum(np.concatenate([[0], ngrams[1:] != ngrams[:-1]]))
    held_by = np.bincount(column)[column]
    shared = np.zeros((size, size))
    thin = (held_by > 1) & (held_by < DENSE)
    r, c = rows[thin], column[thin]
    for step in range(1, DENSE):
        same = np.flatnonzero(c[step:] == c[:-step])
        if not len(same):
            break
        shared += np.bincount(r[same] * size + r[same + step], minlength=size * size).reshape(size, size)
    shared += shared.T
    dense = held_by >= DENSE
    r, (_, c) = rows[dense], np.unique(column[dense], return_inverse=True)
    for first in range(0, int(c.max(initial=-1)) + 1, 4096):
        at = slice(*np.searchsorted(c, [first, first + 4096]))
        block = np.zeros((size, 4096), np.float32)
        block[r[at], c[at] - first] = 1
        shared += block @ block.T
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    linked = overlap_counts(sets) * (100 + percent) >= percent * (sizes[:, None] + sizes)
    reached = np.arange(len(sets))
    while True:
        further = np.where(linked, reached, len(sets)).min(axis=1)
        if (further == reached).all():
            return reached
        reached = further


def tile_links(tiles: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the rows of each tile as all its similar pairs do.

    Takes rows ``component``, ``i``, ``j`` (the tile), ``id`` and ``text``.
    """
    percent = round(similarity * 100)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch[at:at + 500]
                    keys = zip(*(part.column(c).to_pylist() for c in ("component", "i", "j")))
                    yield from zip(keys, part.column("id").to_pylist(), ngram_sets(part.column("text"), n))

        for _, tile in groupby(rows(), key=lambda row: row[0]):
            _, ids, sets = zip(*tile)
            order = scattered(np.array(ids, np.int64))
            ids, sets = [ids[k] for k in order], [sets[k] for k in order]
            reached = linked_rows(sets, percent)
            at = np.flatnonzero(reached != np.arange(len(ids)))
            if len(at):
                yield pa.RecordBatch.from_pydict({"a": pa.array([ids[k] for k in at], pa.int64()),
                                                  "b": pa.array([ids[reached[k]] for k in at], pa.int64())})
            del tile, sets, reached
        release_memory()

    tile = ["component", "i", "j"]
    return (tiles.select(*tile, "id", "text").repartition(*tile).sortWithinPartitions(*tile)
            .mapInArrow(link, "a long, b long"))


def _dealt(rows: DataFrame, parts: str, own: str) -> DataFrame:
    """``rows`` with the number of tile-sized parts of their ``component`` and the part that each is in."""
    needed = F.ceil(F.greatest(F.count(F.lit(1)) / TILE_ROWS, F.sum("n") / TILE_NGRAMS)).cast("int")
    return rows.join(rows.groupBy("component").agg(needed.alias(parts)), "component").withColumn(
        own, F.pmod(F.xxhash64("id", F.lit(own)), F.col(parts)).cast("int"))


def _ngram_lists(text: Column | str, n: int) -> Column:
    """Each text's set of n-grams as a list of hashes."""
    def make():
        def of_batch(texts: pa.Array) -> pa.Array:
            lists = [s.view(np.int64) for at in range(0, len(texts), 500) for s in ngram_sets(texts[at:at + 500], n)]
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*lists, np.empty(0, np.int64)])))

        return of_batch

    return text_function("array<bigint>", make)(text)


def _split_groups(grouped: DataFrame, texts: DataFrame, n: int, similarity: float) -> DataFrame:
    """Groups of more than one tile, split so that no two similar sets come apart.

    Short or common blocks chain unrelated sets together, the more so the more
    texts there are. So large groups are formed anew from rare n-grams: with all
    n-grams in one order, rarest first, two similar sets share one among the
    first few of each. These are as many as a set may lack, and one more.
    """
    percent = round(similarity * 100)
    large = grouped.where("parts > 1").select("id", "n")
    if large.isEmpty():
        return grouped
    lists = stored(_with_texts(large, texts).select("id", "n", _ngram_lists("text", n).alias("ngrams")), "ngrams")
    held = lists.select("id", "n", F.explode("ngrams").alias("ngram"))
    # N-grams of one set only come first in its order, but lead nowhere.
    common = held.groupBy("ngram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = held.join(common, "ngram").groupBy("id", "n").agg(
        F.array_sort(F.collect_set(F.struct("sets", "ngram"))).alias("shared"))
    first = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.size("shared"))
    rare = ordered.select(F.col("id").alias("a"), F.explode(F.slice("shared", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))).alias("s"))
    near = rare.select("a", F.min("a").over(Window.partitionBy("s.ngram").orderBy("a")).alias("b")).where("a <> b")
    split = _dealt(large.join(components(near), "id"), "parts", "own")
    return stored(grouped.where("parts = 1").unionByName(split), "candidate-groups")


def _first_tiles(grouped: DataFrame) -> DataFrame:
    """Every part of a group in a tile with the group's first part, so most rows are read once."""
    tiles = F.when(F.col("own") == 0, F.sequence(F.least(F.lit(1), F.col("parts") - 1), F.col("parts") - 1)
                   ).otherwise(F.array("own"))
    return grouped.select("id", "component", F.lit(0).alias("i"), F.explode(tiles).alias("j"))


def _remaining_tiles(grouped: DataFrame, found: DataFrame) -> DataFrame:
    """Tiles for the rows that the first tiles have not linked to most of their group.

    Each such row meets every row of its group. Two rows that hang together
    already need not meet.
    """
    named = (grouped.where("parts > 1").join(found.withColumnRenamed("component", "linked"), "id", "left")
             .withColumn("linked", F.coalesce("linked", "id")))
    sizes = named.groupBy("component", "linked").agg(F.count(F.lit(1)).alias("size"))
    most = sizes.groupBy("component").agg(F.max_by("linked", F.struct("size", "linked")).alias("most"))
    named = named.join(most, "component")
    apart = _dealt(named.where("linked <> most"), "rest_parts", "rest_own").select("id", "component", "rest_parts", "rest_own")
    groups = apart.select("component", "rest_parts").distinct()
    across = named.join(groups, "component").select(
        "id", "component", F.explode(F.sequence(F.lit(0), F.col("rest_parts") - 1)).alias("i"), F.col("own").alias("j"))
    along = apart.join(grouped.select("component", "parts").distinct(), "component").select(
        "id", "component", F.col("rest_own").alias("i"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"))
    return across.unionByName(along).distinct()


def _perhaps_in(rows: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``, which is false only where ``key`` is no ``id`` of ``ids``.

    Every task gets a bitmap of the hashed ids. Its size is fixed. With more
    ids than it has room for, more rows are true in vain.
    """
    def place(column: str) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(ID_BITS)) + 1
        return F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)

    bucket, bit = place("id")
    found, bits = free_name(rows, "bucket"), free_name(rows, "bits")
    held = ids.groupBy(bucket.alias(found)).agg(F.bitmap_construct_agg(bit).alias(bits))
    bucket, bit = place(key)
    byte = F.conv(F.hex(F.substring(bits, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return rows.withColumn(found, bucket).join(F.broadcast(held), found, "left").withColumn(
        name, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop(found, bits)


def _with_texts(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """``tiles`` with the text of each ``id``; texts that no tile needs mostly stay where they are."""
    return tiles.join(_perhaps_in(texts, tiles, "id", "wanted").where("wanted").select("id", "text"), "id")


def without(documents: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` whose integer ``key`` is no ``id`` of ``ids``; a null key is none.

    Only documents that may have to go are moved to where their ids lie.
    ``ids`` is read twice, so it should be stored.
    """
    perhaps = free_name(documents, "perhaps")
    marked = _perhaps_in(documents, ids, key, perhaps)
    doubtful = marked.where(perhaps).join(ids.select(F.col("id").alias(key)), key, "left_anti")
    return marked.where(~F.col(perhaps)).unionByName(doubtful).select(*documents.columns)


def ngram_groups(documents: DataFrame, rows: DataFrame, candidates: DataFrame, n: int, similarity: float, key: str) -> DataFrame:
    """The groups of linked documents, given pairs that may be similar.

    ``rows`` has ``id``, ``n``, ``low`` and ``high`` (size and digest of the
    n-gram set) for each document, and ``candidates`` pairs ``a``, ``b`` of
    ``low``. Links are decided on whole sets: every two similar sets that
    candidates connect, directly or not, end in one group.
    """
    # Two sets with one ``low`` would only share a group of candidates.
    near = components(candidates, hashes=True)

    # Equal sets are one row from here on, under their smallest key.
    classes = rows.where("n > 0").groupBy("n", "low", "high").agg(F.min("id").alias("first"))
    texts = documents.select(F.col(key).alias("id"), "text")
    grouped = classes.join(near.withColumnRenamed("id", "low"), "low").select(F.col("first").alias("id"), "component", "n")
    grouped = _split_groups(stored(_dealt(grouped, "parts", "own"), "candidate-groups"), texts, n, similarity)
    # Links are stored before they are joined, so that no task needs two Python workers.
    links = stored(tile_links(_with_texts(_first_tiles(grouped), texts), n, similarity), "links")
    found = stored(components(links), "linked")
    rest = stored(_remaining_tiles(grouped, found), "remaining-tiles")
    if not rest.isEmpty():
        more = stored(tile_links(_with_texts(rest, texts), n, similarity), "links")
        found = components(more.unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    named = classes.join(with_least(found).withColumnRenamed("id", "first"), "first", "left").select(
        "n", "low", "high", F.coalesce("component", "first").alias("component"))
    return rows.select("id", "n", "low", "high").join(named, ["n", "low", "high"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def similar_groups(documents: DataFrame, n: int = 4, similarity: float = 0.85, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked when the overlap of their sets of ``n`` words is
    at least ``similarity`` of their union. ``component_id`` is the smallest
    key that a document reaches over links, its own included. Documents without
    words have no n-grams and no links. Rows that repeat a key are kept.

    ``key`` is an integer column. Equal sets are compared once. Large groups of
    candidates are split by rare n-grams. The rows of a group that stays large are first compared with each other in parts of ``TILE_ROWS``
    and with one part of the group. Only rows that this leaves apart from most
    of the group are compared with all of it.
    """
    rows = stored(documents.select(F.col(key).alias("id"), ngram_rows("text", n, similarity).alias("r"))
                  .select("id", "r.*"), "ngram-rows")
    # Sets go by their digest here, so equal ones are one node without being brought together.
    held = rows.select(F.col("low").alias("a"), F.explode("blocks").alias("block"))
    shared = held.select("a", F.min("a").over(Window.partitionBy("block").orderBy("a")).alias("b")).where("a <> b")
    near = rows.select(F.col("low").alias("a"), F.explode("near").alias("b"))
    return ngram_groups(documents, rows, shared.unionByName(near), n, similarity, key)
