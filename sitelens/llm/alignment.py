"""Which tokens of two tokenizers cover the same text.

Both token sequences of a text end at certain bytes. Merging the two lists of
ends shows which tokens overlap. The merge is a path through a grid of both
lists. Binary searches on equally spaced diagonals of the grid cut the path
into pieces of equal work, which are then walked side by side. Where both lists
end a token at the same byte, a group of tokens is complete; groups that lie
across pieces are put together from the running number of such ends.

How often two tokens overlap anywhere is counted over all documents. Each task
first counts its own part of the texts, so one row for each token pair and part
is moved, and the totals return to the part that asked for them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common import stored
from sitelens.llm.pieces import PieceTokens, by_bytes
from sitelens.llm.tokens import read_tokenizer

#: Steps of a piece of the merge, and the bytes of text whose pairs are counted together.
WORK = 256
PART_BYTES = 8_000_000
#: Bytes of text that are merged at once, and the pieces that a worker remembers.
MERGE_BYTES = 2_000_000
REMEMBERED = 400_000
_B_BITS = 20

PART_ROW = ("part long, doc long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "links binary, place int, pair long, count long")


def merge_path(a_ends: np.ndarray, b_ends: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """The index pairs of all overlapping tokens, in order, from the ascending ends of both token lists.

    Both lists cover the same bytes and no token is empty. Each piece of the
    path has ``work`` steps and needs nothing of the others.
    """
    total = len(a_ends) + len(b_ends)
    if not total:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    diagonal = np.arange(0, total, work)
    low, high = np.maximum(diagonal - len(b_ends), 0), np.minimum(diagonal, len(a_ends))
    while (low < high).any():  # how many of the first ends are from list A; A goes first at ties
        middle = (low + high) // 2
        later = a_ends[np.minimum(middle, len(a_ends) - 1)] > b_ends[np.clip(diagonal - 1 - middle, 0, len(b_ends) - 1)]
        searched = low < high
        low, high = np.where(searched & ~later, middle + 1, low), np.where(searched & later, middle, high)
    a, b = low, diagonal - low
    a_ends, b_ends = np.append(a_ends, np.iinfo(np.int64).max), np.append(b_ends, np.iinfo(np.int64).max)
    a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    path_a, path_b = np.empty((work, len(a)), np.int64), np.empty((work, len(a)), np.int64)
    overlap = np.empty((work, len(a)), bool)
    for step in range(work):
        path_a[step], path_b[step] = a, b
        a_end, b_end = a_ends[a], b_ends[b]
        overlap[step] = (a_starts[a] < b_end) & (b_starts[b] < a_end)
        from_a = a_end <= b_end
        a, b = np.minimum(a + from_a, len(a_ends) - 1), np.minimum(b + ~from_a, len(b_ends) - 1)
    overlap[(diagonal + np.arange(work)[:, None]) >= total] = False
    overlap = overlap.T
    return path_a.T[overlap], path_b.T[overlap]


def _decimal_table(size: int) -> np.ndarray:
    """The decimal digits of 0 to ``size`` - 1 as rows of bytes, with zeros before them."""
    width = len(str(size - 1))
    digits = np.arange(size)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    return np.where((digits > 0) | (np.arange(width) == width - 1), digits % 10 + ord("0"), 0).astype(np.uint8)


def group_texts(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, table: np.ndarray) -> np.ndarray:
    """All groups as ``a1,a2|b1;``: a row of bytes for each token, zeros among them."""
    a_last, b_last = np.append(a_group[1:] != a_group[:-1], True), np.append(b_group[1:] != b_group[:-1], True)
    rows = np.empty((len(a) + len(b), table.shape[1] + 1), np.uint8)
    a_at = np.arange(len(a)) + np.searchsorted(b_group, a_group)
    b_at = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
    rows[a_at, :-1], rows[a_at, -1] = table[a], np.where(a_last, ord("|"), ord(","))
    rows[b_at, :-1], rows[b_at, -1] = table[b], np.where(b_last, ord(";"), ord(","))
    return rows


class TokenPairs(NamedTuple):
    """Two tokenizers: the ids of both for known pieces, the bytes of each token, and ids in decimal."""

    pieces: PieceTokens
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    decimals: np.ndarray


_encoders: dict = {}


def _token_pairs(a_definition: str, b_model: bytes) -> TokenPairs:
    """This worker's pair of tokenizers, made at the first call."""
    key = hash((a_definition, b_model))
    if key in _encoders:
        return _encoders[key]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(a_definition)
    a.encode_special_tokens = True
    a.no_truncation()
    a.no_padding()
    b = SentencePieceProcessor(model_proto=b_model)
    a_sizes = np.array([len(a.id_to_token(i)) for i in range(a.get_vocab_size())])  # a character for each byte
    b_bytes = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode()
               for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]

    def encode(pieces: list[str]) -> list[tuple]:
        # B puts a space before each text, and no token of it reaches across a line feed: both go again.
        of_a = [found.ids for found in a.encode_batch_fast(pieces, add_special_tokens=False)]
        of_b = [ids[2:] for ids in b.encode(["\n" + p for p in pieces], num_threads=1)]
        told = [b"".join(map(b_bytes.__getitem__, ids)) for ids in of_b]
        return list(zip(of_a, of_b, ([int(x != p.encode())] for x, p in zip(told, pieces))))

    _encoders.clear()
    _encoders[key] = TokenPairs(PieceTokens(encode, (np.int32, np.int32, np.int8), REMEMBERED), a_sizes,
                                np.array(list(map(len, b_bytes))), _decimal_table(max(len(a_sizes), len(b_bytes))))
    return _encoders[key]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each range of ``values`` between two ``starts``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def align(texts: pa.Array, tokenizers: TokenPairs) -> tuple[dict, np.ndarray, np.ndarray]:
    """The counts and group digest of each text, all token pairs that overlap, and where each text's start."""
    empty = pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0)
    spaced = pc.if_else(empty, "", pc.binary_join_element_wise(" ", texts, ""))
    (a, a_at), (b, b_at), (wrong, wrong_at) = tokenizers.pieces.of(spaced)
    bytes_of_a = _sums(tokenizers.a_sizes[a], a_at)
    wrong = (_sums(wrong, wrong_at) > 0) | (bytes_of_a != pc.binary_length(spaced).to_numpy())
    if wrong.any():  # these texts have no tokens
        a, b = a[np.repeat(~wrong, np.diff(a_at))], b[np.repeat(~wrong, np.diff(b_at))]
        a_at, b_at = (np.append(0, np.cumsum(np.where(wrong, 0, np.diff(at)))) for at in (a_at, b_at))
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    link_a, link_b = merge_path(a_ends, b_ends)
    # A link whose tokens end together is the last one of its group.
    closes = a_ends[link_a] == b_ends[link_b]
    group = np.cumsum(closes) - closes
    a_group, b_group = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    a_group[link_a], b_group[link_b] = group, group
    links_at = np.searchsorted(link_a, a_at)
    written = group_texts(a, b, a_group, b_group, tokenizers.decimals)
    digests = []
    for first, last in zip((a_at + b_at)[:-1].tolist(), (a_at + b_at)[1:].tolist()):
        own = written[first:last].tobytes().translate(None, b"\0")[:-1]
        digests.append(hashlib.sha256(own).hexdigest() if own else "")
    return ({"n_a": np.diff(a_at), "n_b": np.diff(b_at), "n_groups": _sums(closes, links_at),
             "n_links": np.diff(links_at), "groups_sha256": digests}, (a[link_a].astype(np.int64) << _B_BITS) | b[link_b], links_at)


def _rows(part: int, **columns) -> pa.RecordBatch:
    """A batch of ``PART_ROW`` rows of one part; columns that are not given are null."""
    size = len(next(iter(columns.values())))
    kinds = {"groups_sha256": pa.string(), "links": pa.binary(), "place": pa.int32()}
    names = [c.split()[0] for c in PART_ROW.split(", ")]
    columns["part"] = np.full(size, part)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[n], kinds.get(n, pa.int64())) if n in columns else pa.nulls(size, kinds.get(n, pa.int64()))
         for n in names], names)


def _part_rows(part: int, found: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows of one part: its distinct pairs with their counts, and its texts with the places of their pairs."""
    pairs, place, counts = np.unique(np.concatenate([pairs for _, _, pairs, _ in found]), return_inverse=True, return_counts=True)
    for at in range(0, len(pairs), 50_000):
        some = slice(at, at + 50_000)
        yield _rows(part, place=np.arange(len(pairs), dtype=np.int32)[some], pair=pairs[some], count=counts[some])
    links, done = place.astype("<u4").tobytes(), 0
    for docs, columns, own, links_at in found:
        at = ((done + links_at) * 4).tolist()
        yield _rows(part, doc=docs, links=[links[x:y] for x, y in zip(at, at[1:])], **columns)
        done += len(own)


def aligned(documents: DataFrame, byte_level: str, sentence_piece: str, key: str = "doc_id") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) lie to each other in each text.

    Both encode a space and then the text; strings of special tokens are plain
    text. For each row of ``documents``: its integer ``key``, ``n_a`` and
    ``n_b`` tokens, ``n_groups`` (runs of bytes after which a token of both
    ends), ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links
    whose id pair is the most frequent one in all documents for its B id, ties
    included), ``count_sum`` (how often the id pairs of its links are linked in
    all documents, summed over the links) and ``groups_sha256`` (of the groups
    as ``a1,a2|b1;a3|b2,b3`` in ids).

    A null or empty text has no tokens, nor has one that a tokenizer alters:
    zeros and an empty digest. Rows that repeat a document are kept and count
    as often as they occur.
    """
    spark = documents.sparkSession
    with open(sentence_piece, "rb") as file:
        models = spark.sparkContext.broadcast((read_tokenizer(byte_level), file.read()))

    def align_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _token_pairs(*models.value)
        part, found, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            docs, texts = batch.column(0), batch.column(1)
            for first, last in by_bytes(texts, MERGE_BYTES):
                columns, pairs, links_at = align(texts[first:last], tokenizers)
                found.append((docs[first:last], columns, pairs, links_at))
                size += texts[first:last].nbytes
                if size >= PART_BYTES:
                    yield from _part_rows(part, found)
                    part, found, size = part + 1, [], 0
        if found:
            yield from _part_rows(part, found)

    rows = stored(documents.select(F.col(key).cast("long").alias("doc"), "text").mapInArrow(align_parts, PART_ROW), "aligned")
    # A pair has one row for each part that holds it, so even the most frequent one has few.
    counted = stored(rows.where("pair is not null").select(
        "part", "place", "pair", F.sum("count").over(Window.partitionBy("pair")).alias("count")), "pair-counts")
    b_id = F.col("pair").bitwiseAND((1 << _B_BITS) - 1)
    most = counted.groupBy(b_id.alias("b")).agg(F.max("count").alias("most"))  # at most a row for each id of B
    answers = counted.withColumn("b", b_id).join(F.broadcast(most), "b").select(
        "part", "place", "count", (F.col("count") == F.col("most")).alias("best"))
    texts = rows.where("pair is null").select("part", "doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = best = None
        part, known = None, []
        for batch in batches:
            parts = batch.column("part").to_numpy()
            changes = np.flatnonzero(np.diff(parts)) + 1
            for first, last in zip([0, *changes], [*changes, len(batch)]):
                own = batch[int(first):int(last)]
                if parts[first] != part:
                    part, known, counts = parts[first], [], None
                asks = len(own) - own.column("place").null_count
                if asks:
                    known.append([own.column(c)[:asks] for c in ("count", "best")])
                if asks == len(own):
                    continue
                if counts is None:
                    counts = np.concatenate([k[0].to_numpy() for k in known] or [np.empty(0, np.int64)])
                    best = np.concatenate([k[1].to_numpy(zero_copy_only=False) for k in known] or [np.empty(0, bool)])
                    known = []
                own = own[asks:]
                links = [np.frombuffer(x, "<u4") for x in own.column("links").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [own.column(c) for c in ("doc", "n_a", "n_b", "n_groups", "n_links")]
                    + [pa.array([int(best[x].sum()) for x in links], pa.int64()),
                       pa.array([int(counts[x].sum()) for x in links], pa.int64()), own.column("groups_sha256")],
                    [key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    # In each part the counts come first, in the order of their places, and then the texts that need them.
    return (answers.unionByName(texts, allowMissingColumns=True).repartition("part")
            .sortWithinPartitions("part", F.col("place").asc_nulls_last())
            .mapInArrow(sum_up, f"`{key}` long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                "count_sum long, groups_sha256 string"))
