"""Packs the tokens of documents into training sequences of one length."""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import by_size, release_memory, stored
from sitelens.llm.pieces import PieceTokens, alike, by_bytes
from sitelens.llm.tokens import read_tokenizer

ID_BYTES = 4
#: Open windows in a task, and the free tokens with which a window may be closed.
OPEN = 64
SLACK = 16
#: Text pieces whose ids a worker remembers, about 100 MB.
REMEMBERED = 800_000

PIECE = ("doc long, start long, length long, ids binary, doc_tokens long, "
         "sequence_id long, offset long, closed boolean")
_PIECE_ARROW = pa.schema([
    ("doc", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("closed", pa.bool_())])


class Packer:
    """Packs pieces into windows of ``length`` tokens, at most ``open_windows`` at a time.

    A piece goes to the open window that it fills best. If it fits none and no
    further window may be opened, the fullest is emitted. Should that one still
    have more than ``slack`` tokens free, the piece's first tokens fill it up.
    """

    def __init__(self, length: int, open_windows: int, slack: int, first_id: int):
        self.length, self.open_windows, self.slack = length, open_windows, slack
        self.next_id = first_id
        self.free: list[tuple[int, int]] = []  # (free tokens, window id), in order
        self.windows: dict[int, list] = {}

    def _emit(self, window: int, closed: bool) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, doc_tokens in self.windows.pop(window):
            n = len(ids) // ID_BYTES
            yield doc, start, n, ids, doc_tokens, window, offset, closed
            offset += n

    def _put(self, at: int | None, piece: tuple) -> tuple[int, bool]:
        """Adds ``piece`` to the open window at this place in ``free``, or to a new one.

        Returns the window and whether it is full.
        """
        if at is None:
            free, window = self.length, self.next_id
            self.next_id += 1
            self.windows[window] = []
        else:
            free, window = self.free.pop(at)
        self.windows[window].append(piece)
        left = free - len(piece[2]) // ID_BYTES
        if left:
            bisect.insort(self.free, (left, window))
        return window, not left

    def add(self, doc, start: int, ids: bytes, doc_tokens: int) -> Iterator[tuple]:
        """Places a piece and yields the pieces of every window that this closes."""
        while ids:
            n = len(ids) // ID_BYTES
            at = None
            take = min(n, self.length)
            if n < self.length:
                best = bisect.bisect_left(self.free, (n, -1))
                if best < len(self.free):
                    at = best
                elif len(self.free) >= self.open_windows:
                    if self.free[0][0] > self.slack:
                        at, take = 0, self.free[0][0]
                    else:
                        yield from self._emit(self.free.pop(0)[1], True)
            window, full = self._put(at, (doc, start, ids[:take * ID_BYTES], doc_tokens))
            if full:
                yield from self._emit(window, True)
            start, ids = start + take, ids[take * ID_BYTES:]

    def rest(self) -> Iterator[tuple]:
        """The windows that are still open."""
        for _, window in self.free:
            yield from self._emit(window, False)
        self.free = []


def _batches(rows: Iterator[tuple], most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    for group in by_size(rows, lambda r: len(r[3]) + 64, most_bytes):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*group), _PIECE_ARROW)], schema=_PIECE_ARROW)


_encoders: dict = {}


def token_ids(definition: str) -> PieceTokens:
    """This worker's memory of the token ids of text pieces, made at the first call for a tokenizer."""
    key = hash(definition)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(pieces: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        _encoders.clear()
        _encoders[key] = PieceTokens(lambda pieces: [(ids,) for ids in encode(pieces)], ("<u4",), REMEMBERED,
                                     same=alike(lambda text: encode([text])[0]))
    return _encoders[key]


def _first_id(phase: int) -> int:
    """Sequence ids of a task start here; no two tasks share one."""
    return (phase << 62) + (TaskContext.get().partitionId() << 34)


def pack(documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, key: str = "doc_id",
         open_windows: int = OPEN, slack: int = SLACK) -> DataFrame:
    """The tokens of all ``documents``, cut into pieces and packed into sequences.

    A row for each piece: ``doc`` (the document's integer ``key``), ``start``
    (its tokens before the piece), ``length``, ``ids`` (little-endian 32-bit
    token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the
    sequence). A document's tokens are those of ``tokenizer``, without added
    ones, and then ``end_id``; a null or empty text has ``end_id`` alone.
    Repeated documents are packed as often as they occur.

    Each task packs its own rows with ``open_windows`` open windows. What is
    still open at the end of the tasks is packed again in fewer tasks, so that
    hardly a sequence remains short.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(definition.value)
        packer = Packer(length, open_windows, slack, _first_id(0))

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                docs, texts = batch.column(0).to_pylist(), batch.column(1)
                for first, last in by_bytes(texts):
                    (ids, starts), = encoder.of(texts[first:last])
                    tokens, at = ids.tobytes(), (starts * ID_BYTES).tolist()
                    for k, doc in enumerate(docs[first:last]):
                        own = tokens[at[k]:at[k + 1]] + end
                        yield from packer.add(doc, 0, own, len(own) // ID_BYTES)
            yield from packer.rest()
            release_memory()

        return _batches(pieces())

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, 1, 0, _first_id(1))

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    yield from packer.add(*row)
            yield from packer.rest()

        return _batches(pieces())

    packed = stored(documents.select(F.col(key).cast("long").alias("doc"), "text")
                    .mapInArrow(encode_and_pack, PIECE), "packed")
    left = packed.where(~F.col("closed")).select("doc", "start", "ids", "doc_tokens", "length")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + tokens // (length * 256)
    again = stored(left.drop("length").repartition(tasks, "doc", "start").mapInArrow(pack_again, PIECE), "packed-again")
    return packed.where("closed").unionByName(again).drop("closed")


def piece_digests(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """The packed pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select(F.col("doc").alias(key), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
