"""Cuts texts where no token crosses, and encodes each distinct piece once.

The cuts are found on the bytes of a whole Arrow batch, and Arrow finds the
distinct pieces. Only those reach the tokenizer; numpy then lays the tokens of
all pieces out in the order of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut at once, and the pieces that a worker remembers.
BATCH_BYTES = 2_000_000
REMEMBERED = 300_000
#: Pieces that the tokenizer gets at once; their tokens are Python lists for that long.
ENCODED_AT_ONCE = 5_000

# What a byte is, as bits: white space that may start a piece, any white space, a stop, a letter.
_MAY_START, _SPACE, _STOP, _LETTER = 1, 2, 4, 8
_KINDS = bytes((_MAY_START * (b in b"\n ") + _SPACE * (b in b"\t\n\v\f\r ") + _STOP * (b in b".,;:!?")
                + _LETTER * (0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A)) for b in range(256))


def alike(ids: Callable[[str], list[int]]) -> bytes:
    """A byte table for ``bytes.translate`` that maps ASCII characters to those that get the same tokens.

    A tokenizer may treat all white space, or small and capital letters, alike.
    """
    pairs = [*((c, " ") for c in "\t\n\v\f\r"), *((chr(c), chr(c + 32)) for c in range(0x41, 0x5B))]
    same = [(c, like) for c, like in pairs if ids(f"a{c}b {c}") == ids(f"a{like}b {like}")]
    return bytes.maketrans("".join(c for c, _ in same).encode(), "".join(like for _, like in same).encode())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end. Nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8), ends - ends[0]


def by_bytes(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with about ``most`` bytes each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + most, "right")))
        yield first, last
        first = last


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces start: with each text, at each run of white space, and at a stop after a letter.

    A run must start with a space or line feed. After characters that might be
    white space beyond ASCII there is no cut, as the run might reach back.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    here, before = kinds[1:], kinds[:-1]
    cut = (here & ~(before >> 1) & _MAY_START) | ((here >> 2) & (before >> 3) & 1)
    at = np.flatnonzero(cut.view(bool)) + 1
    last, lead = data[at - 1], data[np.maximum(at - 3, 0)]
    unsure = (last >= 0x80) & ((data[np.maximum(at - 2, 0)] == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3)))
    chosen = np.zeros(len(data), bool)
    chosen[at[~unsure]] = True
    chosen[starts[:-1][starts[1:] > starts[:-1]]] = True
    return np.flatnonzero(chosen)


def _spans(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of these rows lie, one row after the other, and where each row's then start, with the end."""
    sizes = starts[rows + 1] - starts[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return np.repeat(starts[rows] - ends[:-1], sizes) + np.arange(ends[-1]), ends


class PieceTokens:
    """Columns of numbers for the tokens of each known piece.

    ``encode`` takes new pieces and returns, for each, one list for each of
    ``kinds``. At most ``remembered`` pieces are kept from one call to the
    next: when there are more, the less used half goes. ``same`` is the
    tokenizer's table of :func:`alike` characters.
    """

    def __init__(self, encode: Callable[[list[str]], list[tuple]], kinds: tuple, remembered: int = REMEMBERED,
                 same: bytes | None = None):
        self.encode, self.kinds, self.remembered, self.same = encode, kinds, remembered, same
        self.rows: dict[str, int] = {}
        self.used = np.empty(0, np.int64)
        self.starts = [np.zeros(1, np.int64) for _ in kinds]
        self.values = [np.empty(0, kind) for kind in kinds]

    def _forget(self) -> None:
        keep = np.sort(np.argsort(-self.used, kind="stable")[:self.remembered // 2])
        pieces = list(self.rows)
        self.rows = {pieces[row]: k for k, row in enumerate(keep.tolist())}
        self.used = self.used[keep]
        for k, (starts, values) in enumerate(zip(self.starts, self.values)):
            taken, self.starts[k] = _spans(starts, keep)
            self.values[k] = values[taken]

    def _learn(self, pieces: list[str]) -> None:
        new = [p for p in pieces if p not in self.rows]
        if not new:
            return
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.used = np.concatenate([self.used, np.zeros(len(new), np.int64)])
        sizes, values = [[] for _ in self.kinds], [[v] for v in self.values]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            for k, found in enumerate(zip(*self.encode(new[at:at + ENCODED_AT_ONCE]))):
                sizes[k].append(np.fromiter(map(len, found), np.int64, len(found)))
                values[k].append(np.fromiter(chain.from_iterable(found), self.kinds[k], int(sizes[k][-1].sum())))
        for k in range(len(self.kinds)):
            self.starts[k] = np.concatenate([self.starts[k], self.starts[k][-1] + np.cumsum(np.concatenate(sizes[k]))])
            self.values[k] = np.concatenate(values[k])

    def of(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each kind, the numbers of all texts in a row and where each text's start, with the end."""
        data, starts = text_bytes(texts)
        if not len(data):
            return [(np.empty(0, kind), np.zeros(len(texts) + 1, np.int64)) for kind in self.kinds]
        cuts = piece_starts(data, starts)
        ends = pa.array(np.append(cuts, len(data)))
        data = data.tobytes().translate(self.same) if self.same else data
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts), [None, ends.buffers()[1], pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.rows) > self.remembered:
            self._forget()
        self._learn(distinct)
        rows, coded = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct)), coded.indices.to_numpy()
        self.used[rows] += np.bincount(coded, minlength=len(rows))
        first_piece = np.searchsorted(cuts, starts)
        laid_out = []
        for at, values in zip(self.starts, self.values):
            source, ends_out = _spans(at, rows[coded])
            laid_out.append((values[source], ends_out[first_piece]))
        return laid_out
