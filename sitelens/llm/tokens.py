"""Token counts and token ids of whole texts.

Byte-pair encoders work on the pieces that their split pattern finds, and no
piece of the supported tokenizers reaches across the start of a run of white
space. A text can be cut there without changing its tokens. Pieces repeat far
more often than texts do, so each worker encodes a piece once, in batches of
bounded size, and keeps the result.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import by_size, text_function

# The characters with the Unicode property White_Space, which \s means to the tokenizers.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word of plain letters may also be cut from the punctuation after it.
_WORD = f"(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[.,;:!?{WHITE_SPACE}]|\\Z)|[^{WHITE_SPACE}]+)"
PIECES = re.compile(f"[{WHITE_SPACE}]*{_WORD}|[{WHITE_SPACE}]+")
WORDS = re.compile(_WORD)

#: Characters sent to the encoder at once, and the pieces that a worker remembers.
BATCH_CHARS = 200_000
REMEMBERED = 600_000

_loaded: dict = {}


def read_tokenizer(path: str) -> str:
    """The definition of the tokenizer in ``path``, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """What a tokenizer gives for pieces of text, each encoded once.

    ``keep`` turns the ids of a piece into what is remembered: their number,
    or the ids as bytes. The memory is emptied when it holds ``remembered``
    pieces.
    """

    def __init__(self, definition: str, keep, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep = keep
        self.remembered = remembered
        self.known: dict = {}

    def of(self, texts: list[list[str]]) -> dict:
        """A mapping that holds every piece of ``texts``."""
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.known = {}
            new = set().union(*texts)
        for group in by_size(new, len, BATCH_CHARS):
            found = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
            self.known.update((piece, self.keep(e.ids)) for piece, e in zip(group, found))
        return self.known


def encoder(definition: str, name: str, keep) -> PieceEncoder:
    """This worker's encoder for ``definition``, made at the first call."""
    key = (name, hash(definition))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceEncoder(definition, keep)
    return _loaded[key]


def count_tokens(text: Column | str, tokenizer: str, spark) -> Column:
    """The number of tokens of each text, as a ``long`` column.

    ``tokenizer`` is the path of a ``.json`` definition on the machine that
    starts the job. No begin, end or other tokens are added, and nothing is
    truncated; a special string inside a text counts as the one token that
    the library makes of it. A null text has no tokens, like an empty one.
    """
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))

    def make():
        lengths = encoder(definition.value, "lengths", len)

        def of_batch(texts: pa.Array) -> pa.Array:
            counts = []
            for group in by_size(texts.to_pylist(), lambda t: len(t or ""), 4 * BATCH_CHARS):
                pieces = [PIECES.findall(t or "") for t in group]
                known = lengths.of(pieces)
                counts += [sum(map(known.__getitem__, p)) for p in pieces]
            return pa.array(counts, pa.int64())

        return of_batch

    return text_function("long", make)(text)


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``documents`` with the size of each text in bytes and tokens.

    Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), replacing columns of these names. Rows are kept as they
    are, repeated ones included; a null text counts as empty.
    """
    counts = count_tokens(F.col("text"), tokenizer, documents.sparkSession)
    return (documents.withColumn("n_tokens", counts)
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
