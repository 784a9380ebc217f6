"""Language identification learned from labelled documents.

A text is the average of the vectors of its subwords: runs of two to four
letters, word ends included, each hashed to one of ``BUCKETS`` vectors. A
linear softmax over that average gives the language. Vectors and weights are
learned together by stochastic gradient descent in numpy. The sample that they
are learned from has a fixed size, so it fits one machine; all other rows only
pass through the finished model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import by_size, text_function

BUCKETS = 1 << 16
SUBWORDS = (2, 3, 4)
UNKNOWN = "und"
_CHARS = 500_000  # read at once
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of each subword of ``texts``, and the index of its text.

    Long texts come in several parts.
    """
    parts = ((i, t[at:at + _CHARS]) for i, t in enumerate(texts) for at in range(0, len(t), _CHARS))
    for group in by_size(parts, lambda p: len(p[1]), _CHARS):
        lower = [f" {t.lower()} " for _, t in group]
        codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.array([i for i, _ in group]), [len(t) for t in lower])
        letter = _letters()[codes]
        codes = np.where(letter, codes, 0).astype(np.uint64)
        value = codes.copy()
        inside = np.ones(len(codes), bool)  # no word ends before the last character
        for n in range(2, max(SUBWORDS) + 1):
            if n > 2:
                inside = inside[:len(codes) - n + 1] & letter[n - 2:len(codes) - 1]
            value = value[:len(codes) - n + 1] * _MIX + codes[n - 1:]
            valid = inside[:len(value)] & (letter[:len(value)] | letter[n - 1:])
            if n in SUBWORDS:
                at = np.flatnonzero(valid)
                yield ((value[at] * _MIX) >> np.uint64(64 - 16)).astype(np.int64), owner[at]


@dataclass
class Model:
    """Scores of each bucket for each language, and when to reject a text."""

    languages: list[str]
    scores: np.ndarray  # buckets x languages
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        for bucket, owner in subwords(texts):
            count += np.bincount(owner, minlength=len(texts))
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(owner, self.scores[bucket, k], len(texts))
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return _softmax(self.logits(texts) * self.sharpness)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _sample(labelled: DataFrame, per_language: int, key: str) -> list:
    """About ``per_language`` labelled rows of each language, chosen by a hash of ``key``.

    Only the subword counts of these rows come to the machine that learns,
    which are bounded by the number of buckets however long a text is.
    """
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def make():
        def of_batch(texts: pa.Array) -> pa.Array:
            rows = []
            for text in texts.to_pylist():
                counted = np.zeros(BUCKETS, np.int64)
                for bucket, _ in subwords([text or ""]):
                    counted += np.bincount(bucket, minlength=BUCKETS)
                used = np.flatnonzero(counted)
                rows.append({"bucket": used.astype(np.int32), "n": counted[used].astype(np.int32)})
            return pa.array(rows, pa.struct([("bucket", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))]))

        return of_batch

    counted = text_function("struct<bucket:array<int>,n:array<int>>", make)
    chosen = labelled.where(drawn < chance[F.col("lang")]).select("lang", F.col(key).cast("string").alias("key"), "text")
    table = chosen.select("lang", "key", counted(F.col("text")).alias("x")).toArrow()
    columns = table.column("x").combine_chunks()
    rows = [(lang, k or "", np.asarray(x["bucket"].values), np.asarray(x["n"].values, np.float64))
            for lang, k, x in zip(table.column("lang").to_pylist(), table.column("key").to_pylist(), columns)]
    return sorted((r for r in rows if len(r[2])), key=lambda r: (r[1], r[0]))


def learn(labelled: DataFrame, key: str = "doc_id", per_language: int = 1000, size: int = 16,
          epochs: int = 6, rate: float = 0.5, kept: float = 0.999, seed: int = 7) -> Model:
    """A :class:`Model` from the columns ``text``, ``lang`` and ``key`` of ``labelled``.

    About ``per_language`` texts of each language are used; this bounds memory
    and does not change with the table. A fifth of them are held back to
    calibrate: the scores are sharpened or flattened until they agree best with
    the labels, and ``least`` is set so that the model accepts the share
    ``kept`` of them, and any text that is more likely than not in one
    language. Rows without a language, and texts without letters,
    teach nothing. Without any labelled text the model knows no language.
    """
    rows = _sample(labelled.where(F.col("lang").isNotNull()), per_language, key)
    languages = sorted({r[0] for r in rows})
    if not rows:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0))
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5:]
    vectors = random.normal(0, 0.01, (BUCKETS, size))
    weights = random.normal(0, 0.1, (size, len(languages)))
    bias = np.zeros(len(languages))
    steps = epochs * len(used)
    for step, i in enumerate(np.concatenate([random.permutation(used) for _ in range(epochs)])):
        lang, _, bucket, n = rows[i]
        share = n / n.sum()
        text = share @ vectors[bucket]
        error = _softmax(text @ weights + bias)
        error[languages.index(lang)] -= 1
        now = rate * (1 - step / steps)
        vectors[bucket] -= np.outer(share * len(share) ** 0.5 * now, weights @ error)
        weights -= now * np.outer(text, error)
        bias -= 0.01 * now * error
    # A bucket that no text has trained says nothing about the language.
    seen = np.zeros(BUCKETS, bool)
    for i in used:
        seen[rows[i][2]] = True
    model = Model(languages, np.where(seen[:, None], vectors @ weights, 0), bias)
    if len(held):
        logits = np.array([(rows[i][3] / rows[i][3].sum()) @ model.scores[rows[i][2]] + bias for i in held])
        truth = np.array([languages.index(rows[i][0]) for i in held])
        at = np.arange(len(held))
        loss = {s: -np.log(_softmax(logits * s)[at, truth] + 1e-12).mean() for s in np.geomspace(0.1, 30, 40)}
        model.sharpness = float(min(loss, key=loss.get))
        surest = _softmax(logits * model.sharpness).max(axis=1)
        model.least = min(0.5, float(np.quantile(surest, 1 - kept)))
    return model


def identify(text: Column | str, model: Model, spark) -> Column:
    """``struct<lang, score, accepted>`` of each text.

    A null text, or one without letters, is ``und`` with score 0 and not
    accepted. Any other text gets the likeliest language that the model knows
    and its probability; it is accepted if that is at least the model's
    ``least``.
    """
    shared = spark.sparkContext.broadcast(model)

    def make():
        known = shared.value
        letters = _letters()

        def of_batch(texts: pa.Array) -> pa.Array:
            rows = []
            for group in by_size(texts.to_pylist(), lambda t: len(t or ""), _CHARS):
                group = [t or "" for t in group]
                readable = [bool(known.languages) and any(map(str.isalpha, t)) for t in group]
                if any(readable):
                    p = known.probabilities(group)
                    best = p.argmax(axis=1)
                for i, ok in enumerate(readable):
                    score = float(p[i, best[i]]) if ok else 0.0
                    rows.append({"lang": known.languages[best[i]] if ok else UNKNOWN, "score": score,
                                 "accepted": ok and score >= known.least})
            return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()),
                                             ("accepted", pa.bool_())]))

        return of_batch

    return text_function("struct<lang:string,score:double,accepted:boolean>", make)(text)


def held_out(key: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """True for the rows that are kept apart for testing: one fold by the CRC-32 of ``key``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
