"""Finds passages of test questions and answers in documents.

Both sides are brought to one form: lower-case words of letters and digits
with single spaces between them. Every run of ``window`` words of a test item
goes into one Aho-Corasick automaton, which reads each document once, however
many runs there are. Matches are mapped back to the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import stored, text_function

# Bytes of words: digits, letters, and all bytes of characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FORM = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() and b < 128 or b >= 128 else 32
              for b in range(256))

#: Runs in one automaton, about 100 MB in a worker. More runs take more passes.
RUNS_PER_PASS = 200_000

HITS = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
        "spans:array<struct<start:int,end:int>>,words:array<int>>")


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_FORM).split()


def item_runs(text: str | None, window: int) -> set[str]:
    """Each ``window`` consecutive words of ``text``, or all if it has fewer.

    A run is a string with a space before and after every word. Its characters
    stand for the bytes of the UTF-8 text.
    """
    words = normal_words((text or "").encode())
    runs = (words[i:i + window] for i in range(max(1, len(words) - window + 1)))
    return {f" {b' '.join(run).decode('latin-1')} " for run in runs if run}


def _automaton(runs: list[tuple[str, list[str]]]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for run, items in runs:
        found.add_word(run, (run.count(" ") - 1, items))
    found.make_automaton()
    return found


def scan(text: bytes, automaton, words: set[int], items: set[str]) -> dict:
    """The words of ``text`` in any run of ``automaton``, with those in ``words`` from earlier passes."""
    normal = f" {b' '.join(normal_words(text)).decode('latin-1')} "
    matches = list(automaton.iter(normal)) if automaton is not None else []
    at = before = 0
    for end, (n, found) in matches:
        before += normal.count(" ", at, end)  # spaces before the run's last one: the words so far
        at = end
        words.update(range(before - n, before))
        items.update(found)
    hit = sorted(words)
    spans: list[dict] = []
    if hit:
        places = [m.span() for m in _WORD.finditer(text)]
        last = None
        chars = at = 0
        for i in hit:
            start, end = places[i]
            begins = chars + len(text[at:start].decode())
            chars, at = begins + len(text[start:end].decode()), end
            if i - 1 == last:
                spans[-1]["end"] = chars
            else:
                spans.append({"start": begins, "end": chars})
            last = i
    return {"n_words": normal.count(" ") - 1 if normal != "  " else 0, "n_hit": len(hit),
            "items": sorted(items), "spans": spans, "words": hit}


def _hits(text: Column, earlier: Column, runs) -> Column:
    def make():
        automaton = _automaton(runs.value) if runs.value else None

        def of_batch(batch: pa.Array) -> pa.Array:
            rows = []
            for text, past in zip(batch.field("text"), batch.field("past")):
                past = past.as_py() or {}
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                rows.append(scan(raw, automaton, set(past.get("words") or ()), set(past.get("items") or ())))
            return pa.array(rows, _HITS_ARROW)

        return of_batch

    return text_function(HITS, make)(F.struct(text.alias("text"), earlier.alias("past")))


_HITS_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("words", pa.list_(pa.int32()))])


def _passes(benchmark: DataFrame, window: int, runs_per_pass: int):
    """The runs of all test items with the items that hold them, in lists of bounded length."""
    runs: dict[str, list[str]] = defaultdict(list)
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text") \
            .distinct().orderBy("item", "text").toLocalIterator():
        for run in item_runs(row.text, window):
            named = runs[run]
            if row.item is not None and row.item not in named:
                named.append(row.item)
        if len(runs) >= runs_per_pass:
            yield list(runs.items())
            runs.clear()
    yield list(runs.items())


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                   runs_per_pass: int = RUNS_PER_PASS, name: str = "hits") -> DataFrame:
    """``documents`` with a column ``hits``, or another ``name``: what each text shares with ``benchmark``.

    ``hits`` holds ``n_words``, ``n_hit`` (words inside any shared run),
    ``items`` (ids of the test items, sorted as strings), ``spans`` (character
    ranges of the shared passages in the original text) and ``words`` (the
    indexes of the hit words). A null or empty text has no words. Test items
    without words match nothing, repeated items count once, and the passages
    of an item without an id are hit but not named.

    Test sets are small; one that needs more than ``runs_per_pass`` runs is
    looked up in several passes, each stored before the next.
    """
    spark = documents.sparkSession
    found = documents.withColumn(name, F.lit(None).cast(HITS))
    for i, runs in enumerate(_passes(benchmark, window, runs_per_pass)):
        if i:
            found = stored(found, "benchmark-pass")
        found = found.withColumn(name, _hits(F.col("text"), F.col(name), spark.sparkContext.broadcast(runs)))
    return found


def contaminated(hits: Column | str = "hits", share: int = 20) -> Column:
    """True when at least one in ``share`` words of a text, and any at all, is shared."""
    hits = F.col(hits) if isinstance(hits, str) else hits
    return (hits["n_hit"] > 0) & (hits["n_hit"] * share >= hits["n_words"])
