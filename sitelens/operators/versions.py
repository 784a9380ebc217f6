"""What changed on a page between two fetches, paragraph by paragraph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.html import page_paragraphs
from sitelens.operators.responses import is_success

_CHANGE = pa.list_(pa.struct([("position", pa.int32()), ("text", pa.string())]))
CHANGE = "array<struct<position:int,text:string>>"


def changed_places(old: list, new: list) -> tuple[list[int], list[int]]:
    """The places in ``old`` to take out and in ``new`` to put in, as few as can be.

    Entries that only one list has always change, so only the others are aligned.
    """
    both = set(old) & set(new)
    old_at, new_at = ([i for i, x in enumerate(entries) if x in both] for entries in (old, new))
    removed, added = _aligned([old[i] for i in old_at], [new[i] for i in new_at])
    return (sorted({*range(len(old))} - {*old_at} | {old_at[i] for i in removed}),
            sorted({*range(len(new))} - {*new_at} | {new_at[i] for i in added}))


def _aligned(old: list, new: list) -> tuple[list[int], list[int]]:
    """The places of :func:`changed_places` by the numbers of changes d = 0, 1, ...

    For each difference k between the places in both lists it keeps how far d
    changes can lead (Myers, 1986). Memory and time grow with the square of the
    changes, not of the lists.
    """
    furthest, steps = {1: 0}, []
    for changes in range(len(old) + len(new) + 1):
        steps.append(dict(furthest))
        for k in range(-changes, changes + 1, 2):
            down = k == -changes or (k != changes and furthest[k - 1] < furthest[k + 1])
            x = furthest[k + 1] if down else furthest[k - 1] + 1
            while x < len(old) and x - k < len(new) and old[x] == new[x - k]:
                x += 1
            furthest[k] = x
            if x >= len(old) and x - k >= len(new):
                return _walk_back(steps, len(old), len(new))
    raise AssertionError("two lists differ by no more than all of their entries")


def _walk_back(steps: list[dict], x: int, y: int) -> tuple[list[int], list[int]]:
    removed, added = [], []
    for changes in range(len(steps) - 1, 0, -1):
        furthest, k = steps[changes], x - y
        down = k == -changes or (k != changes and furthest[k - 1] < furthest[k + 1])
        x = furthest[k + 1] if down else furthest[k - 1]
        y = x - (k + 1 if down else k - 1)
        (added if down else removed).append(y if down else x)
    return removed[::-1], added[::-1]


def page_versions(responses: DataFrame) -> DataFrame:
    """``url``, ``fetch_id``, ``fetched_at``, ``title`` and ``paragraphs`` of each good fetch, deliveries of one taken once.

    Good ones have a status from 200 to 299, no error, a title element and
    some paragraph text.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch[at:at + 100]
                titles, paragraphs = zip(*map(page_paragraphs, part.column("body").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("url"), part.column("fetch_id"), part.column("fetched_at"), pa.array(titles, pa.string()),
                     pa.array(paragraphs, pa.list_(pa.string()))], ["url", "fetch_id", "fetched_at", "title", "paragraphs"])

    good = responses.where(is_success()).select("url", "fetch_id", "fetched_at", "body").dropDuplicates(["fetch_id"])
    parsed = good.mapInArrow(parse, "url string, fetch_id long, fetched_at timestamp, title string, paragraphs array<string>")
    return parsed.where(F.col("title").isNotNull() & (F.size("paragraphs") > 0))


def page_changes(responses: DataFrame) -> DataFrame:
    """A row for each version of a page that follows another one.

    ``removed`` lists paragraphs of the version before, ``previous_id``, and
    ``added`` those of this one, each with its position from 1. Taking out the
    former and putting in the latter makes this version, with no more changes
    than needed.
    """
    order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    before = F.lag(F.struct("fetch_id", "title", "paragraphs")).over(order)
    pairs = page_versions(responses).withColumn("before", before).where("before IS NOT NULL")

    @F.arrow_udf(f"struct<removed:{CHANGE},added:{CHANGE}>")
    def compare(old: pa.Array, new: pa.Array) -> pa.Array:
        removed, added = [], []
        for a, b in zip(old, new):
            a, b = a.as_py(), b.as_py()
            gone, come = changed_places(a, b)
            removed.append([{"position": i + 1, "text": a[i]} for i in gone])
            added.append([{"position": i + 1, "text": b[i]} for i in come])
        return pa.StructArray.from_arrays([pa.array(removed, _CHANGE), pa.array(added, _CHANGE)], ["removed", "added"])

    return pairs.withColumn("change", compare("before.paragraphs", "paragraphs")).select(
        "url", "fetch_id", F.col("before.fetch_id").alias("previous_id"),
        (F.col("title") != F.col("before.title")).alias("title_changed"), "change.removed", "change.added")
