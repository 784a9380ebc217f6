"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.memory import release_memory
from sitelens.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then read the same rows however often they run, also after
    the loss of an executor.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_function(kind: str, make: Callable[[], Callable[[pa.Array], pa.Array]]):
    """A column function over whole texts, in Arrow batches.

    ``make`` runs once per task and returns the function of one batch, so a
    model or tokenizer is loaded once. The result is marked as not to be
    repeated: Spark then never evaluates it twice for a filter and a column.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_batch = make()
        for batch in batches:
            yield of_batch(batch)
        del of_batch
        release_memory()

    return F.arrow_udf(run, kind).asNondeterministic()


def by_size(items: Iterable, size: Callable, most: int) -> Iterator[list]:
    """``items`` in lists whose sizes sum to about ``most``; a larger item stands alone."""
    group: list = []
    total = 0
    for item in items:
        n = size(item)
        if group and total + n > most:
            yield group
            group, total = [], 0
        group.append(item)
        total += n
    if group:
        yield group
