"""Extraction over Arrow batches."""

from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import types as T

from sitelens.operators.extract import PAGES_AT_ONCE, extract_pages


def test_large_batches_are_parsed_in_small_parts():
    pages = SimpleNamespace(schema=T.StructType([T.StructField("url", T.StringType()), T.StructField("body", T.StringType())]),
                            mapInArrow=lambda parse, schema: parse)
    size = 3 * PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"url": [f"u{i}" for i in range(size)], "body": [f"<p>page {i}</p>" for i in range(size)]})
    parts = list(extract_pages(pages)(iter([batch])))
    assert max(len(p) for p in parts) == PAGES_AT_ONCE
    assert [t for p in parts for t in p.column("text").to_pylist()] == [f"page {i}" for i in range(size)]
    assert [u for p in parts for u in p.column("url").to_pylist()] == batch.column("url").to_pylist()
