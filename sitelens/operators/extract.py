"""One extraction pass over fetched HTML: title, paragraph text and hrefs.

HTML parsing is the one step Spark's built-in functions cannot express, so
it runs as a ``mapInArrow`` over Arrow batches. Every other column of the
input passes through unchanged, and the HTML column itself is dropped from
the output, so the large bodies leave the plan as early as possible.

Callers filter and project before this step: the Python function is opaque
to Catalyst, so nothing is pushed through it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sitelens.functions.html import extract_page
from sitelens.memory import release_memory

# Pages whose titles, texts and links a task holds at once, however many
# pages a batch brings.
PAGES_AT_ONCE = 200

EXTRACTED_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
]


def extract_pages(pages: DataFrame, html_col: str = "body") -> DataFrame:
    """Add ``title``, ``text`` and ``hrefs`` parsed from ``html_col``.

    ``title`` is null when the page has no title element; ``text`` is ''
    when no paragraph holds a single string.
    """
    keep = [f for f in pages.schema.fields if f.name != html_col]
    schema = T.StructType(keep + EXTRACTED_FIELDS)
    keep_names = [f.name for f in keep]

    def parse(batches):
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                yield parsed(batch[at:at + PAGES_AT_ONCE])
            del batch  # before the next one is read
        release_memory()

    def parsed(batch):
        titles, texts, hrefs = [], [], []
        for html in batch.column(html_col):
            title, text, links = extract_page(html.as_py())
            titles.append(title)
            texts.append(text)
            hrefs.append(links)
        columns = [batch.column(name) for name in keep_names]
        columns += [
            pa.array(titles, pa.string()),
            pa.array(texts, pa.string()),
            pa.array(hrefs, pa.list_(pa.string())),
        ]
        return pa.RecordBatch.from_arrays(columns, names=keep_names + ["title", "text", "hrefs"])

    return pages.mapInArrow(parse, schema)
