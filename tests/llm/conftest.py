import os

import pytest


@pytest.fixture
def tokenizer():
    """The path of a public tokenizer by file name."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, lang, source)."""
    def make(*rows):
        full = [(r + (None, None))[:4] for r in rows]
        return spark.createDataFrame([(i, t, la, s, len(t or "")) for i, t, la, s in full],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
