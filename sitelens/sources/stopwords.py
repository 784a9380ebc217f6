"""Stop words: the user's list and the full set used to clean tokens."""

from __future__ import annotations

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources import tables

log = logging.getLogger(__name__)

WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

# Every task holds up to this many stop words as one set; more are removed with a join.
MAX_WORDS = 50_000


def user_stopwords(words: DataFrame) -> DataFrame:
    """Distinct non-empty words of a user list, exactly as written.

    Case and surrounding spaces are kept, so 'Word' and ' word' are
    different entries, and neither matches a lower-cased token 'word'.
    """
    return words.select("word").where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def read_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The user stop-word table; an unreadable table gives no words and a warning."""
    try:
        words = tables.stop_words(spark, root)
        words.schema  # resolve now, so a missing table is caught here
        words = user_stopwords(words)
        words.limit(1).collect()
        return words
    except Exception as exc:  # the job goes on without user words
        log.warning("stop words could not be read from %s: %s", root, exc)
        return spark.createDataFrame([], WORD_SCHEMA)


def read_stopword_lines(spark: SparkSession, path: str) -> DataFrame:
    """A user stop-word file, one word per line, kept as written."""
    try:
        lines = spark.read.text(path).select(F.col("value").alias("word"))
        lines.limit(1).collect()
        return user_stopwords(lines)
    except Exception as exc:
        log.warning("stop words could not be read from %s: %s", path, exc)
        return spark.createDataFrame([], WORD_SCHEMA)


def standard_stopwords(languages=("english", "german")) -> list[str]:
    """Spark's shipped stop-word lists for ``languages``."""
    words: list[str] = []
    for language in languages:
        words.extend(StopWordsRemover.loadDefaultStopWords(language))
    return words


def stopword_set(spark: SparkSession, user_words: DataFrame | None = None,
                 languages=("english", "german")) -> DataFrame:
    """Standard English and German stop words plus the user's, distinct."""
    standard = spark.createDataFrame([(w,) for w in standard_stopwords(languages)], WORD_SCHEMA)
    if user_words is not None:
        standard = standard.unionByName(user_words.select("word"))
    return standard.distinct()


def word_list(words: DataFrame, limit: int = MAX_WORDS) -> list[str] | DataFrame:
    """The distinct words as a list, or ``words`` itself if there are more than ``limit``.

    The operators that remove stop words take either and give the same rows.
    """
    rows = words.select("word").distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return words
    return [r.word for r in rows]
