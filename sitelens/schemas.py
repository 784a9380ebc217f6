"""Declared schemas of the input tables and of the stored stages."""

from pyspark.sql import types as T

SEED_URLS = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

ROBOTS_FILES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PAGE_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

RAW = T.StructType([
    T.StructField("main", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.DateType()),
])

# raw_pages is a stored raw stage, so it shares the raw schema.
RAW_PAGES = RAW

STOP_WORDS = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("word", T.StringType()),
])

TERM_STEMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("stem", T.StringType()),
])

TOKEN = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.DateType()),
])

FEAT = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("term", T.StringType()),
    T.StructField("tf", T.LongType()),
    T.StructField("rtf", T.DoubleType()),
    T.StructField("df", T.LongType()),
    T.StructField("idf", T.DoubleType()),
    T.StructField("tfidf", T.DoubleType()),
    T.StructField("rank", T.LongType()),
])

STAGES = {"raw": RAW, "token": TOKEN, "feat": FEAT}

TABLES = {
    "seed_urls": SEED_URLS,
    "robots_files": ROBOTS_FILES,
    "page_responses": PAGE_RESPONSES,
    "raw_pages": RAW_PAGES,
    "stop_words": STOP_WORDS,
    "term_stems": TERM_STEMS,
}
