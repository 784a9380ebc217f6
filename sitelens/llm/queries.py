"""Jobs over a folder of tables: each reads whole tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import alignment, centroids, decontaminate, language, lines, minhash, ngrams, packing, sharding, tokens, warc


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them."""
    documents = table(spark, folder, "documents")
    model = language.learn(documents.where(~language.held_out()))
    return (documents.select("doc_id", language.held_out().alias("held_out"),
                             language.identify(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all runs of four words."""
    return ngrams.similar_groups(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences of at most 4096 tokens, with a checksum for each piece."""
    return packing.piece_digests(packing.pack(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size. Copies of a text lie next to each other."""
    text = F.col("text")
    sized = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return sharding.balanced_shards(sized, "size", ["text_hash", "doc_id"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 1024 tokens."""
    return tokens.token_counts(table(spark, folder, "documents").select("doc_id", "text"),
                               tokenizer_path("byte_bpe_50k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    hits = decontaminate.benchmark_hits(table(spark, folder, "documents").select("doc_id", "text"),
                                        table(spark, folder, "benchmark"))
    return hits.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                       decontaminate.contaminated().alias("contaminated"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sites share."""
    return lines.drop_widespread_lines(table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages as WARC files and lists the records found in them."""
    return warc.archived_pages(spark, table(spark, folder, "pages"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings around 40 centroids, with each vector's distance and its centroid's digest."""
    return centroids.cluster_report(*centroids.nearest_centroids(table(spark, folder, "embeddings")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words, and the one to keep of each."""
    return minhash.near_copies(table(spark, folder, "documents"), n=4)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer lie to each other in every document."""
    return alignment.aligned(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                             tokenizer_path("piece_bpe_32k.model"))
