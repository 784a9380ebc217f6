"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept. :func:`run`
stores every stage's result before the next one reads it, so that a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import decontaminate, language, lines, ngrams, packing
from sitelens.llm.common import free_name, stored
from sitelens.llm.queries import table, tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model recognises; those without letters, null texts among them, go.

    Repeated rows are judged alike.
    """
    model, found = language.learn(docs), free_name(docs, "found")
    return docs.withColumn(found, language.identify(F.col("text"), model, spark)).where(f"{found}.accepted").drop(found)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that ten or more sites share; documents with nothing else go.

    Null texts stay as they are, and repeated rows are changed alike.
    """
    dropped = free_name(docs, "lines_dropped")
    cleaned = lines.drop_widespread_lines(docs, count=dropped)
    emptied = (F.col(dropped) > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).drop(dropped)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Near copies share at least 0.8 of their runs of five words. Null texts and
    those without words have no copies. Rows that repeat an id stay or go together.
    """
    groups = ngrams.similar_groups(docs, n=5, similarity=0.8)
    copies = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("id")), "copies")
    return ngrams.without(docs, copies)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those of which a twentieth or more stands in the benchmark. Null texts stay."""
    hits = free_name(docs, "hits")
    found = decontaminate.benchmark_hits(docs, table(spark, sf_dir, "benchmark"), name=hits)
    return found.where(~decontaminate.contaminated(hits)).drop(hits)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, a row for each piece of a document."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json")).withColumnRenamed("doc", "doc_id")


STAGES = [
    ("languages", keep_known_languages),
    ("boilerplate", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
