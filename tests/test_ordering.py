"""Global positions and dense ranks over many partitions, on rows built here."""

import random

from pyspark.sql import functions as F

from sitelens.operators.ordering import dense_rank_desc, global_positions


def test_positions_follow_the_global_order(spark):
    rng = random.Random(7)
    words = [f"w{rng.randrange(10**6):06d}x{i}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in words], "term string").repartition(13)
    got = {r["term"]: r["position"] for r in global_positions(df, [F.col("term")]).collect()}
    assert got == {w: i for i, w in enumerate(sorted(words))}


def test_dense_rank_of_repeated_values(spark):
    values = [3.5, 1.0, 3.5, 2.25, 1.0, 9.0, 2.25, 2.25]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, score double").repartition(5)
    got = {r["id"]: r["rank"] for r in dense_rank_desc(df, "score").collect()}
    distinct = sorted(set(values), reverse=True)
    assert got == {i: distinct.index(v) + 1 for i, v in enumerate(values)}


def test_empty_input(spark):
    df = spark.createDataFrame([], "term string")
    assert global_positions(df, [F.col("term")]).count() == 0


def test_ranks_of_scores_that_change_when_worked_out_again(spark):
    df = spark.range(200).select("id", F.rand().alias("score"))
    assert dense_rank_desc(df, "score").count() == 200
