"""Tokens, cleaning and term statistics: examples on rows built here and a
brute-force recomputation of the statistics over the small tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitelens.functions import text as tx
from sitelens.operators import documents as docs
from sitelens.plans import text
from sitelens.plans.text import Corpus
from sitelens.sources import stopwords


def _tokens_of(spark, value, column):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(column(F.col("t")).alias("x")).first()["x"]


@pytest.mark.parametrize("value,expected", [
    ("E-Mail 24/7 v2.4 Data,", ["E-Mail", "24/7", "v2.4", "Data"]),
    ("1,000 people at 10:30, then: more", ["1,000", "people", "at", "10:30", "then", "more"]),
    ("wait... (yes) “quoted” it's don't we'll", ["wait", "yes", "quoted", "it", "do", "we"]),
    ("a--b c;d", ["a", "b", "c", "d"]),
    ("", []),
])
def test_word_tokens(spark, value, expected):
    assert _tokens_of(spark, value, tx.word_tokens) == expected


@pytest.mark.parametrize("value,expected", [
    ("E-Mail API A-BC Web3", ["email", "abc"]),
    ("About Diese Daten", ["daten"]),
    ("Größe Москва Café", []),
    ("Data, data; Data!", ["data", "data", "data"]),
])
def test_clean_tokens_examples(spark, value, expected):
    words = stopwords.standard_stopwords()
    assert _tokens_of(spark, value, lambda c: tx.text_clean_tokens(c, words)) == expected


def test_clean_tokens_are_lower_ascii_words(spark, small):
    tokens = text.clean_tokens(spark, small).select(F.explode("tokens").alias("t"))
    assert tokens.where(~F.col("t").rlike("^[a-z]{3,}$")).count() == 0


def test_user_stop_words_kept_as_written(spark, odd):
    words = [r["word"] for r in text.read_stopwords(spark, odd).collect()]
    assert "" not in words
    raw = [r["word"] for r in spark.read.parquet(f"{odd}/stop_words.parquet").collect()]
    assert set(words) == {w for w in raw if w != ""}


def _brute_force(site_tokens, min_df=0.05, max_df=0.90):
    n = len(site_tokens)
    tf = {s: Counter(t) for s, t in site_tokens.items()}
    df = Counter(term for counts in tf.values() for term in counts)
    vocab = sorted(t for t, d in df.items() if min_df * n <= d <= max_df * n)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    weights = {}
    for site, counts in tf.items():
        w = {t: counts[t] * idf[t] for t in vocab if counts.get(t)}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            weights[(site, t)] = v / norm if norm else 0.0
    return tf, df, vocab, idf, weights


@pytest.fixture(scope="module")
def corpus_check(spark, small):
    site_tokens = {r["site"]: list(r["tokens"]) for r in text.clean_tokens(spark, small).collect()}
    return site_tokens, _brute_force(site_tokens)


def test_term_frequency_matches_brute_force(spark, small, corpus_check):
    _, (tf, _, _, _, _) = corpus_check
    got = {(r["site"], r["term"]): r["tf"] for r in text.term_frequency(spark, small).collect()}
    assert got == {(s, t): c for s, counts in tf.items() for t, c in counts.items()}


def test_vocabulary_and_tfidf_match_brute_force(spark, small, corpus_check):
    _, (_, df, vocab, idf, weights) = corpus_check
    got_vocab = text.vocabulary(spark, small).orderBy("term_id").collect()
    assert [r["term"] for r in got_vocab] == vocab
    assert [r["term_id"] for r in got_vocab] == list(range(len(vocab)))
    assert all(r["df"] == df[r["term"]] and math.isclose(r["idf"], idf[r["term"]]) for r in got_vocab)
    got = {(r["site"], r["term"]): r["tfidf"] for r in text.tfidf_weights(spark, small).collect()}
    assert got.keys() == weights.keys()
    assert all(math.isclose(got[k], weights[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)


def test_token_table_round_trips_to_the_same_tokens(spark, small, corpus_check):
    site_tokens, _ = corpus_check
    stored = text.build_token_table(spark, small)
    back = {r["site"]: r["t"] for r in stored.select("site", tx.split_token_text("text").alias("t")).collect()}
    assert back == site_tokens


def test_term_rank_has_no_gaps(spark, small):
    ranks = text.term_rank(spark, small)
    per_site = ranks.groupBy("site").agg(F.max("rank").alias("top"), F.countDistinct("rank").alias("n"))
    assert per_site.where(F.col("top") != F.col("n")).count() == 0


def test_vocabulary_idf_example(spark):
    # Four made-up sites: df 3 of N = 4 gives idf ln(5/4) + 1.
    rows = [("s1", "alpha beta"), ("s2", "alpha beta"), ("s3", "alpha gamma"), ("s4", "delta")]
    raw = spark.createDataFrame([(s, s + "/p", "", t, None) for s, t in rows],
                                "main string, url string, title string, text string, date date")
    corpus = Corpus(spark, raw, [], min_df=0.5, max_df=0.75)
    vocab = {r["term"]: (r["df"], r["idf"]) for r in corpus.stats.vocabulary().collect()}
    assert set(vocab) == {"alpha", "beta"}
    assert math.isclose(vocab["alpha"][1], 1.223144, rel_tol=1e-6)


def test_empty_band_fails(spark):
    raw = spark.createDataFrame([("s1", "s1/p", "", "alpha", None)],
                                "main string, url string, title string, text string, date date")
    with pytest.raises(ValueError):
        Corpus(spark, raw, [], min_df=2, max_df=3).stats.vocabulary()


def test_site_documents_join_titles_then_texts(spark):
    raw = spark.createDataFrame([
        ("s", "s/b", "Title B", "text b\r\nline", None),
        ("s", "s/a", "Title A", "text a", None),
        ("t", "t/a", None, None, None),
    ], "main string, url string, title string, text string, date date")
    got = {r["site"]: r["text"] for r in docs.site_documents(raw).collect()}
    assert got["s"] == "Title A Title B text a text b line"
    assert got["t"] == " "


def test_term_search_matches_summed_weights(spark, small):
    weights = {}
    for r in text.tfidf_weights(spark, small).collect():
        weights.setdefault(r["site"], {})[r["term"]] = r["tfidf"]
    vocab = {r["term"] for r in text.vocabulary(spark, small).collect()}
    terms = sorted(vocab)[:3]
    words = [f"  {terms[0].upper()} ", terms[0], terms[1].title(), terms[2], "notaword"]
    got = {r["site"]: (round(r["score"], 9), r["matched"], r["rank"])
           for r in text.term_search(spark, small, words).collect()}
    scores = {}
    for site, w in weights.items():
        hits = [w[t] for t in terms if t in w]
        if sum(hits) > 0:
            scores[site] = (round(sum(hits), 9), len(hits))
    distinct = sorted({s for s, _ in scores.values()}, reverse=True)
    assert got == {site: (s, m, distinct.index(s) + 1) for site, (s, m) in scores.items()}


def test_large_stop_word_lists_give_the_same_rows(spark, odd, monkeypatch):
    jobs = (text.clean_tokens, text.clean_tokens_compat, text.term_frequency, text.apply_stems)
    rows = lambda: [sorted(map(repr, job(spark, odd).collect())) for job in jobs]
    listed = rows()
    monkeypatch.setattr(stopwords.word_list, "__defaults__", (2,))
    assert not isinstance(text.stopword_list(spark, odd), list)
    assert rows() == listed


def test_pages_are_cleaned_before_their_site_meets(spark, small):
    plan = text.clean_tokens(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    cleaning, by_url = plan.index("regexp_extract_all"), plan.index("Window")
    assert plan.index("Aggregate") < cleaning < by_url


def test_unreadable_stop_words_give_no_words(spark, tmp_path):
    assert stopwords.read_stopwords(spark, str(tmp_path / "no-such-folder")).count() == 0
    assert stopwords.read_stopword_lines(spark, str(tmp_path / "missing.txt")).count() == 0


def test_stop_word_file_lines_kept_as_written(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("Daten\n  padded \n\nwort\nwort\n")
    words = sorted(r["word"] for r in stopwords.read_stopword_lines(spark, str(tmp_path / "stop.txt")).collect())
    assert words == ["  padded ", "Daten", "wort"]
