"""Queries whose result plain SQL can state, compared with DuckDB over the
same tables, on the regular and the odd-rows folders."""

import pytest
import sql_views
from sql_views import bag, sql_rows

from sitelens.plans import crawl, monitoring, stages, text
from sitelens.sources import stopwords

CASES = [
    (crawl.url_origins, crawl.URL_ORIGINS_SQL),
    (crawl.read_seeds, crawl.READ_SEEDS_SQL),
    (crawl.robots_rules, crawl.ROBOTS_RULES_SQL),
    (crawl.robots_rules_compat, crawl.ROBOTS_RULES_COMPAT_SQL),
    (crawl.allowed_seeds, crawl.ALLOWED_SEEDS_SQL),
    (text.site_documents, text.SITE_DOCUMENTS_SQL),
    (stages.latest_responses, stages.LATEST_RESPONSES_SQL),
    (stages.merge_raw_pages, stages.MERGE_RAW_PAGES_SQL),
    (text.read_stopwords, text.READ_STOPWORDS_SQL),
    (monitoring.daily_fetch_volume, monitoring.DAILY_FETCH_VOLUME_SQL),
]


def _spark_rows(df):
    return bag(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert _spark_rows(job(spark, root)) == sql_rows(root, sql)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_check_raw_table_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert _spark_rows(stages.check_raw_table(spark, root)) == sql_rows(root, stages.CHECK_RAW_TABLE_SQL)


TOKEN_CHAIN = [
    (text.clean_tokens, text.CLEAN_TOKENS_SQL),
    (text.clean_tokens_compat, text.CLEAN_TOKENS_COMPAT_SQL),
    (text.build_token_table, text.BUILD_TOKEN_TABLE_SQL),
    (text.term_frequency, text.TERM_FREQUENCY_SQL),
    (text.document_frequency, text.DOCUMENT_FREQUENCY_SQL),
    (text.corpus_top_terms, text.CORPUS_TOP_TERMS_SQL),
    (text.term_rank, text.TERM_RANK_SQL),
    (text.apply_stems, text.APPLY_STEMS_SQL),
]


def _lists_as_tuples(rows):
    return bag(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.mark.parametrize("job,sql", TOKEN_CHAIN, ids=[c[0].__name__ for c in TOKEN_CHAIN])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_token_chain_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    statement = text.with_standard_stopwords(sql, stopwords.standard_stopwords())
    want = _lists_as_tuples(sql_views.connect(root).execute(statement).fetchall())
    assert _lists_as_tuples(job(spark, root).collect()) == want
