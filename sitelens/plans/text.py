"""Text jobs over a folder holding raw_pages, stop_words and term_stems.

Each public function takes (spark, root) and returns a DataFrame: site
documents, tokens, stop words, term statistics, the token and feature
tables, and keyword views over the weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions import text as tx
from sitelens.operators import documents as docs
from sitelens.operators import features as feat
from sitelens.operators.ordering import dense_rank_desc
from sitelens.operators.partitioning import spread
from sitelens.operators.pages import page_records, successful_pages
from sitelens.session import work_dir
from sitelens.sources import stages, stopwords, tables


# -- inputs -----------------------------------------------------------------

def stopword_list(spark: SparkSession, root: str) -> list[str] | DataFrame:
    """The full stop-word set; a very large one stays a table."""
    return stopwords.word_list(stopwords.stopword_set(spark, stopwords.read_stopwords(spark, root)))


class Corpus:
    """Raw pages of one folder with the tokens and statistics built on them."""

    def __init__(self, spark: SparkSession, raw: DataFrame, words: list[str] | DataFrame, compat: bool = False,
                 min_df=feat.MIN_DF, max_df=feat.MAX_DF):
        self.spark, self.raw, self.words, self.compat = spark, raw, words, compat
        self.min_df, self.max_df = min_df, max_df
        self._stats: feat.TermStatistics | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kw) -> "Corpus":
        return cls(spark, spread(tables.raw_pages(spark, root)), stopword_list(spark, root), **kw)

    @classmethod
    def from_token_table(cls, spark: SparkSession, tokens: DataFrame, min_df=feat.MIN_DF,
                         max_df=feat.MAX_DF) -> "Corpus":
        """Starts from a stored token table, whose texts are clean already."""
        corpus = cls(spark, tokens, [], min_df=min_df, max_df=max_df)
        corpus._stats = feat.TermStatistics.build(docs.token_rows(tokens), docs.token_table_sites(tokens), min_df, max_df)
        return corpus

    def tokens(self) -> DataFrame:
        return docs.page_tokens(self.raw, self.words, self.compat)

    def sites(self) -> DataFrame:
        return docs.sites(self.raw)

    @property
    def stats(self) -> feat.TermStatistics:
        if self._stats is None:
            self._stats = feat.TermStatistics.build(self.tokens(), self.sites(), self.min_df, self.max_df)
        return self._stats


# -- documents and tokens -----------------------------------------------------

def site_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per site: all titles, then all texts, earliest date."""
    return docs.site_documents(tables.raw_pages(spark, root))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of every site document, case kept."""
    return docs.document_word_tokens(site_documents(spark, root))


def read_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The user stop-word list, exactly as written."""
    return stopwords.read_stopwords(spark, root)


def stopword_set(spark: SparkSession, root: str) -> DataFrame:
    """Standard English and German stop words plus the user's."""
    return stopwords.stopword_set(spark, stopwords.read_stopwords(spark, root))


def clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lower-case ASCII token list per site."""
    raw = tables.raw_pages(spark, root)
    return docs.site_clean_tokens(raw, stopword_list(spark, root)).select("site", "tokens")


def clean_tokens_compat(spark: SparkSession, root: str) -> DataFrame:
    """Token lists with the original scripts' first-character filter."""
    raw = tables.raw_pages(spark, root)
    return docs.site_clean_tokens(raw, stopword_list(spark, root), compat=True).select("site", "tokens")


def _store_and_read(spark: SparkSession, df: DataFrame, stage: str, name: str, root: str) -> DataFrame:
    kind, path = stages.store_stage(df, root, stage, name)
    if kind == "backup":
        return stages.read_backup(spark, path, stage)
    return stages.read_stage(spark, root, stage, name)


def build_token_table_into(spark: SparkSession, raw: DataFrame, words: list[str] | DataFrame, stage_root: str,
                           name: str, compat: bool = False, stems=None) -> DataFrame:
    """Build the token stage of dataset ``name`` under ``stage_root``,
    replacing any earlier version (backup file when the write fails).
    ``stems`` maps tokens to stems, see :func:`sitelens.functions.text.clean_tokens`."""
    return _store_and_read(spark, docs.token_table(raw, words, compat, stems), "token", name, stage_root)


def build_token_table(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """The stored token table: one cleaned token string per site."""
    raw = tables.raw_pages(spark, root)
    return build_token_table_into(spark, raw, stopword_list(spark, root), work_dir(spark, "stages"),
                                  "pages", compat)


def build_token_table_compat(spark: SparkSession, root: str) -> DataFrame:
    """The token table with the original scripts' first-character filter."""
    return build_token_table(spark, root, compat=True)


# -- term statistics ----------------------------------------------------------

def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every term in every site, before pruning."""
    return Corpus.from_folder(spark, root).stats.tf


def relative_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of each site's tokens taken by each term."""
    return Corpus.from_folder(spark, root).stats.relative_frequency()


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of sites containing each term, with N."""
    return Corpus.from_folder(spark, root).stats.document_frequency()


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Terms inside the document-frequency band with ids and idf."""
    return Corpus.from_folder(spark, root).stats.vocabulary()


def vocabulary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-site counts of vocabulary terms with df and idf."""
    return Corpus.from_folder(spark, root).stats.vocabulary_counts()


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Normalised TF-IDF of every present vocabulary term per site."""
    return Corpus.from_folder(spark, root).stats.tfidf().select("site", "term", "tfidf")


def term_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every vocabulary term in every site, zero counts included."""
    return Corpus.from_folder(spark, root).stats.dense_ranks()


def build_feature_table_into(spark: SparkSession, corpus: Corpus, stage_root: str, name: str,
                             dense: bool = True) -> DataFrame:
    """Build the feat stage of dataset ``name`` under ``stage_root``,
    replacing any earlier version (backup file when the write fails)."""
    stats = corpus.stats
    table = stats.dense_features() if dense else stats.sparse_features()
    return _store_and_read(spark, table, "feat", name, stage_root)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The nine-column feature table: every site with every vocabulary term."""
    return build_feature_table_into(spark, Corpus.from_folder(spark, root), work_dir(spark, "stages"), "pages")


def build_feature_table_sparse(spark: SparkSession, root: str) -> DataFrame:
    """The feature table without its zero rows."""
    return build_feature_table_into(spark, Corpus.from_folder(spark, root), work_dir(spark, "stages"),
                                    "pages", dense=False)


# -- views over the weights ---------------------------------------------------

def top_terms(weights: DataFrame, n: int = 5) -> DataFrame:
    """site, position, term, tfidf: the n heaviest terms of each site."""
    top = feat.top_by(weights, "site", n, F.col("tfidf").desc(), F.col("term"))
    return top.select("site", F.col("position").cast("int"), "term", "tfidf")


def site_top_terms(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five terms that best characterise each website."""
    return top_terms(Corpus.from_folder(spark, root).stats.tfidf(), n)


def corpus_top_terms(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The most frequent cleaned terms of the corpus with their site counts."""
    tf = Corpus.from_folder(spark, root).stats.tf
    totals = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    w = Window.orderBy(F.col("total").desc(), "term")
    ranked = totals.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select(F.col("position").cast("int"), "term",
                         F.col("total").cast("bigint"), F.col("df").cast("bigint"))


def site_term_history(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent terms of each site at each stored crawl date.

    Each crawl of a site is counted on its own, so a site whose wording moves
    shows it from one date to the next. ``rtf`` is the term's share of the
    crawl's tokens.
    """
    crawls = tables.raw_pages(spark, root).withColumn("main", F.struct("main", "date"))
    tf = feat.term_frequency(docs.page_tokens(crawls, stopword_list(spark, root)))
    shares = tf.withColumn("rtf", F.col("tf") / F.sum("tf").over(Window.partitionBy("site")))
    top = feat.top_by(shares, "site", n, F.col("tf").desc(), "term")
    return top.select("site.main", "site.date", F.col("position").cast("int"), "term", F.col("tf").cast("bigint"),
                      "rtf").withColumnRenamed("main", "site")


# An example keyword query: terms of the bundled sample crawl that a quarter
# to a half of its sites use. Pass your own words to term_search.
DEFAULT_QUERY = ("kleaquyr", "drydoutryrk", "liotond", "pytan")


def search_terms(weights: DataFrame, vocab: DataFrame, words) -> DataFrame:
    """site, score, matched, rank for a set of query words.

    Words are lower-cased and trimmed, matched exactly against vocabulary
    terms, and repeated words count once.
    """
    query = sorted({w.strip().lower() for w in words if w is not None} - {""})
    matched = vocab.where(F.col("term").isin(query)).select("term")
    hits = weights.join(matched, "term")
    scores = hits.groupBy("site").agg(F.sum("tfidf").alias("score"),
                                      F.count(F.lit(1)).cast("int").alias("matched"))
    scores = scores.where(F.col("score") > 0)
    ranked = dense_rank_desc(scores, "score")
    return ranked.select("site", "score", "matched", F.col("rank").cast("bigint"))


def term_search(spark: SparkSession, root: str, words=DEFAULT_QUERY) -> DataFrame:
    """Sites ranked by summed TF-IDF of the query words."""
    stats = Corpus.from_folder(spark, root).stats
    return search_terms(stats.tfidf(), stats.vocabulary(), words)


def apply_stems(spark: SparkSession, root: str) -> DataFrame:
    """Term counts per site after mapping words to stems with the stem table.

    Tokens are cleaned up to stop-word removal and counted. The distinct words
    are then mapped to their stems and pass the remaining cleaning steps
    (ASCII only, three or more characters).
    """
    words = stopword_list(spark, root)
    stems = tables.term_stems(spark, root).select("term", "stem").distinct()
    pages = spread(tables.raw_pages(spark, root)).select(F.col("main").alias("site"), F.concat_ws(" ", "title", "text").alias("text"))
    joined = isinstance(words, DataFrame)
    tokens = tx.drop_stopwords(tx.text_tokens_before_stopwords("text"), [] if joined else words)
    counted = feat.term_frequency(pages.select("site", F.explode(tokens).alias("term")))
    if joined:
        counted = docs.without_stopwords(counted, words)
    stemmed = counted.join(stems, "term", "left").select("site", F.coalesce("stem", "term").alias("term"), "tf")
    return (stemmed.where(tx.is_clean_after_stopwords("term"))
            .groupBy("site", "term").agg(F.sum("tf").alias("tf")))


def response_top_terms(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Straight from fetched pages to each site's five heaviest terms."""
    raw = page_records(successful_pages(tables.page_responses(spark, root)))
    corpus = Corpus(spark, raw, stopword_list(spark, root))
    return top_terms(corpus.stats.tfidf(), n)

# DuckDB statement of read_stopwords over the stop_words table, for tests.
READ_STOPWORDS_SQL = """
SELECT DISTINCT word FROM stop_words WHERE word <> ''
"""

# DuckDB statement of site_documents over raw_pages, for tests: every title
# in page order, then every text, each with CR LF, LF and NBSP made spaces.
SITE_DOCUMENTS_SQL = r"""
WITH pages AS (
  SELECT main, url, date, coalesce(title, '') AS title, coalesce(text, '') AS text FROM raw_pages)
SELECT main AS site,
  string_agg(replace(replace(replace(title, chr(13) || chr(10), ' '), chr(10), ' '), chr(160), ' '), ' '
             ORDER BY url, date, title, text)
  || ' ' ||
  string_agg(replace(replace(replace(text, chr(13) || chr(10), ' '), chr(10), ' '), chr(160), ' '), ' '
             ORDER BY url, date, title, text) AS text,
  min(date) AS date
FROM pages GROUP BY main
"""

# -- DuckDB statements of the token chain, for tests ---------------------------
# DuckDB's regular expressions have no look-ahead and an ASCII-only \s, so
# white space is spelled out, and a ',' or ':' before a digit is set aside
# in a private-use character while the other ones become spaces.
_WS = r"\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}"
_SEPARATORS = _WS + r'()\[\]{}<>"\x{201C}\x{201D}\x{201E}\x{00AB}\x{00BB}\x{2018}\x{2019}`;@#$%&?!*'
# Placeholder for the engine's standard stop words, which only a running
# Spark session can list; see with_standard_stopwords.
STANDARD_STOPWORDS_SLOT = "__STANDARD_STOPWORDS__"


def with_standard_stopwords(sql: str, words: list[str] | DataFrame) -> str:
    """``sql`` with the standard stop-word list filled in as string literals."""
    return sql.replace(STANDARD_STOPWORDS_SLOT, ", ".join("'" + w.replace("'", "''") + "'" for w in words))


def _token_chain_sql(latin_first: str) -> str:
    """CTEs ending in ``cleaned(site, page, piece, pos, w)`` and ``sites(site, date)``."""
    return rf"""
WITH stop AS (
  SELECT unnest([{STANDARD_STOPWORDS_SLOT}]) AS word UNION SELECT word FROM stop_words WHERE word <> ''),
sites AS (SELECT main AS site, min(date) AS date FROM raw_pages GROUP BY main),
pages AS (
  SELECT main AS site, coalesce(title, '') AS title, coalesce(text, '') AS text,
    row_number() OVER (PARTITION BY main ORDER BY url, date, coalesce(title, ''), coalesce(text, '')) AS page
  FROM raw_pages),
pieces AS (
  SELECT site, page, 0 AS piece, title AS s FROM pages UNION ALL SELECT site, page, 1, text FROM pages),
spaced AS (
  SELECT site, page, piece,
    replace(replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(replace(replace(replace(s, chr(13) || chr(10), ' '), chr(10), ' '), chr(160), ' '),
        '[{_SEPARATORS}]|--|\.{{2,}}', ' ', 'g'),
      ',([0-9])', chr(57344) || '\1', 'g'), ':([0-9])', chr(57345) || '\1', 'g'), '[,:]', ' ', 'g'),
      chr(57345), ':'), chr(57344), ',') AS s
  FROM pieces),
words AS (
  SELECT site, page, piece, generate_subscripts(parts, 1) AS pos, unnest(parts) AS w
  FROM (SELECT site, page, piece, string_split(s, ' ') AS parts FROM spaced)),
trimmed AS (
  SELECT site, page, piece, pos,
    regexp_replace(regexp_replace(w, '[.'']+$', ''), '(''s|''m|''d|''ll|''re|''ve|n''t)$', '') AS w
  FROM words WHERE w <> ''),
stripped AS (
  SELECT site, page, piece, pos, regexp_replace(w, '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{{|}}~]', '', 'g') AS w
  FROM trimmed WHERE w <> '' AND length(w) >= 4),
letters AS (
  SELECT site, page, piece, pos, lower(w) AS w FROM stripped
  WHERE regexp_full_match(w, '\pL+') AND regexp_matches(w, '{latin_first}') AND NOT contains(w, 'İ')),
cleaned AS (
  SELECT * FROM letters
  WHERE w NOT IN (SELECT word FROM stop) AND regexp_full_match(w, '[\x00-\x7F]*') AND length(w) >= 3)
"""


_CHAIN = _token_chain_sql(r"^[\x{0000}-\x{024F}\x{1E00}-\x{1EFF}]")
_CHAIN_COMPAT = _token_chain_sql(r"^[A-Zux]")

CLEAN_TOKENS_SQL = _CHAIN + """
SELECT sites.site, coalesce(t.tokens, []::VARCHAR[]) AS tokens FROM sites LEFT JOIN (
  SELECT site, list(w ORDER BY piece, page, pos) AS tokens FROM cleaned GROUP BY site) t ON sites.site = t.site
"""
CLEAN_TOKENS_COMPAT_SQL = _CHAIN_COMPAT + CLEAN_TOKENS_SQL[len(_CHAIN):]
BUILD_TOKEN_TABLE_SQL = _CHAIN + """
SELECT sites.site, coalesce(t.text, '') AS text, sites.date FROM sites LEFT JOIN (
  SELECT site, string_agg(w, ' ' ORDER BY piece, page, pos) AS text FROM cleaned GROUP BY site) t
  ON sites.site = t.site
"""
TERM_FREQUENCY_SQL = _CHAIN + """
SELECT site, w AS term, COUNT(*) AS tf FROM cleaned GROUP BY site, w
"""
DOCUMENT_FREQUENCY_SQL = _CHAIN + """
SELECT w AS term, COUNT(DISTINCT site) AS df, (SELECT COUNT(*) FROM sites) AS n_sites FROM cleaned GROUP BY w
"""
CORPUS_TOP_TERMS_SQL = _CHAIN + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, term) AS INTEGER) AS position, term, total, df FROM (
  SELECT w AS term, COUNT(*) AS total, COUNT(DISTINCT site) AS df FROM cleaned GROUP BY w)
QUALIFY position <= 100
"""
# Every site with every vocabulary term (df within 5% .. 90% of the sites).
TERM_RANK_SQL = _CHAIN + """
, tf AS (SELECT site, w AS term, COUNT(*) AS tf FROM cleaned GROUP BY site, w),
n AS (SELECT CAST(COUNT(*) AS DOUBLE) AS n FROM sites),
vocab AS (
  SELECT term FROM tf GROUP BY term
  HAVING COUNT(*) >= 0.05 * (SELECT n FROM n) AND COUNT(*) <= 0.90 * (SELECT n FROM n)),
grid AS (
  SELECT sites.site, vocab.term, coalesce(tf.tf, 0) AS tf
  FROM sites CROSS JOIN vocab LEFT JOIN tf ON tf.site = sites.site AND tf.term = vocab.term)
SELECT site, term, tf, dense_rank() OVER (PARTITION BY site ORDER BY tf DESC) AS rank FROM grid
"""
APPLY_STEMS_SQL = _CHAIN.replace(
    "cleaned AS (\n  SELECT * FROM letters\n  WHERE w NOT IN (SELECT word FROM stop) AND",
    "unstopped AS (SELECT * FROM letters WHERE w NOT IN (SELECT word FROM stop)),\n"
    "stems AS (SELECT DISTINCT term, stem FROM term_stems),\n"
    "cleaned AS (\n  SELECT site, page, piece, pos, coalesce(stem, w) AS w FROM unstopped\n"
    "  LEFT JOIN stems ON stems.term = unstopped.w\n  WHERE") .replace(
    "regexp_full_match(w, '[\\x00-\\x7F]*') AND length(w) >= 3)",
    "regexp_full_match(coalesce(stem, w), '[\\x00-\\x7F]*') AND length(coalesce(stem, w)) >= 3)") + """
SELECT site, w AS term, COUNT(*) AS tf FROM cleaned GROUP BY site, w
"""
