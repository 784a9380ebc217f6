"""Site documents and tokens.

A document is a site, not a page: all titles of the site's pages, then all
their texts. Tokens never span white space, and the pieces of a document are
joined with a space, so a site's tokens are its pages' tokens taken in page
order. Term statistics therefore work on one token row per page and sum by
site; only the jobs whose output *is* one cell per site (site documents,
token lists, the token table) bring a site's pages together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions import text as tx

# Page order inside a site document.
PAGE_ORDER = ["url", "date", "copy"]


def sites(raw: DataFrame) -> DataFrame:
    """One row per site (distinct ``main``) with its earliest date.

    Sites without any token left still count, so N comes from here and not
    from the token rows.
    """
    return raw.groupBy(F.col("main").alias("site")).agg(F.min("date").alias("date"))


def _pages(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("main").alias("site"), "url", "date",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _numbered_pages(raw: DataFrame) -> DataFrame:
    """Pages with ``copy``, which tells apart the rows of one URL and date, in the order of their text.

    ``url``, ``date`` and ``copy`` then give a page's place in its site's
    document. Rows meet by URL and date only, so a large site stays spread
    over many tasks until its pages have been cleaned.
    """
    same_page = Window.partitionBy("site", "url", "date").orderBy("title", "text")
    return _pages(raw).withColumn("copy", F.row_number().over(same_page))


def site_documents(raw: DataFrame) -> DataFrame:
    """site, text, date: every title in page order, then every text, with
    line breaks normalised in each piece and pieces joined by one space."""
    page = F.struct(*PAGE_ORDER, tx.normalize_breaks("title").alias("title"), tx.normalize_breaks("text").alias("text"))
    docs = _numbered_pages(raw).groupBy("site").agg(
        F.array_sort(F.collect_list(page)).alias("pages"), F.min("date").alias("date"))
    pieces = F.concat(F.transform("pages", lambda p: p["title"]), F.transform("pages", lambda p: p["text"]))
    return docs.select("site", F.array_join(pieces, " ").alias("text"), "date")


def document_word_tokens(docs: DataFrame) -> DataFrame:
    """site, tokens: word tokens of each site document, case kept."""
    return docs.select("site", tx.word_tokens("text").alias("tokens"))


def without_stopwords(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Rows whose ``term`` is not in the ``word`` column of ``words``, however many there are."""
    return terms.join(words.select(F.col("word").alias("term")).distinct(), "term", "left_anti")


def site_clean_tokens(raw: DataFrame, stopwords: list[str] | DataFrame, compat: bool = False,
                      stems: Callable[[Column], Column] | None = None) -> DataFrame:
    """site, tokens, date: the cleaned token list of every site, empty sites included.

    Pages are cleaned before their site's rows meet, so only the cleaned
    token arrays are brought together per site, in document order.
    ``stopwords`` is a list, or a table with a column ``word``. ``stems`` maps
    an array of tokens to their stems (see :func:`sitelens.functions.text.clean_tokens`).
    """
    if isinstance(stopwords, DataFrame):
        return _site_clean_tokens_joined(raw, stopwords, compat, stems)
    cleaned = _numbered_pages(raw).select(
        "site", *PAGE_ORDER,
        tx.text_clean_tokens("title", stopwords, compat, stems).alias("title_tokens"),
        tx.text_clean_tokens("text", stopwords, compat, stems).alias("text_tokens"),
    )
    page = F.struct(*PAGE_ORDER, "title_tokens", "text_tokens")
    per_site = cleaned.groupBy("site").agg(
        F.array_sort(F.collect_list(page)).alias("pages"), F.min("date").alias("date"))
    tokens = F.concat(
        F.flatten(F.transform("pages", lambda p: p["title_tokens"])),
        F.flatten(F.transform("pages", lambda p: p["text_tokens"])),
    )
    return per_site.select("site", tokens.alias("tokens"), "date")


def _site_clean_tokens_joined(raw: DataFrame, stopwords: DataFrame, compat: bool,
                              stems: Callable[[Column], Column] | None) -> DataFrame:
    """site_clean_tokens with a row for each token, which carries its place in the document."""
    pieces = F.array(tx.text_tokens_before_stopwords("title", compat), tx.text_tokens_before_stopwords("text", compat))
    tokens = (_numbered_pages(raw).select("site", *PAGE_ORDER, F.posexplode(pieces).alias("piece", "tokens"))
              .select("site", *PAGE_ORDER, "piece", F.posexplode("tokens").alias("pos", "term")))
    left = without_stopwords(tokens, stopwords)
    if stems:
        left = left.withColumn("term", stems(F.array("term"))[0])
    kept = left.where(tx.is_clean_after_stopwords("term"))
    place = F.struct("piece", *PAGE_ORDER, "pos", "term")
    per_site = kept.groupBy("site").agg(F.array_sort(F.collect_list(place)).alias("places"))
    ordered = F.coalesce(F.transform("places", lambda p: p["term"]), F.array().cast("array<string>"))
    return (sites(raw).alias("s").join(per_site.alias("p"), F.col("s.site").eqNullSafe(F.col("p.site")), "left")
            .select("s.site", ordered.alias("tokens"), "date"))


def token_table(raw: DataFrame, stopwords: list[str] | DataFrame, compat: bool = False,
                stems: Callable[[Column], Column] | None = None) -> DataFrame:
    """The stored token table: site, text (cleaned tokens joined by spaces), date."""
    return site_clean_tokens(raw, stopwords, compat, stems).select(
        "site", tx.token_text("tokens").alias("text"), "date")


def page_tokens(raw: DataFrame, stopwords: list[str] | DataFrame, compat: bool = False) -> DataFrame:
    """site, term: one row per cleaned token of every page, in no order.

    This is the scalable input of all term statistics: it is a narrow
    projection of the raw table, with no per-site grouping.
    """
    # Tokens never span white space, so a page's title and text joined by a
    # space give the same tokens as the two pieces apart, with one cleaning
    # expression instead of two.
    page_text = F.concat_ws(" ", "title", "text")
    pages = _pages(raw).select("site", page_text.alias("page_text"))
    if isinstance(stopwords, DataFrame):
        terms = pages.select("site", F.explode(tx.text_tokens_before_stopwords("page_text", compat)).alias("term"))
        return without_stopwords(terms, stopwords).where(tx.is_clean_after_stopwords("term")).select("site", "term")
    tokens = tx.text_clean_tokens("page_text", stopwords, compat)
    return pages.select("site", F.explode(tokens).alias("term"))


def token_rows(token_table_df: DataFrame) -> DataFrame:
    """site, term rows of a stored token table (text split at single spaces)."""
    return token_table_df.select("site", F.explode(tx.split_token_text("text")).alias("term"))


def token_table_sites(token_table_df: DataFrame) -> DataFrame:
    """site, date of a stored token table."""
    return token_table_df.select("site", "date")
