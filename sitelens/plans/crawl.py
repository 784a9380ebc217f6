"""Crawl jobs over a folder of crawl tables (seed_urls, robots_files,
page_responses). Each function takes (spark, root) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import crawl as ops
from sitelens.operators import pages as page_ops
from sitelens.operators import schedule
from sitelens.operators.robots import robots_block_report as block_report
from sitelens.operators.robots import robots_rules as rules_of
from sitelens.session import checkpointed
from sitelens.sources import seeds as seed_source
from sitelens.sources import tables


def _inputs(spark: SparkSession, root: str):
    seeds = seed_source.read_seeds(tables.seed_urls(spark, root))
    robots = tables.robots_files(spark, root)
    responses = tables.page_responses(spark, root)
    return seeds, robots, responses


def read_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank seed lines, exactly as written, with origin and validity."""
    return seed_source.read_seeds(tables.seed_urls(spark, root))


def url_origins(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched URL with its site origin and number of log rows."""
    return page_ops.url_origins(tables.page_responses(spark, root))


def robots_rules(spark: SparkSession, root: str) -> DataFrame:
    """Disallowed path prefixes per origin for every crawler."""
    return rules_of(tables.robots_files(spark, root))


def robots_rules_compat(spark: SparkSession, root: str) -> DataFrame:
    """Robots rules as the original crawler parses them."""
    return rules_of(tables.robots_files(spark, root), compat=True)


def robots_block_report(spark: SparkSession, root: str) -> DataFrame:
    """Per origin robots verdict in both parsing modes."""
    return block_report(tables.robots_files(spark, root))


def allowed_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct seed URLs that pass the robots gate."""
    seeds, robots, _ = _inputs(spark, root)
    return ops.allowed_seeds(seeds, rules_of(robots), robots)


def page_extract(spark: SparkSession, root: str) -> DataFrame:
    """Title and paragraph text of every current successful page."""
    return page_ops.page_extract(page_ops.successful_pages(tables.page_responses(spark, root)))


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw-table rows of all current successful pages with title and text."""
    return page_ops.page_records(page_ops.successful_pages(tables.page_responses(spark, root)))


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor href on every successful page, with its occurrences."""
    return page_ops.page_links(page_ops.successful_pages(tables.page_responses(spark, root)))


def internal_links(spark: SparkSession, root: str) -> DataFrame:
    """Same-site links of every successful page as absolute URLs."""
    return page_ops.internal_links(page_ops.successful_pages(tables.page_responses(spark, root)))


def drop_self_links(spark: SparkSession, root: str) -> DataFrame:
    """Internal links minus those pointing back to their own page."""
    return page_ops.drop_self_links(internal_links(spark, root))


def _seed_round(spark: SparkSession, root: str):
    seeds, robots, responses = _inputs(spark, root)
    rules = rules_of(robots)
    allowed = ops.allowed_seeds(seeds, rules, robots)
    seed_pages = ops.fetch_pages(allowed, responses)
    return seeds, responses, rules, allowed, seed_pages


def allowed_links(spark: SparkSession, root: str) -> DataFrame:
    """Internal links of allowed seed pages that the robots rules permit."""
    _, _, rules, _, seed_pages = _seed_round(spark, root)
    return ops.allowed_links(seed_pages, rules)


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Distinct second-round URLs in a stable pseudo-random fetch order."""
    seeds, _, rules, _, seed_pages = _seed_round(spark, root)
    return ops.crawl_frontier(ops.allowed_links(seed_pages, rules), seeds)


def crawl_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Why each seed or second-round link gave a raw row or not."""
    seeds, responses, rules, allowed, seed_pages = _seed_round(spark, root)
    seed_pages = checkpointed(seed_pages)  # each page is parsed once
    frontier = checkpointed(ops.crawl_frontier(ops.allowed_links(seed_pages, rules), seeds))
    return ops.crawl_outcomes(seeds, allowed, frontier, responses, seed_pages)


def crawl_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """level, outcome, urls: how many seeds and links ended in each outcome,
    the end-of-crawl summary of the per-URL outcomes."""
    outcomes = crawl_outcomes(spark, root)
    return outcomes.groupBy("level", "outcome").agg(F.count(F.lit(1)).cast("bigint").alias("urls"))


def fetch_schedule(spark: SparkSession, root: str, gap: int = 20) -> DataFrame:
    """A slot for each URL of the second crawl round, so that no site is asked twice within ``gap`` slots."""
    return schedule.fetch_schedule(checkpointed(crawl_frontier(spark, root)), gap)


def prefer_locale(spark: SparkSession, root: str, suffix: str = "/de") -> DataFrame:
    """The German version of each allowed seed when it answers, else the seed."""
    seeds, robots, responses = _inputs(spark, root)
    allowed = ops.allowed_seeds(seeds, rules_of(robots), robots)
    return ops.prefer_locale(allowed, responses, suffix)


# DuckDB statements of the same results over the input tables, for tests.
# The origin: text up to and including the first '//', then up to the next '/'.
URL_ORIGINS_SQL = """
SELECT url, CASE WHEN contains(url, '//') THEN regexp_extract(url, '(?s)^(.*?//[^/]*)', 1) END AS origin, COUNT(*) AS pages
FROM page_responses GROUP BY url
"""

# Blank lines are empty or only Unicode white space.
READ_SEEDS_SQL = r"""
SELECT seed_id, list_name, url, CASE WHEN contains(url, '//') THEN regexp_extract(url, '(?s)^(.*?//[^/]*)', 1) END AS origin, contains(url, '//') AS valid
FROM seed_urls
WHERE url IS NOT NULL
  AND NOT regexp_full_match(url, '[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]*')
"""

# Unicode white space for DuckDB, whose \s matches ASCII white space only.
_WHITE_SPACE = r"[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]"

# Robots rules for '*': the latest file per origin, split into lines, CR
# dropped, cut at '#', split at the first ':'. A group starts at a
# user-agent line that does not follow another one; a group counts when one
# of its agents is '*'. A fetch error blocks the whole origin.
ROBOTS_RULES_SQL = rf"""
WITH latest AS (
  SELECT origin, body, error FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY fetched_at DESC, fetch_id DESC) AS n
    FROM robots_files)
  WHERE n = 1),
split AS (
  SELECT origin, string_split(body, chr(10)) AS lines FROM latest WHERE error IS NULL AND body IS NOT NULL),
numbered AS (
  SELECT origin, generate_subscripts(lines, 1) AS i, unnest(lines) AS line FROM split),
cut AS (
  SELECT origin, i, split_part(replace(line, chr(13), ''), '#', 1) AS line FROM numbered),
parsed AS (
  SELECT origin, i,
    lower(regexp_replace(substr(line, 1, strpos(line, ':') - 1), '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')) AS field,
    regexp_replace(substr(line, strpos(line, ':') + 1), '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g') AS value
  FROM cut WHERE strpos(line, ':') > 0),
marked AS (
  SELECT *, CASE WHEN field = 'user-agent'
    AND coalesce(lag(field) OVER (PARTITION BY origin ORDER BY i), '') <> 'user-agent' THEN 1 ELSE 0 END AS starts
  FROM parsed),
grouped AS (
  SELECT *, sum(starts) OVER (PARTITION BY origin ORDER BY i ROWS UNBOUNDED PRECEDING) AS g FROM marked),
star_groups AS (
  SELECT origin, g FROM grouped WHERE field = 'user-agent' GROUP BY origin, g HAVING bool_or(value = '*'))
SELECT DISTINCT origin, path FROM (
  SELECT grouped.origin, grouped.value AS path
  FROM grouped JOIN star_groups ON grouped.origin = star_groups.origin AND grouped.g = star_groups.g
  WHERE grouped.field = 'disallow' AND grouped.value <> ''
  UNION ALL
  SELECT origin, '/' FROM latest WHERE error IS NOT NULL OR body IS NULL)
"""

# The original crawler's reading: markup removed, split at 'User-', the
# first piece containing 'agent: *', its lines containing 'Disallow' with
# every 'Disallow: ' removed. A fetch error gives the origin itself.
ROBOTS_RULES_COMPAT_SQL = r"""
WITH latest AS (
  SELECT origin, body, error FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY fetched_at DESC, fetch_id DESC) AS n
    FROM robots_files)
  WHERE n = 1),
plain AS (
  SELECT origin, replace(replace(replace(replace(replace(regexp_replace(body, '<[^>]*>', '', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS text
  FROM latest WHERE error IS NULL AND body IS NOT NULL),
groups AS (
  SELECT origin, list_filter(string_split(text, 'User-'), lambda p: contains(p, 'agent: *'))[1] AS piece FROM plain),
lines AS (
  SELECT origin, unnest(string_split(piece, chr(10))) AS line FROM groups WHERE piece IS NOT NULL)
SELECT DISTINCT origin, path FROM (
  SELECT origin, replace(line, 'Disallow: ', '') AS path FROM lines WHERE contains(line, 'Disallow')
  UNION ALL
  SELECT origin, origin FROM latest WHERE error IS NOT NULL OR body IS NULL)
"""

# Valid seeds whose origin has a robots file and whose path no rule prefixes.
ALLOWED_SEEDS_SQL = rf"""
WITH rules AS ({ROBOTS_RULES_SQL}),
seeds AS ({READ_SEEDS_SQL}),
valid AS (
  SELECT DISTINCT url, origin,
    CASE WHEN substr(url, length(origin) + 1) = '' THEN '/' ELSE substr(url, length(origin) + 1) END AS path
  FROM seeds WHERE valid)
SELECT url, origin FROM valid
WHERE origin IN (SELECT origin FROM robots_files)
  AND NOT EXISTS (SELECT 1 FROM rules WHERE rules.origin = valid.origin AND starts_with(valid.path, rules.path))
"""
