"""Raw pages and statistics over several crawls. All pages are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from sitelens.plans import text

DAY = datetime.date(2026, 3, 1)


def pages(spark, *rows):
    return spark.createDataFrame([("https://a.example", f"https://a.example/{u}", "T", t, d) for u, t, d in rows],
                                 "main string, url string, title string, text string, date date")


@pytest.fixture
def folder(spark, tmp_path):
    rows = pages(spark, ("a", "harbour harbour lights", DAY), ("b", "harbour crane", datetime.date(2026, 4, 1)))
    rows.coalesce(1).write.parquet(str(tmp_path / "raw_pages.parquet"))
    spark.createDataFrame([(1, "crane")], "line_no int, word string").write.parquet(str(tmp_path / "stop_words.parquet"))
    return str(tmp_path)


def test_statistics_see_rows_added_later(spark, folder, tmp_path_factory):
    count = lambda: text.term_frequency(spark, folder).agg(F.sum("tf")).first()[0]
    before = count()
    extra = tmp_path_factory.mktemp("extra") / "t"
    pages(spark, ("c", "anchor", DAY)).coalesce(1).write.parquet(str(extra))
    part = next(extra.glob("part-*"))
    (tmp := type(extra)(folder) / "raw_pages.parquet" / f"later-{part.name}").write_bytes(part.read_bytes())
    assert tmp.exists() and count() == before + 1


def test_term_history_counts_each_crawl_alone(spark, folder):
    rows = [tuple(r) for r in text.site_term_history(spark, folder).orderBy("date", "position").collect()]
    assert rows == [("https://a.example", DAY, 1, "harbour", 2, pytest.approx(2 / 3)),
                    ("https://a.example", DAY, 2, "lights", 1, pytest.approx(1 / 3)),
                    ("https://a.example", datetime.date(2026, 4, 1), 1, "harbour", 1, 1.0)]
