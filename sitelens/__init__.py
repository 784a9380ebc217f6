"""sitelens: website text mining on Spark.

Crawl stored web responses behind a robots gate, extract titles and paragraph
text, merge pages into one document per site, compute term statistics
(TF, relative TF, DF, IDF, TF-IDF, rank) and fit k-means and LDA models, all
as DataFrame and Column functions over Spark SQL and MLlib.
"""

from sitelens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
