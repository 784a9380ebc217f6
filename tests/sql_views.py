"""DuckDB over a folder of the Parquet tables, one view per table."""

import glob
import math
import os

import duckdb


def connect(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def sql_rows(root, sql):
    return bag(connect(root).execute(sql).fetchall())
