"""Shared fixtures: one local Spark session and the table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

os.environ.setdefault("TZ", "UTC")

TABLES = ("wiki_pages", "page_revisions", "dump_xml", "search_log", "index_snapshots")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("pagedex-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pagedex-shared-"))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.optimizer.windowGroupLimitThreshold", "10000")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(_norm(r) for r in df.collect())


def rows_of_sql(folder: str, sql: str, columns: list[str]) -> Counter:
    con = duck(folder)
    rel = con.sql(sql)
    cols = rel.columns
    got = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    return Counter(_norm(tuple(r[i] for i in idx)) for r in got)


def assert_same(df, folder: str, sql: str) -> None:
    """The query's rows equal the SQL's rows as a multiset (floats to 6 places)."""
    a = rows_of_spark(df)
    b = rows_of_sql(folder, sql, df.columns)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {list(only_a.items())[:3]}; "
        f"only in SQL: {list(only_b.items())[:3]}")
