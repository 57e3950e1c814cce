"""Readers for the encyclopedia's stored tables, always with declared schemas.

A declared schema binds Parquet columns by name, prunes every column a query
does not use, and keeps a stray file with an odd type from silently changing
the plan. Each reader takes the folder that holds ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTRIBUTOR = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("ip", T.StringType()),
])

REVISION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parentid", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("contributor", CONTRIBUTOR),
    T.StructField("comment", T.StringType()),
    T.StructField("text", T.StructType([
        T.StructField("_VALUE", T.StringType()),
        T.StructField("_bytes", T.LongType()),
    ])),
])

# One row per <page> element of an articles dump.
WIKI_PAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("redirect", T.StructType([T.StructField("_title", T.StringType())])),
    T.StructField("revision", REVISION),
])

# One row per change-feed event.
PAGE_REVISIONS = T.StructType([
    T.StructField("rev_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rev_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("comment", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Raw fragments of dump files, cut after each </page>.
DUMP_XML = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("xml", T.StringType()),
])

# Queries typed into the search form.
SEARCH_LOG = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("query", T.StringType()),
])

# Index snapshots already loaded into the serving store, one row per
# (snapshot, shard, term).
INDEX_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
])

SCHEMAS = {
    "wiki_pages": WIKI_PAGES,
    "page_revisions": PAGE_REVISIONS,
    "dump_xml": DUMP_XML,
    "search_log": SEARCH_LOG,
    "index_snapshots": INDEX_SNAPSHOTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


def wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_pages")


def page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_revisions")


def dump_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_xml")


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def index_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_snapshots")
