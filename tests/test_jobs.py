"""Stored outputs: snapshots, versioned tables, quarantines and the key-value sink."""

from __future__ import annotations

import glob
import json
import os
import tempfile
import time
import uuid

import pytest
from pyspark.sql import functions as F

from pagedex.operators import index as IX
from pagedex.plans import feed, jobs, serving
from pagedex.sources import tables
from tests.conftest import data_dir, rows_of_spark


class FileSetClient:
    """Stand-in for a key-value store: each client writes its changes to its own file."""

    def __init__(self, folder: str) -> None:
        self._f = open(os.path.join(folder, f"{time.time_ns()}-{uuid.uuid4().hex}.jsonl"), "w")

    def add_members(self, batch):
        for key, members in batch:
            self._f.write(json.dumps([key, members, []]) + "\n")

    def remove_members(self, batch):
        for key, members in batch:
            self._f.write(json.dumps([key, [], members]) + "\n")

    def close(self):
        self._f.close()


def file_client_factory(folder: str):
    def make():
        return FileSetClient(folder)
    return make


def store_contents(folder: str) -> dict[str, list[int]]:
    sets: dict[str, set[str]] = {}
    for path in sorted(glob.glob(os.path.join(folder, "*.jsonl"))):
        with open(path) as f:
            for line in f:
                key, added, removed = json.loads(line)
                sets[key] = (sets.get(key, set()) | set(added)) - set(removed)
    return {k: sorted(int(m) for m in v) for k, v in sets.items() if v}


def whole_lists(snapshot):
    """One row per term from a snapshot's blocks."""
    return IX.inverted_index(IX.pairs_from_index(snapshot))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publishing_snapshots_fills_the_store_like_publish_index(spark, folder):
    d = data_dir(folder)
    out = tempfile.mkdtemp(prefix="pagedex-kv-")
    snaps = tables.index_snapshots(spark, d)
    jobs.publish_snapshots(spark, snaps, file_client_factory(out))
    expected = {r["term"]: r["ids"] for r in serving.publish_index(spark, d).collect()}
    assert store_contents(out) == expected
    # Loading again, as after a retry, leaves the store unchanged.
    jobs.publish_snapshots(spark, snaps, file_client_factory(out))
    assert store_contents(out) == expected


def test_article_upserts_are_idempotent(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="pagedex-tables-")
    v0 = jobs.merge_adds_into_articles(spark, d, root)
    v1 = jobs.merge_adds_into_articles(spark, d, root)
    assert v0.endswith("v=0") and v1.endswith("v=1")
    first, second = (rows_of_spark(spark.read.parquet(p)) for p in (v0, v1))
    assert first == second == rows_of_spark(feed.merge_dump_into_pages(spark, d))


def test_feed_merge_into_article_table(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="pagedex-tables-")
    v0 = jobs.apply_feed_to_articles(spark, d, root)
    v1 = jobs.apply_feed_to_articles(spark, d, root)
    expected = rows_of_spark(feed.apply_revision_feed(spark, d).drop("deleted_before"))
    assert rows_of_spark(spark.read.parquet(v0)) == expected
    assert rows_of_spark(spark.read.parquet(v1)) == expected


def test_quarantine_tables(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="pagedex-tables-")
    _, bad_pages = jobs.clean_pages_tables(spark, d, root)
    assert spark.read.parquet(bad_pages).where(F.col("id").isNotNull()).count() == 0
    assert spark.read.parquet(bad_pages).count() == tables.wiki_pages(spark, d).where("id is null").count()
    _, bad_events = jobs.dedupe_feed_tables(spark, d, root)
    reasons = {r["reason"] for r in spark.read.parquet(bad_events).select("reason").distinct().collect()}
    assert reasons <= {"null_page_id", "unknown_action"}
    q = spark.read.parquet(jobs.rejected_queries_table(spark, d, root))
    assert q.where(F.col("query").rlike("[^\\t\\n\\x0B\\f\\r ]")).count() == 0
    _, bad_frags = jobs.ingest_dump_tables(spark, d, root)
    assert set(spark.read.parquet(bad_frags).columns) == {"chunk_id", "file_name", "position", "reason"}


def test_keyword_tables(spark):
    d = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="pagedex-tables-")
    vocab, top = jobs.keyword_tables(spark, d, root)
    from pagedex.plans import keywords
    assert rows_of_spark(spark.read.parquet(top)) == rows_of_spark(keywords.extract_keywords(spark, d))
    assert set(spark.read.parquet(vocab).columns) == {"term", "term_id", "df", "cf", "idf"}


def test_daily_refresh_is_idempotent_and_equals_current_articles(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="pagedex-tables-")
    v0 = jobs.refresh_articles_table(spark, d, root)
    v1 = jobs.refresh_articles_table(spark, d, root)
    expected = rows_of_spark(feed.current_articles(spark, d))
    assert rows_of_spark(spark.read.parquet(v0)) == expected
    assert rows_of_spark(spark.read.parquet(v1)) == expected


def test_command_line_runs_jobs_and_queries(spark, capsys):
    from pagedex.__main__ import main

    root = tempfile.mkdtemp(prefix="pagedex-cli-")
    main(["build-index", "--data", data_dir("sf0.001"), "--out", root, "--epoch", "1700000003"])
    main(["query", "popular_queries", "--data", data_dir("sf0.001"), "--out", root])
    printed = capsys.readouterr().out.split()
    assert printed[0].endswith("1700000003_wiki_index") and printed[1].endswith("popular_queries/v=0")
    assert spark.read.parquet(printed[1]).count() == popular_query_count(spark)
    with pytest.raises(SystemExit):
        main(["no-such-job", "--data", data_dir("sf0.001"), "--out", root])


def popular_query_count(spark):
    from pagedex.plans import search

    return search.popular_queries(spark, data_dir("sf0.001")).count()
