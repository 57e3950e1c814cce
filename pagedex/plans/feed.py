"""Keeping articles current: the change feed, later "adds" dumps, and the indexes built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagedex.functions.text import split_camel_case as _split
from pagedex.operators import articles as A
from pagedex.operators import index as IX
from pagedex.operators import revisions as R
from pagedex.plans.sql_parts import ARTICLES, EVENTS, FEED_APPLIED, doc_terms, pairs
from pagedex.sources import tables
from pagedex.sources.xml_dump import parse_fragments


def _dump_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.articles(tables.wiki_pages(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.page_events(tables.page_revisions(spark, data_dir))


def dedupe_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicable feed events, one per ``rev_id``, with the number of copies delivered."""
    return R.dedupe_revisions(tables.page_revisions(spark, data_dir))


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events that arrived after a later event of the same page."""
    return R.late_revisions(R.distinct_events(tables.page_revisions(spark, data_dir)))


def apply_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current articles after the change feed: ``id, title, text, rev_id, rev_ts, deleted_before``."""
    return R.apply_events(_dump_articles(spark, data_dir), _events(spark, data_dir))


def current_feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, title, text, rev_id, rev_ts`` of articles after the change feed."""
    return R.apply_events(_dump_articles(spark, data_dir), _events(spark, data_dir), with_deleted_before=False)


def refresh_pairs(old_pairs: DataFrame, current: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Update ``term, id`` postings for changed pages only.

    Postings of changed pages are dropped from ``old_pairs`` and the changed
    pages that still exist in ``current`` are tokenized again; every other
    page keeps its stored postings untouched.
    """
    kept = old_pairs.join(changed_ids.select("id"), "id", "left_anti").select("term", "id")
    fresh = IX.posting_pairs(current.join(changed_ids.select("id"), "id", "left_semi"))
    return kept.unionByName(fresh)


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index after the change feed, updating only the pages the feed touched.

    The postings of the dump's articles stand for the stored snapshot; in a
    scheduled job they are read back from it instead of being recomputed.
    """
    events = _events(spark, data_dir)
    changed = events.select(F.col("page_id").alias("id")).distinct()
    dump = _dump_articles(spark, data_dir)
    current = R.apply_events(dump, events, with_deleted_before=False)
    # Unchanged pages keep their postings; changed ones are dropped before
    # tokenizing, so their old text is never tokenized.
    old = IX.posting_pairs(dump.join(changed, "id", "left_anti"))
    return IX.inverted_index(refresh_pairs(old, current, changed))


def split_camel_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contributor name of the feed split into lower-case words: ``name, words``."""
    return R.user_names(tables.page_revisions(spark, data_dir)).select("name", _split("name").alias("words"))


def ingest_xml_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rows parsed from the raw dump fragments; malformed fragments are left out."""
    return parse_fragments(tables.dump_xml(spark, data_dir))


def merged_pages(dump_arts: DataFrame, adds: DataFrame) -> DataFrame:
    """Upsert parsed adds pages into dump articles; the newest revision of each id wins.

    Ties on ``(rev_ts, rev_id)`` go to the adds page. Returns
    ``id, title, rev_id, rev_ts, text, source`` with source ``dump`` or ``adds``.
    """
    d = dump_arts.select("id", "title", "rev_id", "rev_ts", "text", F.lit(0).alias("_prio"))
    a = (adds.where(F.col("id").isNotNull() & F.col("text").isNotNull())
         .select("id", "title", "rev_id", "rev_ts", "text", F.lit(1).alias("_prio")))
    best = A.latest_by_key(
        d.unionByName(a), "id", [F.col("rev_ts"), F.col("rev_id"), F.col("_prio")],
        {"title": F.col("title"), "rev_id": F.col("rev_id"), "rev_ts": F.col("rev_ts"),
         "text": F.col("text"), "_prio": F.col("_prio")})
    return best.select("id", "title", "rev_id", "rev_ts", "text",
                       F.when(F.col("_prio") == 0, "dump").otherwise("adds").alias("source"))


def merge_dump_into_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of the dump with the later adds dumps upserted by page id."""
    return merged_pages(_dump_articles(spark, data_dir), ingest_xml_dump(spark, data_dir))


def refresh_index_from_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of the articles after the adds dumps are merged in."""
    return IX.inverted_index(IX.posting_pairs(merge_dump_into_pages(spark, data_dir)))


def combined_articles(merged: DataFrame, events: DataFrame) -> DataFrame:
    """Apply dump, adds and feed versions together in ``(rev_ts, rev_id)`` order."""
    v1 = merged.select("id", "rev_ts", "rev_id", F.lit(False).alias("is_delete"), "title", "text")
    v2 = events.select(F.col("page_id").alias("id"), "rev_ts", "rev_id",
                       (F.col("action") == "delete").alias("is_delete"), "title", "text")
    return R.apply_versions(v1.unionByName(v2))


def current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh: one current article per page from dump, adds and feed."""
    return combined_articles(merge_dump_into_pages(spark, data_dir), _events(spark, data_dir))


# Reference SQL (DuckDB) for the queries above, used by the tests.
DEDUPED_EVENTS_SQL = """SELECT DISTINCT r.*, c.copies FROM page_revisions r
JOIN (SELECT rev_id, count(*)::BIGINT AS copies FROM page_revisions GROUP BY rev_id) c USING (rev_id)
WHERE r.page_id IS NOT NULL AND r.action IN ('edit', 'create', 'delete', 'restore', 'move')"""

LATE_EVENTS_SQL = """WITH e AS (SELECT DISTINCT rev_id, page_id, rev_ts, ingest_ts FROM page_revisions WHERE page_id IS NOT NULL)
SELECT a.rev_id, a.page_id, a.rev_ts, a.ingest_ts,
       floor((epoch_us(a.ingest_ts) - epoch_us(a.rev_ts)) / 1000000)::BIGINT AS lag_seconds
FROM e a WHERE EXISTS (
  SELECT 1 FROM e f WHERE f.page_id = a.page_id
    AND (f.rev_ts > a.rev_ts OR (f.rev_ts = a.rev_ts AND f.rev_id > a.rev_id))
    AND f.ingest_ts < a.ingest_ts)"""

FEED_APPLIED_SQL = f"WITH {ARTICLES},\n{EVENTS},\n{FEED_APPLIED}\nSELECT * FROM applied"

REFRESHED_INDEX_SQL = (f"WITH {ARTICLES},\n{EVENTS},\n{FEED_APPLIED},\n{doc_terms('applied')},\n{pairs()}\n"
                       "SELECT term, list_sort(list(id)) AS ids FROM pairs GROUP BY term")

SPLIT_NAMES_SQL = """SELECT name, list_filter(string_split(translate(regexp_replace(name, '([A-Z0-9])', ' \\1', 'g'),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), lambda w: w <> '') AS words
FROM (SELECT DISTINCT user_name AS name FROM page_revisions WHERE user_name IS NOT NULL)"""
