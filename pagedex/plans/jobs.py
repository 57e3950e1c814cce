"""Scheduled jobs that store their results: snapshots, tables, quarantines and the store.

The query functions elsewhere return lazy DataFrames; these jobs run them and
write the results under an output root (a shared folder of the cluster).
Snapshots are named by the epoch second of the build, tables are versioned
folders, and every write becomes visible in one rename after the job commits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagedex.operators import articles as A
from pagedex.operators import index as IX
from pagedex.operators import keywords as K
from pagedex.operators import revisions as R
from pagedex.operators.search import invalid_queries
from pagedex.operators.snapshots import store_changes
from pagedex.plans import corpus, feed, serving
from pagedex.plans.keywords import KeywordModel
from pagedex.sources import storage, tables
from pagedex.sources.kv_store import SetClient, apply_changes, publish_sets
from pagedex.sources.xml_dump import parse_fragments, quarantined_fragments, read_dump_files


def build_index_snapshot(spark: SparkSession, data_dir: str, out_root: str, epoch: int | None = None) -> str:
    """Build the article index and store it as ``<out_root>/<epoch>_wiki_index``, in blocks of bounded size."""
    return storage.write_index_snapshot(IX.posting_blocks(corpus.posting_pairs(spark, data_dir)), out_root, epoch)


def posting_pairs_table(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Store the row layout of the index, sorted by term then id, as a new table version."""
    pairs = corpus.posting_pairs(spark, data_dir).orderBy("term", "id")
    return storage.commit_table_version(pairs, out_root, "posting_pairs")


def keyword_tables_of(arts: DataFrame, out_root: str, **kw) -> tuple[str, str]:
    """Fit and store the vocabulary (``df, cf, idf``) and the top terms of articles ``arts``.

    The per-document term counts are written once and read back, so the
    articles are tokenized once for both the vocabulary and the scores.
    """
    spark = arts.sparkSession
    docs = A.keyword_documents(arts)
    counts_path = storage.commit_table_version(K.document_term_counts(docs), out_root, "keyword_counts")
    model = KeywordModel(None, counts=spark.read.parquet(counts_path), **kw)
    vocab = storage.commit_table_version(model.vocab, out_root, "keyword_vocabulary")
    # Scores are computed against the stored vocabulary, so the vocabulary's
    # top-k is not evaluated twice.
    model.vocab = spark.read.parquet(vocab)
    top = storage.commit_table_version(model.top_terms(), out_root, "keyword_top_terms")
    return vocab, top


def keyword_tables(spark: SparkSession, data_dir: str, out_root: str, **kw) -> tuple[str, str]:
    """Store the keyword vocabulary and top terms of the dump's articles."""
    return keyword_tables_of(corpus.load_articles(spark, data_dir), out_root, **kw)


def refreshed_keyword_tables(spark: SparkSession, data_dir: str, out_root: str, **kw) -> tuple[str, str]:
    """Store the keyword vocabulary and top terms of the articles after the change feed."""
    return keyword_tables_of(feed.current_feed_articles(spark, data_dir), out_root, **kw)


def merged_snapshot(spark: SparkSession, data_dir: str, out_root: str, epoch: int | None = None) -> str:
    """Merge every stored snapshot into a new snapshot sorted by term."""
    merged = IX.pairs_from_index(tables.index_snapshots(spark, data_dir)).distinct()
    return storage.write_index_snapshot(IX.posting_blocks(merged), out_root, epoch)


def publish_to_table_snapshot(spark: SparkSession, data_dir: str, out_root: str, epoch: int | None = None) -> str:
    """Merge a fresh index with the latest stored snapshot into a new snapshot; the old one is untouched."""
    merged = serving.merged_with_latest(spark, data_dir)
    return storage.write_index_snapshot(IX.posting_blocks(merged), out_root, epoch)


def publish_snapshots(spark: SparkSession, snapshots: DataFrame, client_factory: Callable[[], SetClient],
                      n: int = IX.SERVING_CAP) -> None:
    """Load snapshots into the store, oldest first, each row capped at its ``n`` lowest ids.

    The loop runs over snapshot ids, a handful of values; each load is one
    distributed write of set-adds.
    """
    ids = [r["snapshot_id"] for r in snapshots.select("snapshot_id").distinct().orderBy("snapshot_id").collect()]
    for sid in ids:
        rows = snapshots.where(F.col("snapshot_id") == sid).select("term", IX.cap_ids("ids", n).alias("ids"))
        publish_sets(rows, client_factory)


def refresh_index_snapshot(spark: SparkSession, data_dir: str, out_root: str, epoch: int | None = None) -> str:
    """Apply the change feed to the latest snapshot under ``out_root`` and store the result.

    Only pages the feed touched are tokenized again; without a stored snapshot
    the dump's index is built first.
    """
    stored = storage.latest_snapshot(spark, out_root)
    events = R.page_events(tables.page_revisions(spark, data_dir))
    changed = events.select(F.col("page_id").alias("id")).distinct()
    dump = A.articles(tables.wiki_pages(spark, data_dir))
    old = IX.pairs_from_index(stored) if stored is not None else IX.posting_pairs(dump)
    current = R.apply_events(dump, events, with_deleted_before=False)
    index = IX.posting_blocks(feed.refresh_pairs(old, current, changed))
    return storage.write_index_snapshot(index, out_root, epoch)


def _upsert_articles(spark: SparkSession, out_root: str, compute: Callable[[DataFrame], DataFrame],
                     initial: DataFrame) -> str:
    """Write the next version of the article table from its current version."""
    current = storage.read_table_version(spark, out_root, "articles")
    base = current if current is not None else initial
    return storage.commit_table_version(compute(base), out_root, "articles")


def merge_adds_into_articles(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Upsert the parsed adds dumps into the stored article table by page id.

    The newest revision of each page wins, so rerunning with the same
    fragments writes a version equal to the previous one.
    """
    adds = feed.ingest_xml_dump(spark, data_dir)
    dump = A.articles(tables.wiki_pages(spark, data_dir))
    return _upsert_articles(
        spark, out_root,
        lambda base: feed.merged_pages(base.select("id", "title", "rev_id", "rev_ts", "text"), adds),
        dump)


def apply_feed_to_articles(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Merge the change feed into the stored article table, deleting removed pages.

    The last event of every page so far, deletions included, is stored beside
    the articles. An event that arrives in a later feed but is older than what
    is known of its page thus changes nothing.
    """
    columns = ["page_id", "rev_ts", "rev_id", "action", "title", "text"]
    events = R.page_events(tables.page_revisions(spark, data_dir)).select(columns)
    known = storage.read_table_version(spark, out_root, "last_events")
    events = events if known is None else events.unionByName(known)
    last = events.groupBy("page_id").agg(F.max(F.struct(*columns[1:])).alias("e")).select("page_id", "e.*")
    last = spark.read.parquet(storage.commit_table_version(last, out_root, "last_events"))
    dump = A.articles(tables.wiki_pages(spark, data_dir))

    def step(base: DataFrame) -> DataFrame:
        return R.apply_events(base.select("id", "title", "text", "rev_id", "rev_ts"), last, with_deleted_before=False)

    return _upsert_articles(spark, out_root, step, dump)


def index_dump_files(spark: SparkSession, path: str, out_root: str, epoch: int | None = None) -> str:
    """Index XML dump files at ``path`` and store the result as a new snapshot; returns its path.

    Large files are read in parallel splits. Of a page that occurs more than
    once, the latest revision counts.
    """
    pages = parse_fragments(read_dump_files(spark, path)).where("id is not null and text is not null")
    last = pages.groupBy("id").agg(F.max(F.struct("rev_ts", "rev_id", "text")).alias("p")).select("id", "p.text")
    return storage.write_index_snapshot(IX.posting_blocks(IX.posting_pairs(last)), out_root, epoch)


def load_stored_index(spark: SparkSession, path: str, client_factory: Callable[[], SetClient], n: int = IX.SERVING_CAP) -> None:
    """Load the index snapshot at ``path`` into the key-value store, each term capped at its ``n`` lowest ids.

    Set-adds are idempotent, so a repeated load changes nothing.
    """
    publish_sets(IX.lowest_ids_of_blocks(storage.read_index_snapshot(spark, path), n), client_factory)


def sync_store(spark: SparkSession, data_dir: str, out_root: str, client_factory: Callable[[], SetClient],
               epoch: int | None = None, n: int = IX.SERVING_CAP) -> str:
    """Index the current articles as a new snapshot and bring the published store in line with it.

    Returns the snapshot's path. Additions and removals can be applied again
    after a stop.
    """
    index = IX.posting_blocks(IX.posting_pairs(feed.current_articles(spark, data_dir)))
    path = storage.write_index_snapshot(index, out_root, epoch)
    target = IX.pairs_from_index(IX.lowest_ids_of_blocks(storage.read_index_snapshot(spark, path), n))
    stored = IX.pairs_from_index(serving.publish_index(spark, data_dir, n))
    apply_changes(store_changes(stored, target), client_factory)
    return path


def refresh_articles_table(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """The daily refresh: merge the adds dumps and the change feed into the stored article table.

    All versions (stored rows, adds pages, feed events) are applied in
    ``(rev_ts, rev_id)`` order, so rerunning on the same inputs writes the
    same content.
    """
    adds = feed.ingest_xml_dump(spark, data_dir).where(F.col("id").isNotNull() & F.col("text").isNotNull())
    events = R.page_events(tables.page_revisions(spark, data_dir))
    dump = A.articles(tables.wiki_pages(spark, data_dir))

    def step(base: DataFrame) -> DataFrame:
        merged = feed.merged_pages(base.select("id", "title", "rev_id", "rev_ts", "text"), adds)
        return feed.combined_articles(merged, events)

    return _upsert_articles(spark, out_root, step, dump)


def index_from_adds_snapshot(spark: SparkSession, data_dir: str, out_root: str, epoch: int | None = None) -> str:
    """Store the index of the articles after the adds dumps are merged in, as a new snapshot."""
    return storage.write_index_snapshot(IX.posting_blocks(IX.posting_pairs(feed.merge_dump_into_pages(spark, data_dir))), out_root, epoch)


def ingest_dump_tables(spark: SparkSession, data_dir: str, out_root: str) -> tuple[str, str]:
    """Parse dump fragments into a pages table and quarantine the malformed ones."""
    frags = tables.dump_xml(spark, data_dir)
    pages = storage.commit_table_version(feed.ingest_xml_dump(spark, data_dir), out_root, "adds_pages")
    bad = storage.commit_table_version(quarantined_fragments(frags), out_root, "adds_quarantine")
    return pages, bad


def clean_pages_tables(spark: SparkSession, data_dir: str, out_root: str) -> tuple[str, str]:
    """Write one current row per page id, and the rows whose id did not parse."""
    pages = tables.wiki_pages(spark, data_dir)
    clean = storage.commit_table_version(A.latest_page_versions(pages), out_root, "pages_clean")
    bad = storage.commit_table_version(A.quarantined_pages(pages), out_root, "pages_quarantine")
    return clean, bad


def dedupe_feed_tables(spark: SparkSession, data_dir: str, out_root: str) -> tuple[str, str]:
    """Write the de-duplicated feed and the events that cannot be applied, with reasons."""
    f = tables.page_revisions(spark, data_dir)
    good = storage.commit_table_version(R.dedupe_revisions(f), out_root, "feed_events")
    bad = storage.commit_table_version(R.quarantined_events(f), out_root, "feed_quarantine")
    return good, bad


def rejected_queries_table(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Write the logged queries rejected before searching (null, empty or blank)."""
    return storage.commit_table_version(
        invalid_queries(tables.search_log(spark, data_dir)), out_root, "query_quarantine")


def stale_postings_table(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Write the latest snapshot's postings that point at pages that are no longer articles."""
    return storage.commit_table_version(serving.stale_postings(spark, data_dir), out_root, "stale_postings")

