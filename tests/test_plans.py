"""Physical plans: JVM-only expressions, single tokenization, pushed filters, per-task limits."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile
from functools import partial

import pytest

from pagedex.operators import search as S
from pagedex.plans import corpus, estimates, feed, jobs, keywords, search, serving
from pagedex.session import store
from tests.conftest import data_dir

QUERIES = [
    corpus.build_index, corpus.tokenize_articles, corpus.posting_pairs, corpus.term_document_frequency,
    corpus.long_posting_lists, corpus.drop_redirects, corpus.article_extracts, corpus.result_links,
    corpus.latest_page_versions, corpus.page_quality_report, corpus.redirect_targets,
    keywords.vocabulary, keywords.term_frequencies, keywords.tfidf_scores, keywords.extract_keywords,
    keywords.top_terms_nested, keywords.refresh_keywords, keywords.keyword_drift, search.query_terms, search.and_search,
    search.first_hits, search.search, search.search_analyzed, search.search_all_hits,
    search.search_published_index, search.lost_hits_from_cap, search.zero_hit_queries,
    search.query_hit_counts, search.popular_queries, search.query_term_stats, serving.publish_index, serving.cap_postings,
    serving.merge_indexes, serving.snapshot_diff, serving.snapshot_stats, serving.stale_postings,
    serving.publish_index_to_table, serving.purge_list, feed.dedupe_revisions, feed.late_revisions,
    feed.apply_revision_feed, feed.refresh_index, feed.split_camel_case, feed.ingest_xml_dump,
    feed.merge_dump_into_pages, feed.current_articles, estimates.approx_distinct_terms,
    estimates.approx_frequent_terms, estimates.approx_posting_length_quantiles,
]


def plan_text(df, executed: bool = False) -> str:
    if executed:
        df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    s = buf.getvalue()
    if executed and "== Initial Plan ==" in s:
        s = s[:s.index("== Initial Plan ==")]
    return s


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_code_in_plans(spark, fn):
    s = plan_text(fn(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in s


def test_build_index_tokenizes_once(spark):
    s = plan_text(corpus.build_index(spark, data_dir("sf0.01")), executed=True)
    assert s.count("regexp_extract_all") == 1


@pytest.mark.parametrize("fn", [search.and_search, search.search, search.search_all_hits, search.first_hits])
def test_search_tokenizes_the_corpus_once(spark, monkeypatch, fn):
    """For the stored index, and never again in the search itself."""
    tokens, stored = "explode(array_distinct(filter(regexp_extract_all", []
    monkeypatch.setattr(search, "store", lambda df: stored.append(plan_text(df)) or store(df))
    s = plan_text(fn(spark, data_dir("sf0.01")), executed=True)
    assert [p.count(tokens) for p in stored] == [1]
    assert tokens not in s


@pytest.mark.parametrize("fn", [search.first_hits, search.search, search.search_analyzed, search.search_extract_match_query, search.search_published_index])
def test_search_broadcasts_only_frequent_queries(spark, monkeypatch, fn):
    """Hits, postings and articles grow with the corpus, so the driver never gathers them."""
    stored = []
    monkeypatch.setattr(S, "store", lambda df: stored.append(plan_text(df)) or store(df))
    s = plan_text(fn(spark, data_dir("sf0.01")))
    assert stored and not any("BroadcastExchange" in p for p in stored)
    # The frequent query strings go to the log and to the results.
    assert s.count("BroadcastHashJoin") == 2


@pytest.mark.parametrize("fn", [search.query_hit_counts, search.zero_hit_queries, partial(search.lost_hits_from_cap, n=20)])
def test_hits_are_counted_where_the_postings_are(spark, monkeypatch, fn):
    stored = []
    monkeypatch.setattr(S, "store", lambda df: stored.append(plan_text(df)) or store(df))
    fn(spark, data_dir("sf0.01"))
    counted = [p for p in stored if "bit_and(" in p]
    assert len(counted) == 1
    # Only index, query plans and finished counts are shuffled, never the candidates.
    moved = re.findall(r"Exchange hashpartitioning\((\w+)#.*(ENSURE_REQUIREMENTS|REPARTITION)", counted[0])
    assert sorted(set(moved)) == [("query", "ENSURE_REQUIREMENTS"), ("share", "REPARTITION")]


@pytest.mark.parametrize("fn", [search.and_search])
def test_index_is_dealt_out_once(spark, monkeypatch, fn):
    """Both joins that match queries with the index read the same shuffle."""
    stored = []
    monkeypatch.setattr(S, "store", lambda df: stored.append(plan_text(df, executed=True)) or store(df))
    fn(spark, data_dir("sf0.01"))
    matched = [p for p in stored if "bit_and(" in p]
    assert len(matched) == 1
    # One shuffle of the query plans, and one of the index.
    assert len(re.findall(r"[- ]Exchange hashpartitioning\(share#.*REPARTITION", re.sub("ReusedExchange.*", "", matched[0]))) == 2


def test_keyword_documents_tokenize_once(spark):
    s = plan_text(corpus.drop_redirects(spark, data_dir("sf0.01")), executed=True)
    assert s.count("regexp_extract_all") == 1


def test_lookup_on_stored_postings_pushes_the_term_filter(spark):
    root = tempfile.mkdtemp(prefix="pagedex-plan-")
    path = jobs.posting_pairs_table(spark, data_dir("sf0.01"), root)
    pairs = spark.read.parquet(path)
    arts = corpus.load_articles(spark, data_dir("sf0.01"))
    s = plan_text(S.lookup(pairs, arts, "maitryth shapeak"))
    assert "PushedFilters: [In(term, [maitryth,shapeak])" in s or "PushedFilters: [In(term, [shapeak,maitryth])" in s


def test_top_k_cuts_run_per_task(spark):
    # Scores stay partitioned by document, so the top-k needs no shuffle at all.
    s = plan_text(keywords.extract_keywords(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in s
    # Hits are shuffled by query; each task keeps its 20 lowest ids per query first.
    s = plan_text(search.first_hits(spark, data_dir("sf0.01")))
    assert "row_number(), 20, Partial" in s


def test_snapshot_scan_is_pruned_to_needed_columns(spark):
    s = plan_text(serving.snapshot_stats(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<snapshot_id:bigint,shard:int,term:string,ids:array<bigint>>" in s
    s = plan_text(feed.split_camel_case(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<user_name:string>" in s


def test_late_arrivals_never_sort_a_whole_page_in_one_window(spark):
    s = plan_text(feed.late_revisions(spark, data_dir("sf0.01")))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", s)
    # The per-event window is partitioned by page and time bucket; only the
    # per-bucket minima (one row per bucket) are windowed by page alone.
    assert any(re.match(r"page_id#\d+L?, _b#\d+L?,", spec) for spec in specs)
    assert re.search(r"HashAggregate\(keys=\[page_id#\d+L?, _b#\d+L?\]", s)
