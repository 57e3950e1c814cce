"""Stored tables after stops, late events and repeated loads, with expected rows written by hand."""

import datetime as dt
import math
import os

import pytest

from pagedex.operators import articles
from pagedex.plans import search
from pagedex.sources import tables
from pagedex.sources.xml_dump import parse_fragments, quarantined_fragments


def at(minute):
    return dt.datetime(2024, 1, 1, 0, minute)


def feed(spark, folder, events):
    """A made-up feed of ``page_id, rev_id, minute, action, text``."""
    rows = [{"page_id": p, "rev_id": r, "rev_ts": at(m), "ingest_ts": at(59), "action": a, "title": f"T{p}", "text": t} for p, r, m, a, t in events]
    spark.createDataFrame(rows, tables.SCHEMAS["page_revisions"]).write.parquet(f"{folder}/page_revisions.parquet")
    spark.createDataFrame([], tables.SCHEMAS["wiki_pages"]).write.parquet(f"{folder}/wiki_pages.parquet")


PAGE = "<page><title>{t}</title><id>{i}</id><revision><id>{i}</id><timestamp>{ts}</timestamp><text bytes=\"{b}\">{x}</text></revision></page>"


def test_every_well_formed_page_gives_a_row(spark):
    good = PAGE.format(t="A", i=1, ts="2024-01-01T00:00:00Z", b="many", x="alpha")
    xml = [good, good.replace("<title>A</title>", ""), good.replace("2024-01-01T00:00:00Z", "yesterday"), good.replace("</id>", "", 1), "<page><title>", "</mediawiki>"]
    fragments = spark.createDataFrame([(k, "f", k, x) for k, x in enumerate(xml)], "chunk_id long, file_name string, position long, xml string")
    got = {r.chunk_id: (r.title, r.rev_ts is None, r.text) for r in parse_fragments(fragments).collect()}
    assert got == {0: ("A", False, "alpha"), 1: (None, False, "alpha"), 2: ("A", True, "alpha")}
    assert sorted((r.chunk_id, r.reason) for r in quarantined_fragments(fragments).collect()) == [(3, "malformed"), (4, "truncated")]
    assert parse_fragments(fragments)._jdf.queryExecution().executedPlan().toString().count("from_xml") <= 1


def test_rows_that_differ_in_one_nested_field_are_no_repeats(spark):
    schema = "id long, revision struct<contributor:struct<username:string,ip:string>,text:struct<_VALUE:string>>"
    rows = [(1, (("x", None), ("t",))), (1, ((None, "x"), ("t",))), (2, ((None, None), ("u",))), (2, ((None, None), ("u",)))]
    got = {r.defect: r.n_rows for r in articles.page_quality_report(spark.createDataFrame(rows, schema)).collect()}
    assert (got["exact_repeat"], got["repeat_id"]) == (1, 4)


def test_a_query_without_terms_is_rejected(spark):
    for q in (None, "", "  "):
        with pytest.raises(ValueError, match="no terms"):
            search.lookup_query(spark, "", q)
