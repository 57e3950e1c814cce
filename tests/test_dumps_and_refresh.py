"""Dump ingestion, the adds merge and the combined refresh, checked by brute force."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pagedex.plans import corpus, estimates, feed
from pagedex.sources import tables
from pagedex.sources.xml_dump import parse_fragments, quarantined_fragments, read_dump_files
from tests import brute
from tests.conftest import data_dir


def _naive(ts):
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_xml_parser(spark, folder):
    d = data_dir(folder)
    frags = tables.dump_xml(spark, d).collect()
    expected = {r for r in (brute.parse_fragment(f["chunk_id"], f["xml"]) for f in frags) if r}
    got = {tuple(_naive(x) if isinstance(x, dt.datetime) else x for x in r)
           for r in feed.ingest_xml_dump(spark, d).collect()}
    assert got == expected
    quarantined = {r["chunk_id"] for r in quarantined_fragments(tables.dump_xml(spark, d)).collect()}
    pages = {f["chunk_id"] for f in frags if "<page" in f["xml"]}
    assert quarantined == pages - {r[0] for r in expected}


# Made-up dump fragments for the test: odd ids, two revisions, empty and
# missing text, escaped markup and a page cut short.
FRAGMENTS = [
    (1, "a.xml", 0, '<mediawiki><siteinfo><sitename>x</sitename></siteinfo>\n<page><title>A</title><ns>0</ns><id>1</id>'
                    '<revision><id>91</id><timestamp>2024-01-01T00:00:00Z</timestamp>'
                    '<text xml:space="preserve">  a &amp; b &lt;ref&gt;&#233;</text></revision></page>'),
    (2, "a.xml", 1, '<page><title>B</title><ns>0</ns><id>2</id><redirect title="A"/><revision><id>92</id>'
                    '<timestamp>2024-01-02T00:00:00Z</timestamp><text xml:space="preserve">#REDIRECT [[A]]</text></revision></page>'),
    (3, "a.xml", 2, '<page><title>C</title><ns>0</ns><id>3</id><revision><id>93</id>'
                    '<timestamp>2024-01-03T00:00:00Z</timestamp><text xml:space="preserve"/></revision></page>'),
    (4, "a.xml", 3, '<page><title>E</title><ns>0</ns><id>x4</id><revision><id>94</id>'
                    '<timestamp>2024-01-04T00:00:00Z</timestamp><text>bad id</text></revision></page>'),
    (5, "a.xml", 4, '<page><title>F</title><ns>0</ns><id>6</id><revision><id>95</id><timestamp>2024-01-05T00:00:00Z</timestamp>'
                    '<text>old</text></revision><revision><id>96</id><timestamp>2024-01-06T00:00:00Z</timestamp>'
                    '<text>new</text></revision></page>'),
    (6, "a.xml", 5, '<page><title>G</title><ns>0</ns><id>7</id><revision><id>97</id>'),
    (7, "a.xml", 6, '</mediawiki>'),
]


def test_parse_fixture_fragments(spark):
    df = spark.createDataFrame(FRAGMENTS, "chunk_id long, file_name string, position int, xml string")
    rows = {r["chunk_id"]: r for r in parse_fragments(df).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1]["text"] == "a & b <ref>é" and rows[1]["id"] == 1
    assert rows[2]["redirect_title"] == "A"
    assert rows[3]["text"] is None
    assert rows[4]["id"] is None and rows[4]["text"] == "bad id"
    assert (rows[5]["text"], rows[5]["rev_id"]) == ("new", 96)
    bad = {(r["chunk_id"], r["reason"]) for r in quarantined_fragments(df).collect()}
    assert bad == {(6, "truncated")}


def test_one_large_file_is_read_in_parallel_splits(spark, tmp_path):
    body = "".join(
        f'<page><title>P{i}</title><ns>0</ns><id>{i}</id><revision><id>{1000 + i}</id>'
        f'<timestamp>2024-01-01T00:00:00Z</timestamp><text>word{i} {"filler " * 200}</text></revision></page>\n'
        for i in range(3000))
    path = os.path.join(tmp_path, "dump.xml")
    with open(path, "w") as f:
        f.write("<mediawiki><siteinfo/>\n" + body + "</mediawiki>\n")
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(512 * 1024))
    try:
        frags = read_dump_files(spark, path)
        assert frags.rdd.getNumPartitions() > 1
        pages = parse_fragments(frags)
        assert pages.count() == 3000
        assert pages.select(F.countDistinct("id")).first()[0] == 3000
        assert pages.where(F.col("text").startswith("word42 ")).select("id").first()["id"] == 42
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)


def _dump_articles(spark, d):
    rows = [r for r in tables.wiki_pages(spark, d).collect()
            if r["id"] is not None and r["revision"] is not None and r["revision"]["text"] is not None
            and r["revision"]["text"]["_VALUE"] is not None]
    best = brute.latest(rows, lambda r: r["id"], lambda r: (r["revision"]["timestamp"], r["revision"]["id"]))
    return {k: (r["title"], r["revision"]["id"], _naive(r["revision"]["timestamp"]), r["revision"]["text"]["_VALUE"])
            for k, r in best.items()}


def _merged(spark, d):
    base = {k: v + ("dump", 0) for k, v in _dump_articles(spark, d).items()}
    adds = [r for r in feed.ingest_xml_dump(spark, d).collect() if r["id"] is not None and r["text"] is not None]
    cands = [(k,) + v for k, v in base.items()] + [
        (r["id"], r["title"], r["rev_id"], _naive(r["rev_ts"]), r["text"], "adds", 1) for r in adds]
    best = brute.latest(cands, lambda c: c[0], lambda c: (c[3], c[2], c[6]))
    return {k: c[:6] for k, c in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_dump_into_pages_by_brute_force(spark, folder):
    d = data_dir(folder)
    got = {(r["id"], r["title"], r["rev_id"], _naive(r["rev_ts"]), r["text"], r["source"])
           for r in feed.merge_dump_into_pages(spark, d).collect()}
    assert got == set(_merged(spark, d).values())


def _current(spark, d):
    merged = _merged(spark, d)
    events = {r["rev_id"]: r for r in tables.page_revisions(spark, d).collect() if r["page_id"] is not None}
    versions = [(k, m[3], m[2], False, m[1], m[4]) for k, m in merged.items()] + [
        (e["page_id"], _naive(e["rev_ts"]), e["rev_id"], e["action"] == "delete", e["title"], e["text"])
        for e in events.values()]
    best = brute.latest(versions, lambda v: v[0], lambda v: (v[1], v[2], v[3], v[4], v[5]))
    return {k: (k, v[4], v[5], v[2], v[1]) for k, v in best.items() if not v[3] and v[5] is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_articles_by_brute_force(spark, folder):
    d = data_dir(folder)
    got = {(r["id"], r["title"], r["text"], r["rev_id"], _naive(r["rev_ts"]))
           for r in feed.current_articles(spark, d).collect()}
    assert got == set(_current(spark, d).values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_index_from_adds_by_brute_force(spark, folder):
    d = data_dir(folder)
    index = {}
    for k, m in _merged(spark, d).items():
        for t in set(brute.terms(m[4])):
            index.setdefault(t, set()).add(k)
    got = {r["term"]: r["ids"] for r in feed.refresh_index_from_adds(spark, d).collect()}
    assert got == {t: sorted(ids) for t, ids in index.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_term_counts_within_bounds(spark, folder):
    d = data_dir(folder)
    pairs = corpus.posting_pairs(spark, d)
    n_terms = pairs.select("term").distinct().count()
    est = estimates.approx_distinct_terms(spark, d).first()
    assert abs(est["n_terms"] - n_terms) <= 0.05 * n_terms
    assert est["n_articles"] == corpus.load_articles(spark, d).count()
    lengths = sorted(r["n"] for r in pairs.groupBy("term").agg(F.count("*").alias("n")).collect())
    t = len(lengths)
    for r in estimates.approx_posting_length_quantiles(spark, d).collect():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r["length"]]
        assert ranks, r
        lo, hi = (r["q"] - 0.01) * t, (r["q"] + 0.01) * t
        assert any(lo <= k <= hi for k in ranks) or (min(ranks) <= hi and max(ranks) >= lo), r


# A made-up dump file for the test, with odd pages: repeated revisions, a
# non-numeric id, missing and empty text.
DUMP = """<mediawiki><siteinfo><sitename>x</sitename></siteinfo>
<page><title>A</title><ns>0</ns><id>1</id><revision><id>91</id><timestamp>2024-01-01T00:00:00Z</timestamp><text xml:space="preserve">  a &amp; b </text></revision></page>
<page><title>B</title><ns>0</ns><id>2</id><redirect title="A"/><revision><id>92</id><timestamp>2024-01-01T00:00:00Z</timestamp><text xml:space="preserve">#REDIRECT [[A]]</text></revision></page>
<page><title>C</title><ns>0</ns><id>3</id><revision><id>93</id><timestamp>2024-01-01T00:00:00Z</timestamp><text xml:space="preserve"/></revision></page>
<page><title>D</title><ns>0</ns><id>4</id><revision><id>94</id><timestamp>2024-01-01T00:00:00Z</timestamp><text>plain</text></revision></page>
<page><title>E</title><ns>0</ns><id>x</id><revision><id>95</id><timestamp>2024-01-01T00:00:00Z</timestamp><text xml:space="preserve">bad id</text></revision></page>
<page><title>F</title><ns>0</ns><id>6</id><revision><id>96</id><timestamp>2024-01-01T00:00:00Z</timestamp><text xml:space="preserve">old</text></revision><revision><id>97</id><timestamp>2024-01-02T00:00:00Z</timestamp><text xml:space="preserve">new</text></revision></page>
<page><title>G</title><ns>0</ns><id>7</id></page>
</mediawiki>
"""


def test_both_dump_readers_agree(spark, tmp_path):
    from pagedex.sources.xml_dump import read_xml_pages

    path = os.path.join(tmp_path, "pages.xml")
    with open(path, "w") as f:
        f.write(DUMP)
    by_title = lambda r: r[1]
    by_source = sorted((tuple(r) for r in read_xml_pages(spark, path).collect()), key=by_title)
    by_text = sorted((tuple(r)[1:] for r in parse_fragments(read_dump_files(spark, path)).collect()), key=by_title)
    assert by_source == by_text
    assert [(r[0], r[6]) for r in by_source] == [
        (1, "a & b"), (2, "#REDIRECT [[A]]"), (3, None), (4, "plain"), (None, "bad id"), (6, "new"), (7, None)]


def test_pages_written_as_xml_read_back_identically(spark, tmp_path):
    from pyspark.sql import functions as F

    from pagedex.sources.xml_dump import read_xml_pages

    arts = corpus.load_articles(spark, data_dir("sf0.01"))
    page = arts.select(
        F.col("id").cast("string").alias("id"), "title", F.col("ns").cast("string").alias("ns"),
        F.array(F.struct(F.col("rev_id").cast("string").alias("id"),
                         F.date_format("rev_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
                         F.struct(F.col("text").alias("_VALUE")).alias("text"))).alias("revision"))
    path = os.path.join(tmp_path, "dump")
    page.write.format("xml").option("rootTag", "mediawiki").option("rowTag", "page").save(path)
    expected = {(r["id"], r["title"], r["rev_id"], (r["text"].strip(" \t\n\r") or None))
                for r in arts.collect()}
    for got_df in (read_xml_pages(spark, path), parse_fragments(read_dump_files(spark, path))):
        got = {(r["id"], r["title"], r["rev_id"], r["text"]) for r in got_df.collect()}
        assert got == expected
