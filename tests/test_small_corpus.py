"""Golden values on a small hand-written corpus (made up for the test)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pagedex.operators import articles as A
from pagedex.operators import index as IX
from pagedex.operators import search as S
from pagedex.plans.keywords import KeywordModel
from pagedex.sources.tables import WIKI_PAGES

CORPUS = [
    (1, "Solar Power", "Solar power uses solar panels. The panels make power."),
    (2, "Wind Farm", "A wind farm makes power from wind."),
    (3, "Sun Power", "#REDIRECT [[Solar Power]]"),
    (4, "Grid", "Power lines carry solar and wind power."),
    (5, "Empty", None),
    (6, "Stop", "The and of."),
    (7, "Café", "Café isn't naïve: a_b 3.14"),
    (9, "Plumbing", "The redirect valve saves power."),
    (10, "Battery", "A battery stores solar power."),
    (None, "No Id", "solar power"),
]


@pytest.fixture(scope="module")
def arts(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(i, t, 0, None, (100 + n, None, ts, None, None, (x, None))) for n, (i, t, x) in enumerate(CORPUS)]
    return A.articles(spark.createDataFrame(rows, WIKI_PAGES))


def test_index(arts):
    index = {r["term"]: r["ids"] for r in IX.inverted_index(IX.posting_pairs(arts)).collect()}
    assert len(index) == 22 and sum(len(v) for v in index.values()) == 32
    assert index["power"] == [1, 2, 3, 4, 9, 10]
    assert index["solar"] == [1, 3, 4, 10]
    assert index["wind"] == [2, 4]
    assert index["redirect"] == [3, 9]
    assert index["caf"] == [7]


def test_keywords(arts):
    model = KeywordModel(arts)
    vocab = {r["term"]: (r["term_id"], r["df"], r["cf"], round(r["idf"], 6)) for r in model.vocab.collect()}
    assert vocab == {"power": (0, 4, 6, 0.182322), "solar": (1, 3, 4, 0.405465), "wind": (2, 2, 3, 0.693147)}
    top = {}
    for r in sorted(model.top_terms().collect(), key=lambda r: (r["id"], r["rank"])):
        top.setdefault(r["id"], []).append((r["term"], r["score"]))
    # Five documents; solar is in three, power in four, wind in two.
    solar, power, wind = math.log(6 / 4), math.log(6 / 5), math.log(6 / 3)
    expected = {1: [("solar", 2 * solar), ("power", 2 * power)],
                2: [("wind", 2 * wind), ("power", power)],
                4: [("wind", wind), ("solar", solar), ("power", 2 * power)],
                10: [("solar", solar), ("power", power)]}
    assert {i: [t for t, _ in terms] for i, terms in top.items()} == {i: [t for t, _ in terms] for i, terms in expected.items()}
    for i, terms in expected.items():
        assert [s for _, s in top[i]] == pytest.approx([s for _, s in terms], rel=1e-12)
    nested = {r["id"]: r["top_terms"] for r in model.top_terms_nested().collect()}
    assert sorted(nested) == [1, 2, 4, 7, 10] and nested[7] == []


def test_zero_scores_are_kept(spark):
    ts = dt.datetime(2024, 1, 1)
    texts = [(1, "xx yy"), (2, "xx yy"), (3, "xx")]
    rows = [(i, f"T{i}", 0, None, (i, None, ts, None, None, (t, None))) for i, t in texts]
    model = KeywordModel(A.articles(spark.createDataFrame(rows, WIKI_PAGES)))
    top = sorted((r["id"], r["term"], r["score"]) for r in model.top_terms().collect())
    yy = pytest.approx(math.log(4 / 3), rel=1e-12)
    assert top == [(1, "xx", 0.0), (1, "yy", yy), (2, "xx", 0.0), (2, "yy", yy), (3, "xx", 0.0)]


def test_index_sizes_of_a_text_table(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_dir

    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    arts = docs.select(docs["doc_id"].alias("id"), docs["text"]).where("text is not null")
    pairs = IX.posting_pairs(arts)
    df = S.term_df_from_pairs(pairs)
    r = df.agg(F.count("*").alias("terms"), F.sum("df").alias("pairs"), F.max("df").alias("longest"),
               F.sum((F.col("df") >= 2).cast("int")).alias("df2")).first()
    assert (r["terms"], r["df2"], r["pairs"], r["longest"]) == (18974, 6871, 44344, 126)
