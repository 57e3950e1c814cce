"""Scalar behaviour of the column functions on small hand-written inputs."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover

from pagedex.functions.stopwords import ENGLISH_STOP_WORDS
from pagedex.functions.text import (
    document_terms, intro_extract, is_redirect_text, query_pieces, redirect_target,
    result_url, split_camel_case, title_slug, tokenize, valid_query, word_overlap,
)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_stop_words_equal_spark_ml_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


@pytest.mark.parametrize("text,expected", [
    ("don't isn't", ["don", "t", "isn", "t"]),
    ("東京", []),
    ("Café isn't naïve: a_b 3.14", ["caf", "isn", "t", "na", "ve", "a_b", "3", "14"]),
    ("", []),
])
def test_tokenize(spark, text, expected):
    assert one(spark, tokenize("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("Café isn't naïve: a_b 3.14", ["caf", "isn", "na", "ve", "a_b", "3", "14"]),
    ("The and of.", []),
    ("Solar power uses solar panels. The panels make power.",
     ["solar", "power", "uses", "solar", "panels", "panels", "make", "power"]),
    ("#REDIRECT [[Solar Power]]", ["redirect", "solar", "power"]),
])
def test_document_terms(spark, text, expected):
    assert one(spark, document_terms("v"), text) == expected


def test_null_text_gives_null_terms(spark):
    assert one(spark, document_terms("v"), None) is None


@pytest.mark.parametrize("name,expected", [
    ("camelCase", ["camel", "case"]),
    ("HTTPServer", ["h", "t", "t", "p", "server"]),
    ("utf8Codec", ["utf", "8", "codec"]),
    ("v12", ["v", "1", "2"]),
    ("snake_case", ["snake_case"]),
    ("two Words", ["two", "words"]),
    ("caféÉclair", ["caféÉclair"]),
    ("", []),
    ("192.0.2.11", ["1", "9", "2.", "0.", "2.", "1", "1"]),
])
def test_split_camel_case(spark, name, expected):
    assert one(spark, split_camel_case("v"), name) == expected


@pytest.mark.parametrize("a,b,expected", [
    ("Solar Power", "power", True),
    ("power.", "power", False),
    ("a ", "b ", True),
    ("a", None, None),
])
def test_word_overlap(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(word_overlap("a", "b").alias("r")).first()["r"] == expected


@pytest.mark.parametrize("text,expected", [
    ("{{Box|a={{b}}}}'''Tide''' is a [[sea level|rise]] of [[water]].<ref>x</ref> It repeats! Why?\n== History ==\nOld.",
     "Tide is a rise of water. It repeats!"),
    ("no full stop", "no full stop"),
    ("== Only ==\nBody.", ""),
    ("Dr. Lee left. Bye.", "Dr. Lee left."),
    ("A<!-- hidden -->b <ref name=\"x\" />c<ref name=\"y\">{{cite|t}}</ref>.", "Ab c."),
])
def test_intro_extract_two_sentences(spark, text, expected):
    assert one(spark, intro_extract("v", 2), text) == expected


def test_links(spark):
    df = spark.createDataFrame([("Café Del Mar", 7)], "t string, id long")
    r = df.select(title_slug("t").alias("s"), result_url("t", "id").alias("u")).first()
    assert r["s"] == "café_del_mar"
    assert r["u"] == "http://en.wikipedia.org/wiki/café_del_mar?curid=7"


@pytest.mark.parametrize("q,ok,pieces", [
    ("solar power", True, ["solar", "power"]),
    ("solar  power", True, ["solar", "", "power"]),
    ("solar solar", True, ["solar"]),
    ("   ", False, None),
    ("", False, None),
])
def test_queries(spark, q, ok, pieces):
    assert one(spark, valid_query("v"), q) is ok
    if pieces is not None:
        assert one(spark, query_pieces("v"), q) == pieces


@pytest.mark.parametrize("text,target,red", [
    ("#REDIRECT [[Solar Power]]", "Solar Power", True),
    ("  #redirect[[a b|label]] {{R}}", "a b", True),
    ("#Redirect  [[Target#Section]]", "Target", True),
    ("The redirect valve", None, False),
])
def test_redirects(spark, text, target, red):
    assert one(spark, redirect_target("v"), text) == target
    assert one(spark, is_redirect_text("v"), text) is red
