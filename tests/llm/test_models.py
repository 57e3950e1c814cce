"""Held-out accuracy of the trained classifiers, on given and on made-up rows."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagedex.llm import languages, toxicity, urls
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_toxic_documents_are_found(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    ordinary = [r.predicted for r in rows if not r.toxic]
    assert len(toxic) > 100
    assert sum(toxic) >= 0.9 * len(toxic)
    assert sum(ordinary) <= 0.02 * len(ordinary)


def test_one_insult_in_a_long_text_counts_and_repeats_in_one_text_do_not():
    # Made-up texts: every toxic one holds one to four insults, and one of them repeats a harmless word.
    draws = np.random.default_rng(5)

    def text(n, *more):
        return " ".join([*(f"w{k}" for k in draws.integers(0, 300, n)), *more])

    toxic = draws.random(800) < 0.125
    toxic[0] = True
    texts = [text(100, *["fool"] * (1 + k % 4)) if t else text(100) for k, t in enumerate(toxic)]
    texts[0] += " echo" * 200
    model = toxicity.fit(pa.array(texts), toxic)
    scores = model.score(pa.array([text(1000, "fool"), text(1000), text(20, *["echo"] * 20)]))
    assert (scores >= toxicity.THRESHOLD).tolist() == [True, False, False]


def test_new_forms_of_an_insult_count_and_rare_words_of_copied_texts_do_not():
    # Made-up texts: no form of the insult is used twice, and one toxic text with a harmless word was copied 30 times.
    draws = np.random.default_rng(6)

    def text(*more):
        words = [f"w{k}" for k in draws.integers(0, 300, 100)]
        return " ".join([*words[:50], *more, *words[50:]])

    toxic = draws.random(800) < 0.25
    texts = [text(f"blödian{k}") if t else text() for k, t in enumerate(toxic)]
    texts += [text("harbour", "blödianisch")] * 30
    model = toxicity.fit(pa.array(texts), np.append(toxic, [True] * 30))
    scores = model.score(pa.array([text("Blödianerei"), text("harbour"), text()]))
    assert (scores >= toxicity.THRESHOLD).tolist() == [True, False, False]


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(*toxicity.labelled_sample(docs, labels))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())


def test_held_out_languages_are_recognised(spark, folder):
    known = spark.read.parquet(f"{folder}/documents.parquet").where(F.length("text") > 100).select("doc_id", "lang")
    rows = languages.document_languages(spark, folder).join(known, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.99 * len(rows)


def test_texts_in_no_known_language_are_rejected(spark):
    # Made-up sentences; two of them are all that the models learn from.
    english, german = "the cat sat on the mat and looked at the bird ", "der hund lief durch den wald und suchte das haus "
    texts = [english * 5, german * 5] * 8
    docs = documents(spark, texts, {i: ("en", "de")[i % 2] for i in range(16)})
    models = languages.fit(languages.labelled_sample(docs))
    odd = documents(spark, ["The bird sat and looked.", "Das Haus und der Hund", None, "", "12 !?", "\u4e2d\u6587\u5b57\u6bcd" * 30, "zxqj kvwq " * 30, "\u0301"])
    got = {r.doc_id: r for r in languages.identify_languages(odd, models).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert {got[5].lang_pred, got[6].lang_pred} <= {"en", "de"}
    assert got[7].lang_pred == "und"
    assert [got[i].rejected for i in range(8)] == [False, False, True, True, True, True, True, True]
    kept = languages.keep_identified(odd, models)
    assert kept.schema == odd.schema
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    nothing = languages.fit(languages.labelled_sample(docs.limit(0)))
    assert {r.lang_pred for r in languages.identify_languages(odd, nothing).collect()} == {"und"}


def test_rules_decide_and_the_model_judges_the_rest(spark):
    weights = urls.fit(*urls.labelled_addresses())
    cases = {
        "http://a.example.net/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://EXAMPLE.net/De/": ("example.net", "/De/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/x://y": ("example.com", "/de/x://y", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://some.net": ("some.net", "", None, "allow"),
        "http://casino-bonus-win.example/slots": ("casino-bonus-win.example", "/slots", None, "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, weights).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_toxicity_counts_match_plain_ones():
    """The evidence of every word, computed from the definition on made-up texts."""
    texts = ["bad bad bad Bad word here", "good day good day good day", None, "", "bad word bad", "good morning here"] * 3
    toxic = np.array([True, False, False, True, True, False] * 3)
    words = [(t or "").lower().split() for t in texts]
    uses = [Counter(w for ws, label in zip(words, toxic, strict=True) if label == k for w in ws) for k in (False, True)]
    flat = [w for ws in words for w in ws]
    follows = Counter(w for _, w in set(zip([None, *flat], flat, strict=False)))

    def chance(word, k):
        n, kinds = sum(uses[k].values()), len(uses[k])
        return (max(uses[k][word] - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * kinds * follows[word] / sum(follows.values())) / n

    model = toxicity._count(pa.array(texts, pa.string()), toxic)
    for word in set(flat):
        ratio = math.log(chance(word, True) / chance(word, False))
        want = math.copysign(max(abs(ratio) - toxicity.MARGIN, 0), ratio)
        assert model.measure(pa.array([word]))[0] == pytest.approx(want, abs=1e-5)


def test_toxicity_of_an_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    model = toxicity.fit(pa.array([], pa.string()), np.zeros(0, bool))
    assert toxicity.score_toxicity(docs, model).collect() == []


def test_addresses_unlike_the_labelled_ones_are_told_apart(spark):
    """Made-up hosts, none of which is a labelled example."""
    unwanted = ["megacasino", "pharmacy-pills", "hotsex-videos", "crack-keygens", "online-poker", "spamdirectory", "viagra4you", "porn-webcams", "betting-bonus", "clickads"]
    ordinary = ["beekeeping", "volcanoes", "sailing-school", "geology.institute", "violin-makers", "townhall", "swimming", "plumber", "grammar", "lighthouses", "opera", "tea-house", "kindergarten", "robotics", "cathedral"]
    hosts = [f"{host}.example" for host in unwanted + ordinary]
    assert not set(hosts) & {address.partition("/")[0] for address, _ in zip(*urls.labelled_addresses(), strict=True)}
    pages = spark.createDataFrame([(i, f"https://{host}/page/{i}") for i, host in enumerate(hosts)], "page_id long, url string")
    blocked = {r.page_id for r in urls.judge_urls(pages, urls.fit(*urls.labelled_addresses())).collect() if r.verdict == "block"}
    assert len([i for i in blocked if i < len(unwanted)]) >= 8
    assert not [hosts[i] for i in blocked if i >= len(unwanted)]
    assert urls.judge_urls(pages.limit(0), urls.fit(*urls.labelled_addresses())).collect() == []
