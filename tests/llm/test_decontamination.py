import hashlib
import re

import pytest

from pagedex.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, sentences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(texts, items):
    windows = {}
    for name, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name)
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (names := windows.get(tuple(w[k : k + size]))) is not None:
                    hit.update(range(k, k + size))
                    found |= names
        yield len(w), sorted(hit), sorted(x for x in found if x is not None)


ITEMS = [*((str(k), " ".join(t.split()[:40])) for k, t in enumerate(sentences(5, 12, 12))), ("a", "W1, w2"), ("b", "w3 w4 w5 w6 w7"), (None, "w9 w9 w8"), ("e", ""), ("n", None), ("a", "w5 W5 w5"), ("9", "--- !")]


@pytest.mark.parametrize("size", [decontamination.AUTOMATON_WORDS, 60])
def test_leaks_equal_a_search_for_every_window(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination.item_automata, "__defaults__", ("item_id", "text", 10, size))
    texts = [*sentences(5, 60, 12), *sentences(6, 60, 12), *ODD_TEXTS]
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert len(got) == len(texts)
    for i, (n, hit, found) in enumerate(brute(texts, ITEMS)):
        assert (got[i].n_words, [k for s in got[i].spans for k in range(s.start, s.end)], got[i]["items"]) == (n, hit, found), i


def test_digest_columns(spark, tmp_path):
    documents(spark, ["x " + ITEMS[0][1], "clean text", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, ITEMS[0][1]), (10, ITEMS[0][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = sorted(decontamination.benchmark_leaks(spark, str(tmp_path)).drop("spans").collect())
    none = hashlib.sha256(b"").hexdigest()
    n = len(words(ITEMS[0][1]))
    assert [tuple(r) for r in rows] == [(0, n + 1, n, 2, hashlib.sha256(b"10,2").hexdigest(), True), (1, 2, 0, 0, none, False), (2, 0, 0, 0, none, False)]


def test_removal_cuts_passages_and_keeps_the_rest(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    around = " ".join(f"ö{k}" for k in range(20))
    texts = [f"{around}\n({item.upper()}!) {around}", item, around, None, ""]
    docs = documents(spark, texts)
    out = decontamination.remove_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert out.schema == docs.schema
    assert {r.doc_id: r.text for r in out.collect()} == {0: f"{around}\n(!) {around}", 2: around, 3: None, 4: ""}


@pytest.mark.parametrize("size", [decontamination.AUTOMATON_WORDS, 12])
def test_removal_is_the_same_for_items_in_several_automata(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination.item_automata, "__defaults__", ("item_id", "text", 10, size))
    a, b, c = (" ".join(f"{x}{k}" for k in range(12)) for x in "abc")
    overlapping = " ".join([*a.split()[6:], *b.split()[:6]])
    around = " ".join(f"o{k}" for k in range(16))
    bench = spark.createDataFrame([(1, a), (2, overlapping), (3, b), (4, c)], "item_id long, text string").coalesce(1)
    # The first has 12 leaked words of each of two items among 40; in the second, two items share words.
    docs = documents(spark, [f"{a} {around} {c}", f"{around} {a} {' '.join(b.split()[:6])} {around}"])
    assert {r.doc_id: r.text for r in decontamination.remove_leaks(docs, bench).collect()} == {1: f"{around}  {around}"}


def test_empty_tables(spark):
    docs, bench = documents(spark, ["a b"]), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, bench).first().spans == []
    assert decontamination.remove_leaks(docs, bench).count() == 1
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
