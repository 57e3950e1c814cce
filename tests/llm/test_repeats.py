import re

import pytest

from pagedex.llm import repeats
from tests.llm.rows import ODD_TEXTS, documents, sentences


def brute(texts, size):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = set()
    for words in split:
        gone = set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        yield len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize(("seed", "vocabulary"), [(1, 200), (2, 6), (3, 2)])
def test_equals_a_search_for_every_window(spark, seed, vocabulary):
    texts = [*sentences(seed, 150, vocabulary), *ODD_TEXTS, *sentences(seed, 20, vocabulary), *ODD_TEXTS, "same " * 300]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(brute(texts, repeats.WINDOW)):
        assert got[i] == want, i


def test_small_blocks_give_the_same(spark, monkeypatch):
    texts = [*sentences(4, 60, 50), *sentences(4, 20, 50)]
    monkeypatch.setattr("pagedex.llm.tokens.blocks.__defaults__", ("text", 300))
    got = {r.doc_id: r.text for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert got == {i: text for i, (_, _, text) in enumerate(brute(texts, repeats.WINDOW))}


def test_rows_without_or_with_the_same_key(spark):
    passage = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(None, passage), (5, passage), (5, passage), (7, passage)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0), (5, 0), (5, 0), (7, 30)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
