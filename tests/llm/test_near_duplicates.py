import random

import pytest

from pagedex.llm import links, near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, sentences


def shingles(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").translate(str.maketrans("\t\n\r\x0b\x0c", "     ")).split(" ")
    w = [x for x in w if x]
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def brute(texts, percent):
    sets = [shingles(t) for t in texts]
    roots = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                roots = [new if r == old else r for r in roots]
    return [(len(s), r) for s, r in zip(sets, roots, strict=True)]


def edited(seed, originals, copies):
    """Texts with copies that differ in some words, so that chains of similar texts arise."""
    r = random.Random(seed)
    texts = list(originals)
    for _ in range(copies):
        words = r.choice(texts).split()
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = f"new{r.randrange(99)}"
        texts.append(" ".join(words))
    r.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [links.BLOCK_MEMBERS, 7])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(links.comparison_blocks, "__defaults__", (size,))
    texts = [*edited(1, sentences(1, 12, 500, 80, 200), 90), *ODD_TEXTS, "ONE", "one", *ODD_TEXTS]
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    want = brute(texts, 85)
    assert len({r for _, r in want}) < len(texts) - 30
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [(n, r, r == i) for i, (n, r) in enumerate(want)]


def test_one_document_of_each_group_stays(spark):
    text = sentences(3, 1, 500, 90, 100)[0]
    docs = documents(spark, [None, text, text + " more", "other words here", None])
    out = near_duplicates.drop_near_duplicates(docs)
    assert out.schema == docs.schema
    assert sorted(r.doc_id for r in out.collect()) == [0, 1, 3, 4]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_become_one_component(spark):
    chain = spark.range(300).selectExpr("id * 7 % 300 as a", "(id * 7 + 7) % 300 as b")
    assert {(r.member, r.component) for r in links.connected_components(chain).collect()} == {(k, 0) for k in range(1, 300)}
