import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pagedex.llm import language_model
from tests.llm.rows import ODD_TEXTS, documents, sentences


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        lowered = lowered.replace(space, " ")
    return [*(w for w in lowered.split(" ") if w), None]


@pytest.mark.parametrize("shared", [language_model.SHARED_WORDS, 5])
def test_counts_and_base_score(spark, monkeypatch, tmp_path, shared):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    texts = [*sentences(8, 80, 60), *ODD_TEXTS]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in language_model.corpus_scores(spark, str(tmp_path)).collect()}
    counts = Counter(w for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10 for w in tokens(t))
    n = sum(counts.values())
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (zlib.crc32(str(i).encode()) % 10 == 0, len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0


def hashes(words):
    found, _ = language_model._tokens(pa.array([" ".join(words)]))
    return dict(zip([*words, None], found, strict=True))


@pytest.mark.parametrize("shared", [language_model.SHARED_WORDS, 5])
def test_scores_follow_the_seating_and_chances_sum_to_one(spark, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    training = documents(spark, sentences(9, 60, 30))
    model = language_model.fit(training)
    table, pairs = {r.word: r for r in model.words.collect()}, {r.key: r.excess for r in model.pairs.collect()}
    words = hashes(sorted({w for r in training.collect() for w in tokens(r.text)[:-1]}))
    assert model.vocabulary == len(words) == len(table)

    def chance(word, before):
        """Chance of a word that is new to a document; ``"unheard"`` stands for all unknown words."""
        corpus = table[int(words[word].view(np.int64))].chance if word in words else model.unknown
        if before not in words:
            return corpus
        context = table[int(words[before].view(np.int64))]
        pair = language_model._pairs(words[before][None], words[word][None]) if word in words else np.zeros(1, np.uint64)
        return corpus * context.share + pairs.get(int(pair.view(np.int64)[0]), 0) / context.size

    for before in words:
        assert sum(chance(w, before) for w in [*words, "unheard"]) == pytest.approx(1, abs=1e-9)

    texts = [*sentences(10, 20, 30), "unheard w1 w2 unheard w1 w2", ""]
    discount, strength = language_model.DOCUMENT
    for r in language_model.score_texts(documents(spark, texts), training).collect():
        seen, before, score = Counter(), None, 0.0
        for place, word in enumerate(tokens(texts[r.doc_id])):
            again = max(seen[word] - discount, 0)
            score += math.log10((again + (strength + discount * len(+seen)) * chance(word, before)) / (strength + place))
            seen[word] += 1
            before = word
        assert r.score == pytest.approx(score, rel=1e-6)


def test_every_preceding_word_is_a_context(spark):
    training = documents(spark, [f"x{k} y{k} z{k}" for k in range(3000)])
    scores = {r.doc_id: r.score for r in language_model.score_texts(documents(spark, ["x7 y7 z7", "x7 y8 z9"]), training).collect()}
    assert scores[0] > scores[1] + 0.5


def test_every_position_counts(spark):
    texts = ["a b a c b a b", "b a b", None, "a a a a"]
    want = Counter()
    for text in texts:
        seen, before = Counter(), None
        for word in tokens(text):
            want[word, before, seen[word]] += 1
            seen[word] += 1
            before = word
    names = {int(h.view(np.int64)): w for w, h in hashes(["a", "b", "c"]).items()}
    got = Counter()
    for r in language_model.word_uses(documents(spark, texts)).collect():
        got[names[r.word], names[r.context], r.earlier] += r.uses
    assert got == want


def test_contexts_of_repeated_words_are_learned(spark):
    # "york" is first used after "old"; only its later uses follow "new".
    training = documents(spark, [f"old york x{k} new york y{k} new york" for k in range(200)])
    pairs = {r.key: r.excess for r in language_model.fit(training).pairs.collect()}
    words = hashes(["new", "york"])
    assert pairs[int(language_model._pairs(words["new"][None], words["york"][None]).view(np.int64)[0])] > 1


def test_words_seated_in_parts_keep_all_their_uses(spark, monkeypatch):
    training = documents(spark, [f"a{k % 50} same b{k % 7}" for k in range(300)])
    whole = {r.word: r for r in language_model.fit(training).words.collect()}
    monkeypatch.setattr(language_model, "BATCH_COUNTS", 10)
    parts = {r.word: r for r in language_model.fit(training).words.collect()}
    assert {k: r["count"] for k, r in parts.items()} == {k: r["count"] for k, r in whole.items()}
    same = int(hashes(["same"])["same"].view(np.int64))
    assert parts[same].chance == pytest.approx(whole[same].chance, rel=0.2)


def test_context_raises_the_chance_of_what_follows_it(spark):
    training = documents(spark, [f"x{k} new york x{k + 1} old town" for k in range(200)])
    scores = {r.doc_id: r.score for r in language_model.score_texts(documents(spark, ["new york", "new town"]), training).collect()}
    assert scores[0] > scores[1] + 0.5


def test_empty_training_table(spark):
    docs = documents(spark, ["a b a", None])
    assert [r.n_known for r in language_model.score_texts(docs, docs.limit(0)).collect()] == [0, 0]
