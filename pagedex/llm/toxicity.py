"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is counted on toxic texts, one on ordinary ones. Both predict words
and fall back on the same continuation counts: after how many different words a
word stands in either class. A word that is rare everywhere thus has nearly the
same probability in both. A text's score compares its log-likelihoods under both
models, in the words that enough separate labelled texts tell apart.

In languages with many endings each form of an insult may be too rare for that.
A word that cannot be judged as a whole is judged by its longest beginning that
can, which is counted in the same way over all words that share it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagedex.llm.frames import in_fold, measure_texts, read
from pagedex.llm.tokens import NOT_ALPHANUMERIC, Words, blocks, mix, per_row, split_words

DISCOUNT = 0.75
#: Log-likelihoods of a word that differ by up to this (in nats) also arise between two samples of ordinary text; they count as equal.
MARGIN = 3.0
#: Least log-likelihood ratio (in nats), against chance, of how the texts with a word fall into the classes; words below it are left out.
CONFIDENCE = 8.0
#: By how many of its first letters a word is judged, tried in this order; 0 is the whole word.
LETTERS = (0, 8, 7, 6, 5, 4)
#: Labelled documents that the models are fitted on, for each class.
SAMPLE_ROWS = 2000
THRESHOLD = 0.7


def _words(column: pa.Array) -> Words:
    """The words of each text, in lower case."""
    return split_words(pc.utf8_lower(column.cast(pa.large_string())), NOT_ALPHANUMERIC)


def _beginnings(words: Words, letters: int) -> np.ndarray:
    """Hashes of the first ``letters`` letters of each word, different for each number of letters."""
    if not letters:
        return words.hashes
    begins = np.flatnonzero((words.data & 0xC0) != 0x80)  # the first byte of each character
    last = np.searchsorted(begins, words.starts) + letters
    ends = np.minimum(np.append(begins, len(words.data))[np.minimum(last, len(begins))], words.ends)
    return mix(words.byte_hashes(words.starts, ends) + np.uint64(letters))


def _find(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the ``hashes`` that the sorted ``table`` has, and their places in it."""
    at = np.searchsorted(table, hashes)
    known = np.flatnonzero(at < len(table))
    known = known[table[at[known]] == hashes[known]]
    return known, at[known]


@dataclass
class ToxicityModel:
    """Words and beginnings whose log-likelihoods differ between the classes, in ascending order of their hashes, and a logistic calibration.

    ``evidence`` is the toxic log-likelihood less the ordinary one, drawn
    towards 0 by :data:`MARGIN`.
    """

    words: np.ndarray
    evidence: np.ndarray
    slope: float = 0.0
    base: float = 0.0

    def measure(self, column: pa.Array) -> np.ndarray:
        """Difference of each text's two log-likelihoods; 0 for texts without words."""
        words = _words(column)
        weights = np.zeros(len(words.hashes))
        for letters in reversed(LETTERS):  # the first in LETTERS has the last word
            known, at = _find(self.words, _beginnings(words, letters))
            weights[known] = self.evidence[at]
        return per_row(np.round(weights * 1e6).astype(np.int64), words.first) / 1e6

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _scale(self.measure(column)) + self.base, -40, 40)))


def _scale(evidence: np.ndarray) -> np.ndarray:
    """Small differences spread out, large ones drawn together, on either side of 0."""
    return np.arcsinh(evidence)


def _parts(texts: pa.Array) -> list[pa.Array]:
    return [block.column(0) for block in blocks([pa.RecordBatch.from_arrays([texts], names=["text"])])]


def _count(texts: pa.Array, toxic: np.ndarray, letters: int = 0) -> ToxicityModel:
    split = ((_beginnings(w, letters), w.counts) for w in map(_words, _parts(texts)))
    parts = [(hashes, np.concatenate(([0], hashes[:-1])).astype(np.uint64)[: len(hashes)], counts) for hashes, counts in split]
    found, before, counts = (np.concatenate([np.zeros(0, kind), *(p[k] for p in parts)]) for k, kind in enumerate((np.uint64, np.uint64, np.int64)))
    labels = np.repeat(toxic, counts)
    known, codes = np.unique(found, return_inverse=True)
    distinct = np.unique(mix(before) ^ found, return_index=True)[1]
    shared = np.bincount(codes[distinct], minlength=len(known)) / max(len(distinct), 1)
    chances = []
    for label in (False, True):
        uses = np.bincount(codes[labels == label], minlength=len(known))
        chances.append((np.maximum(uses - DISCOUNT, 0) + DISCOUNT * np.count_nonzero(uses) * shared) / max(uses.sum(), 1))
    ratio = np.log(chances[1]) - np.log(chances[0]) if labels.any() and not labels.all() else np.zeros(len(known))
    differs = np.abs(ratio) > MARGIN
    return ToxicityModel(known[differs], (ratio - np.sign(ratio) * MARGIN)[differs])


def _confirmed(model: ToxicityModel, texts: pa.Array, toxic: np.ndarray, letters: int) -> ToxicityModel:
    """``model`` without the words whose difference may be chance.

    A word repeated in one text, or in copies of a text, says little about others.
    It counts once for each text, and once for all texts where it first stands
    between the same two words.
    """
    seen, start = [np.zeros((3, 0), np.uint64)], 0
    for words in map(_words, _parts(texts)):
        known, at = _find(model.words, _beginnings(words, letters))
        rows = words.rows()[known]
        first = np.unique(rows * len(model.words) + at, return_index=True)[1]
        around = np.concatenate(([0], words.hashes, [0])).astype(np.uint64)
        places = mix(around[known[first]] * np.uint64(3) + around[known[first] + 2])
        seen.append(np.stack([at[first].astype(np.uint64), toxic[start + rows[first]].astype(np.uint64), places]))
        start += len(words.counts)
    word, label, places = np.concatenate(seen, axis=1)
    once = np.unique(mix(places + label) ^ mix(word), return_index=True)[1]
    word, label = word[once].astype(np.int64), label[once]
    n, n_toxic = np.bincount(word, minlength=len(model.words)), np.bincount(word, label, len(model.words))
    share = toxic.mean() if len(toxic) else 0.0
    ratio = sum(part * np.log(np.maximum(part, 1) / np.maximum(n * chance, 1e-9)) for part, chance in ((n_toxic, share), (n - n_toxic, 1 - share)))
    sure = ratio >= CONFIDENCE
    return ToxicityModel(model.words[sure], model.evidence[sure])


def _learn(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """The confirmed words and beginnings of all lengths."""
    found = [_confirmed(_count(texts, toxic, letters), texts, toxic, letters) for letters in LETTERS]
    words, evidence = np.concatenate([m.words for m in found]), np.concatenate([m.evidence for m in found])
    order = np.argsort(words)
    return ToxicityModel(words[order], evidence[order])


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Count the models on all texts and calibrate scores on a quarter that a first count leaves out.

    Both classes weigh the same in the calibration, however rare toxic texts are.
    """
    rest = np.arange(len(toxic)) % 4 == 3
    most = texts.filter(pa.array(~rest))
    model = _learn(most, toxic[~rest])
    x, y = _scale(np.concatenate([np.zeros(0), *map(model.measure, _parts(texts.filter(pa.array(rest))))])), toxic[rest].astype(float)
    design = np.stack([x, np.ones(len(x))], 1)
    share = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    weights = np.zeros(2)
    for _ in range(50):  # Newton steps; the small penalty keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -40, 40)))
        slope = design.T @ (share * (y - p)) - 0.05 * weights
        weights = weights + np.linalg.solve((design * (share * p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2), slope)
    model = _learn(texts, toxic)
    model.slope, model.base = float(weights[0]), float(weights[1])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = SAMPLE_ROWS) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``rows`` documents of each class, picked by checksum.

    Ids are picked first, from the labels alone, so only the sample's texts
    leave the scan. A document with both labels counts as toxic.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg((F.max(label) > 0).alias("is_toxic"))
    order = [F.xxhash64(F.col("key").cast("string")), "key"]
    picked = known.where("is_toxic").orderBy(*order).limit(rows).unionAll(known.where("not is_toxic").orderBy(*order).limit(rows))
    found = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(picked), "key")
    table = found.select("text", "is_toxic", F.xxhash64(F.col("key").cast("string")).alias("order")).toArrow().sort_by("order").combine_chunks()
    texts = table.column("text")
    return pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()), table.column("is_toxic").to_numpy().astype(bool)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``score``, from 0 (ordinary) to 1 (toxic).

    Null, empty and wordless texts count as evidence for neither class and get
    the calibration's base score. Repeated rows are scored alike, each once; an
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return measure_texts(docs, lambda column: [pa.array(shared.value.score(column))], "score double", key, text)


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Toxicity of every document by models that never saw the held-out third: ``doc_id, held_out, score, predicted``."""
    docs = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit(*labelled_sample(docs.where(~held_out), read(spark, folder, "labels").where(~held_out)))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
