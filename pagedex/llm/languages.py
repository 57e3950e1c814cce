"""Identify languages with interpolated Kneser-Ney character models.

Each language has a character model of its own; a text is in the language whose
model needs the fewest bits per character for it. All models share one table
per n-gram size: hashes in ascending order, with a column of log-probabilities
for each language, so one binary search serves them all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagedex.llm.frames import in_fold, measure_texts, read
from pagedex.llm.tokens import blocks, mix

ORDER = 4
DISCOUNT = 0.75
#: Labelled documents of each language that the models are fitted on.
SAMPLE_ROWS = 400
#: The prediction for texts that are null or have no letter.
UNKNOWN = "und"
#: Languages beyond this many are a sign of a wrong label column.
MAX_LANGUAGES = 500
#: Probability of a character that no language has shown.
UNSEEN = 1e-7


def _characters(column: pa.Array, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of each text's words in lower case, and where each text begins.

    Words are runs of letters with one space after each; ``pad`` spaces lead a
    text, so no n-gram reaches into the text before it.
    """
    lowered = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")), r"[^\pL\pM]+", " ")
    texts = [" " * pad + x + " " if (x := t.strip()) else " " * pad for t in lowered.to_pylist()]
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.cumsum([0, *map(len, texts)])


def _grams(data: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` characters up to each of the positions ``ends``."""
    code = np.full(len(ends), size, np.uint64)
    for back in range(size - 1, -1, -1):
        code = code * np.uint64(0x1FFFFF) + data[ends - back]
    return mix(code)


def _scored(first: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all characters but the padding, and the text of each."""
    counts = np.diff(first) - pad
    rows = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(rows)) + pad * (rows + 1), rows


@dataclass
class LanguageModels:
    """Sorted n-gram hashes and their log-probabilities, by n-gram size.

    ``backoff`` has the log-weight that a context, an n-gram of one size less,
    gives to the shorter model.
    """

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    #: Highest bits per character that texts of each language reach, beyond which a text is in none.
    limits: np.ndarray | None = None

    def bits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each model, and the number of characters scored."""
        pad = len(self.grams) - 1
        data, first = _characters(column, pad)
        waiting, rows = _scored(first, pad)
        counts = np.bincount(rows, minlength=len(column))
        sums = np.zeros((len(column), len(self.languages)))

        def add(rows: np.ndarray, table: np.ndarray, at: np.ndarray) -> None:
            for k in range(len(self.languages)):
                sums[:, k] += np.bincount(rows, table[at, k], len(column))

        for size in range(len(self.grams), 0, -1):
            found, at = _find(self.grams[size - 1], _grams(data, waiting, size))
            add(rows[found], self.logs[size - 1], at[found])
            waiting, rows = waiting[~found], rows[~found]
            if size > 1:
                known, at = _find(self.contexts[size - 1], _grams(data, waiting - 1, size - 1))
                add(rows[known], self.backoff[size - 1], at[known])
        sums += np.bincount(rows, minlength=len(column))[:, None] * np.log(UNSEEN)
        return -sums / np.maximum(counts, 1)[:, None] / np.log(2), counts

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The closest language of each text, the confidence in it, and whether the text is in none.

        Texts without a letter are ``und``, with confidence 0.
        """
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column)), np.ones(len(column), bool)
        bits, counts = self.bits(column)
        best = bits.argmin(1)
        lead = np.minimum(counts, 200)[:, None] * (bits - bits.min(1, keepdims=True)) * np.log(2)
        score = 1 / np.exp(-lead).sum(1)
        written = np.asarray(pc.match_substring_regex(pc.fill_null(column, ""), r"\pL"))
        rejected = ~written
        if self.limits is not None:
            rejected |= bits.min(1) > self.limits[best] + 8 / np.sqrt(np.maximum(counts, 1))
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), written.tolist(), strict=True)], np.where(written, score, 0.0), rejected


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def _interpolate(samples: list[pa.Array], order: int) -> tuple[list, list, list, list]:
    """Kneser-Ney tables of every language over the union of their n-grams."""
    texts = [(data, _scored(first, order - 1)[0]) for data, first in (_characters(t, order - 1) for t in samples)]
    grams, logs, contexts, backoff = [], [], [], []
    shorter_grams, shorter_chance = np.zeros(0, np.uint64), np.zeros((0, len(samples)))
    for size in range(1, order + 1):
        seen = []
        for data, ends in texts:
            if size < order:  # below the top, an n-gram counts once for each character seen before it
                ends = ends[np.unique(_grams(data, ends, size + 1), return_index=True)[1]]
            seen.append((_grams(data, ends, size), _grams(data, ends - 1, size - 1), _grams(data, ends, size - 1)))
        union, index = np.unique(np.concatenate([g for g, _, _ in seen]), return_index=True)
        known, group = np.unique(np.concatenate([c for _, c, _ in seen])[index], return_inverse=True)
        shorter = np.searchsorted(shorter_grams, np.concatenate([s for _, _, s in seen])[index])
        chance, weight = np.zeros((len(union), len(samples))), np.ones((len(known), len(samples)))
        for k, (gram, _, _) in enumerate(seen):
            counts = np.bincount(np.searchsorted(union, gram), minlength=len(union))
            total = np.maximum(np.bincount(group, counts, len(known)), 1)
            types = np.bincount(group, counts > 0, len(known))
            weight[:, k] = np.where(types > 0, DISCOUNT * types / total, 1.0)
            base = shorter_chance[shorter, k] if size > 1 else 1 / (len(union) + 1)
            chance[:, k] = np.maximum(counts - DISCOUNT, 0) / total[group] + weight[group, k] * base
        shorter_grams, shorter_chance = union, chance
        grams.append(union)
        logs.append(np.log(chance))
        contexts.append(known)
        backoff.append(np.log(weight))
    return grams, logs, contexts, backoff


def fit(samples: dict[str, pa.Array], order: int = ORDER) -> LanguageModels:
    """Fit a model for each language on three quarters of its texts; the rest set the limits for rejection."""
    languages = sorted(samples)
    if not languages:
        return LanguageModels([])
    rest = {k: np.arange(len(samples[k])) % 4 == 3 for k in languages}
    model = LanguageModels(languages, *_interpolate([samples[k].filter(pa.array(~rest[k])) for k in languages], order))
    limits = []
    for n, k in enumerate(languages):
        bits, counts = model.bits(samples[k].filter(pa.array(rest[k] if rest[k].any() else ~rest[k])))
        own = bits[counts > 20, n]
        limits.append(max(own.max() * 1.25, 4.0) if len(own) else 12.0)
    model.limits = np.array(limits)
    return model


def labelled_sample(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", rows: int = SAMPLE_ROWS) -> dict[str, pa.Array]:
    """Texts of at most ``rows`` documents of each language, picked by checksum.

    Ids are picked first, so only the sample's texts leave the scan.
    """
    languages = [r[0] for r in docs.where(F.col(label).isNotNull()).select(label).distinct().limit(MAX_LANGUAGES + 1).collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.xxhash64(F.col(key).cast("string")).alias("order"), F.col(text).cast("string").alias("text")
    )
    # Tasks cut each language to its first rows before the shuffle, so a frequent one is no burden.
    first = F.row_number().over(Window.partitionBy("label").orderBy("order", "key"))
    picked = labelled.select("key", "label", "order").withColumn("n", first).where(F.col("n") <= rows).select("key", "label").distinct()
    table = labelled.join(F.broadcast(picked), ["key", "label"], "left_semi").select("label", "order", "text").toArrow().sort_by([("label", "ascending"), ("order", "ascending")])
    labels, column = table.column("label"), table.column("text").cast(pa.large_string())
    return {language: pa.concat_arrays(column.filter(pc.equal(labels, language)).chunks) for language in labels.unique().to_pylist()}


def identify_languages(docs: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``lang_pred``, ``score`` and ``rejected``.

    Null texts and texts without a letter are ``und`` with score 0. These and
    texts unlike all languages are ``rejected``; the latter still get the
    closest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(column):
        languages, scores, rejected = shared.value.predict(column)
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected)]

    return measure_texts(docs, measure, "lang_pred string, score double, rejected boolean", key, text)


def keep_identified(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """The documents in a known language, in the columns of ``docs``; those with null texts or no letter go, repeated rows stay."""
    at, shared = docs.columns.index(text), docs.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        for block in blocks(batches, text):
            _, _, rejected = shared.value.predict(block.column(at))
            yield block.filter(pa.array(~rejected))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document by models that never saw the held-out quarter: ``doc_id, held_out, lang_pred, score, rejected``."""
    docs = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    found = identify_languages(docs, fit(labelled_sample(docs.where(~held_out))))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
