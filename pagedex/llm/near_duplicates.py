"""Group documents that share most of their word shingles.

Each distinct set of shingles gets a MinHash signature. Documents are posted
under every coordinate of their signature together with its value, so similar
ones meet in many posting lists. As two documents only count as candidates when
they collide in ``MATCHES`` coordinates or more, each can skip its longest lists:
among its rarest coordinates (the prefix) such a pair still meets at least once.
Collisions are then counted over the whole signatures, and candidates above the
match threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagedex.llm.frames import measure_texts, read, store
from pagedex.llm.links import comparison_blocks, connected_components
from pagedex.llm.tokens import groups, mix, split_words

SHINGLE_WORDS = 5
#: Coordinates of a signature, and how many of them two candidates share at least. A pair
#: at 85 % similarity fails this with a probability below one in a million, one at 80 % below one in 50,000.
COORDINATES, MATCHES = 48, 24
SIMILARITY_PERCENT = 85


def _shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, one text after another, and each text's first."""
    words = split_words(column, lower=True)
    starts, hashes = words.windows(size)
    rows = np.searchsorted(words.first, starts, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    rows = np.concatenate((rows, short))
    hashes = np.concatenate((hashes, words.span_hashes(words.first[short], words.first[short + 1])))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def _signatures(column: pa.Array) -> list[pa.Array]:
    hashes, first = _shingles(column)
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    marks, values = np.zeros(len(sizes), np.uint64), np.zeros((len(full), COORDINATES), np.uint64)
    if len(full):
        marks[full] = np.add.reduceat(mix(hashes), first[full])
        factors = np.random.Generator(np.random.PCG64(48)).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for k, factor in enumerate(factors):
            x = hashes * factor
            x ^= x >> np.uint64(32)
            values[:, k] = np.minimum.reduceat(x * factor, first[full])
    offsets = np.concatenate(([0], np.cumsum((sizes > 0) * COORDINATES))).astype(np.int32)
    return [pa.array(sizes, pa.int64()), pa.array(marks.view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel().view(np.int64)))]


def _tied(n: int, alike: Callable[[int], np.ndarray]) -> np.ndarray:
    """The smallest position that each of ``n`` positions is tied to.

    ``alike(k)`` says which of the positions after ``k`` resemble it. It isn't
    asked when all of them are tied to ``k`` already.
    """
    ties = np.arange(n)
    for k in range(n - 1):
        later = ties[k + 1 :]
        if (later != ties[k]).any():
            found = np.unique(later[alike(k) & (later != ties[k])])
            if len(found):
                ties[np.isin(ties, found) | (ties == ties[k])] = min(ties[k], found[0])
    return ties


def _colliding(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Split comparison blocks into groups tied by pairs with at least ``MATCHES`` collisions: ``group, member``."""

    def run(batches):
        for group in groups(batches, "block"):
            values = group.column(2).flatten().to_numpy().reshape(-1, COORDINATES)
            roots = _tied(len(values), lambda k, values=values: (values[k + 1 :] == values[k]).sum(1) >= MATCHES)
            tied = np.bincount(roots, minlength=len(roots))[roots] > 1
            marks = mix(group.column(0).to_numpy().view(np.uint64) + roots.astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(marks[tied].view(np.int64)), group.column(1).filter(pa.array(tied))], names=["group", "member"])

    rows = comparison_blocks(members).join(signatures, "member").select("block", "member", "signature")
    return rows.repartition("block").sortWithinPartitions("block", "member").mapInArrow(run, "group long, member long")


def _confirmed(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that tie together all members with similar enough shingle sets."""

    def run(batches):
        for group in groups(batches, "block"):
            hashes, first = _shingles(group.column(2))
            sizes, n = np.diff(first), len(group)
            order = np.argsort(hashes, kind="stable")
            owners = np.repeat(np.arange(n), sizes)[order]
            values = hashes[order]
            begins, ends = np.searchsorted(values, hashes, "left"), np.searchsorted(values, hashes, "right")

            def alike(k: int, sizes=sizes, first=first, owners=owners, begins=begins, ends=ends, n=n) -> np.ndarray:
                a, counts = begins[first[k] : first[k + 1]], (ends - begins)[first[k] : first[k + 1]]
                at = np.repeat(a - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
                both = np.bincount(owners[at], minlength=n)
                return (100 * both >= percent * (sizes + sizes[k] - both))[k + 1 :]

            roots = _tied(n, alike)
            tied = roots != np.arange(n)
            yield pa.RecordBatch.from_arrays([group.column(1).filter(pa.array(tied)), group.column(1).take(pa.array(roots[tied]))], names=["a", "b"])

    rows = comparison_blocks(members).join(texts, "member").select("block", "member", "text")
    return rows.repartition("block").sortWithinPartitions("block", "member").mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: its key, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct runs of five words (A-Z in lower case,
    split at ASCII white space); shorter texts count as one run. Documents
    whose intersection is at least ``percent`` of their union are linked, and
    ``component_id`` is the smallest key that links lead to. The document with
    that key is kept. Texts without words are linked with nothing. Documents
    without a key are kept and in no component; rows that share a key count as
    one document when their sets are equal.

    Documents with equal sets go through the comparison once. Different texts
    that all resemble each other are compared in blocks of bounded size; only
    links that tie new members leave a block.
    """
    source = docs.select(F.col(key).cast("long").alias("member"), F.col(text).cast("string").alias("text"))
    sets = store(measure_texts(source, _signatures, "n_shingles long, mark long, signature array<long>", "member", "text"))
    alike = F.col("n_shingles"), F.col("mark")
    classes = store(sets.where("n_shingles > 0 and member is not null").groupBy(*alike).agg(F.min(F.struct("member", "signature")).alias("least")).select(*alike, "least.*"))
    postings = classes.select("member", F.posexplode("signature").alias("at", "value")).select("member", F.xxhash64("at", "value").alias("group"))
    lists = postings.groupBy("group").agg(F.count("*").alias("length")).where("length > 1")
    mine = Window.partitionBy("member")
    rank = F.row_number().over(mine.orderBy("length", "group")) + COORDINATES - F.count("*").over(mine)
    prefix = postings.join(lists, "group").withColumn("rank", rank).where(F.col("rank") <= COORDINATES - MATCHES + 1).select("group", "member")
    links = _confirmed(_colliding(prefix, classes.select("member", "signature")), source, percent)
    found = connected_components(links)
    joined = classes.select(*alike, F.col("member").alias("class")).join(found.withColumnRenamed("member", "class"), "class", "left")
    joined = joined.select(*alike, F.coalesce("component", "class").alias("component"))
    component = F.when(F.col("member").isNotNull(), F.coalesce("component", "member"))
    rows = sets.select("member", *alike).join(joined, ["n_shingles", "mark"], "left").select("member", "n_shingles", component.alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("member") == F.col("component_id"), F.lit(True))).withColumnRenamed("member", key)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The documents without those that a near-duplicate with a smaller key stands for, in the columns of ``docs``."""
    gone = group_near_duplicates(docs, key, text, percent).where("not kept").select(key).distinct()
    return docs.join(gone, key, "left_anti").select(docs.columns)


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id, kept``."""
    return group_near_duplicates(read(spark, folder, "documents"))
