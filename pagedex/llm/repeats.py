"""Remove passages that already stand in an earlier document.

Documents are parsed relative to everything before them, as in relative
Lempel-Ziv compression: a factor is a stretch of words that the reference, all
earlier text, contains. The reference is indexed by phrases whose ends the words
themselves determine, so equal passages are cut alike wherever they stand. A
phrase that is in the index extends the current factor as a whole. Only where a
factor begins or ends inside a phrase is the text looked up window by window.
Factors of at least a window's length are duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagedex.llm.frames import read, store
from pagedex.llm.tokens import Words, blocks, covered, per_row, split_words

WINDOW = 20
#: Words in the anchors that mark phrases; several make chance matches rare.
ANCHOR = 6


def _anchors(words: Words, starts: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The smallest hash among the runs of ``anchor`` words inside each window."""
    n, width = len(words.hashes), window - anchor + 1
    at = np.arange(n - anchor + 1)
    least = words.span_hashes(at, at + anchor)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[: len(least) - size], least[size:])
        size *= 2
    return np.minimum(least[starts], least[starts + width - size])


def _phrases(words: Words, keys: np.ndarray, window: int, anchor: int) -> list[np.ndarray]:
    """Rows of ``text, start, count, anchor, phrase``: runs of windows that share an anchor.

    Windows that the same block of texts already holds earlier come as runs of
    their own with phrase 0; they are duplicates whatever else exists.
    """
    starts, hashes = words.windows(window)
    rows = np.searchsorted(words.first, starts, "right") - 1
    place = starts - words.first[rows]
    order = np.lexsort((place, keys[rows], hashes))
    same = np.concatenate(([False], hashes[order][1:] == hashes[order][:-1]))[: len(order)]
    head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    known = np.zeros(len(starts), bool)
    known[order] = same & ((keys[rows[order]] != keys[rows[head]]) | (place[order] != place[head]))
    anchors = _anchors(words, starts, window, anchor) if len(starts) else hashes
    anchors = np.where(known, np.uint64(0), anchors)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    begins = starts[first]
    phrases = np.where(known[first], np.uint64(0), words.span_hashes(begins, begins + counts + window - 1) | np.uint64(1))
    # Known duplicates need no partner, so they are spread evenly instead of by anchor.
    spread = np.where(known[first], hashes[first] ^ keys[rows[first]].astype(np.uint64), anchors[first])
    return [rows[first], place[first], counts, spread.view(np.int64), phrases.view(np.int64)]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_removed`` and ``text``, the words that stay.

    Each word inside a window of ``window`` words that also starts earlier, in
    a document with a smaller key or further up in the same one, is removed.
    Windows are compared as they stand in the input. Words are split at ASCII
    white space and joined by single spaces. Null and empty texts have no
    words. Documents without a key stay whole and count for no other; rows
    that share a key count as the same document.

    Only phrases leave the scan, about one for each eight words; a passage
    repeated many times inside one task is settled there. Texts are shuffled
    once, by key.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))

    def phrases(batches):
        for block in blocks(batches):
            words = split_words(block.column(1))
            keys = block.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            row, *rest = _phrases(words, keys, window, ANCHOR)
            yield pa.RecordBatch.from_arrays([pa.array(keys[row]), *(pa.array(x, kind) for x, kind in zip(rest, (pa.int32(), pa.int32(), pa.int64(), pa.int64()), strict=True))], names=["doc", "start", "count", "anchor", "phrase"])

    found = source.where("doc is not null").mapInArrow(phrases, "doc long, start int, count int, anchor long, phrase long")
    alike = Window.partitionBy("anchor")
    shared = found.withColumn("n", F.count("*").over(alike)).where("n > 1 or phrase = 0")
    shared = shared.withColumn("mixed", F.min("phrase").over(alike) != F.max("phrase").over(alike))
    shared = shared.withColumn("later", (F.rank().over(Window.partitionBy("anchor", "phrase").orderBy("doc", "start")) > 1) | (F.col("phrase") == 0))
    runs = store(shared.where("later or mixed").select("doc", "start", "count", "later"))
    by_doc = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "later")).alias("runs"))
    joined = source.join(by_doc, "doc", "left")

    def unsettled(batches):
        """Windows of first phrases whose anchor also stands in other phrases."""
        for block in blocks(batches):
            row, start, count, later = _flat(block.column(2))
            if later.all():
                continue
            words = split_words(block.column(1))
            row, start, count = row[~later], start[~later], count[~later]
            place = np.repeat(start - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
            row = np.repeat(row, count)
            at = words.first[row] + place
            yield pa.RecordBatch.from_arrays([block.column(0).take(pa.array(row)), pa.array(place, pa.int32()), pa.array(words.span_hashes(at, at + window).view(np.int64))], names=["doc", "start", "hash"])

    single = joined.mapInArrow(unsettled, "doc long, start int, hash long")
    again = single.withColumn("place", F.rank().over(Window.partitionBy("hash").orderBy("doc", "start"))).where("place > 1")
    singles = again.groupBy("doc").agg(F.collect_list(F.struct("start", F.lit(1).alias("count"), F.lit(True).alias("later"))).alias("singles"))

    def cut(batches):
        for block in blocks(batches):
            words = split_words(block.column(1))
            flat = [_flat(block.column(k)) for k in (2, 3)]
            row, start, count, later = (np.concatenate(x) for x in zip(*flat, strict=True))
            begin = words.first[row[later]] + start[later]
            gone = covered(len(words.hashes), begin, begin + count[later] + window - 1)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(words.counts, pa.int64()), pa.array(per_row(gone, words.first), pa.int64()), words.joined(~gone)], names=["doc", "n_words", "n_removed", "text"])

    kept = joined.join(singles, "doc", "left").mapInArrow(cut, "doc long, n_words long, n_removed long, text string")
    return kept.withColumnRenamed("doc", key)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, count and flag of every run in a column of lists."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten()
    start, count, later = (values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    return np.repeat(np.arange(len(column)), sizes), start.astype(np.int64), count.astype(np.int64), later.astype(bool)


def repeated_passages(spark, folder: str) -> DataFrame:
    """How much of each document already stands earlier: ``doc_id, n_words, n_removed, kept_sha256``."""
    found = remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
