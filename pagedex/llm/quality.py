"""Clean documents line by line, then reject those that lose too much.

Every line is judged by itself for missing punctuation, navigation,
boilerplate, stray symbols, shouting and stuttering. Lines that fail are
removed, and a document stays if enough of its text does.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagedex.llm.frames import measure_texts, read
from pagedex.llm.tokens import LINE_BREAK, Words, blocks, covered, mix, per_row, repeats, split_words

#: A document is rejected when lines with more than this share of its characters fail.
MAX_LOST = 0.4
MIN_WORDS = 20
WINDOW = 8
#: Largest share of words in repeated windows, in percent.
MAX_REPEATED = 30

SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|>"
#: Phrases of page furniture; a line that has one and few words around it fails.
BOILERPLATE = re.compile(
    rb"all rights reserved|privacy policy|cookie policy|uses cookies|terms of (?:use|service)|click here|read more|sign (?:up|in)\b|log ?in\b|subscribe (?:to|now)|enable javascript|share this|skip to content|back to top"
)
BOILERPLATE_WORDS = 25


def _is_in(data: np.ndarray, members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table[data]


@dataclass
class Judgement:
    """What a block of texts holds, by text, and its lines with those that failed."""

    words: Words
    lines: Words
    failed: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    lost: np.ndarray

    @property
    def base_failed(self) -> np.ndarray:
        n = self.words.counts
        return (n < MIN_WORDS) | (100 * self.n_repeat_words > MAX_REPEATED * n)

    @property
    def kept(self) -> np.ndarray:
        return ~self.base_failed & (self.lost <= MAX_LOST)


def _failed_lines(words: Words, lines: Words) -> tuple[np.ndarray, np.ndarray]:
    """Which lines break a rule, and which have no word at all."""
    data = words.data
    first = np.append(np.searchsorted(words.starts, lines.starts), len(words.starts))
    first[:-1] = np.minimum(first[:-1], first[-1])
    last = np.searchsorted(words.starts, lines.ends)

    def in_line(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[lines.ends] - sums[lines.starts]

    n = last - first[:-1]
    upper, lower = in_line((data >= 65) & (data <= 90)), in_line((data >= 97) & (data <= 122))
    symbols, separators = in_line(_is_in(data, SYMBOLS)), in_line(_is_in(data, SEPARATORS))
    same = np.concatenate(([False], words.hashes[1:] == words.hashes[:-1]))
    stutters = np.concatenate(([0], np.cumsum(same)))
    stuttered = stutters[last] - stutters[first[:-1]]
    # Sentence marks end a line in any script; short lines without one are headings, buttons and list items.
    closed = in_line(_is_in(data, b".!?:;") | (data >= 0xE2)) > 0
    failed = (10 * symbols > n) & (symbols >= 3)
    failed |= (separators >= 3) & (4 * separators >= n)
    failed |= (upper >= 20) & (upper > 2 * lower)
    failed |= (n >= 6) & (3 * stuttered > n)
    failed |= ~closed & (n < 5)
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()
    for found in BOILERPLATE.finditer(lowered):
        line = np.searchsorted(lines.starts, found.start(), "right") - 1
        failed[line] |= n[line] < BOILERPLATE_WORDS
    return failed & (n > 0), n == 0


def judge(column: pa.Array) -> Judgement:
    """Measure whole texts; null counts as empty."""
    words, lines = split_words(column), split_words(column, LINE_BREAK)
    failed, blank = _failed_lines(words, lines)
    rows = mix(np.arange(len(column), dtype=np.uint64))
    again, _ = repeats(lines.hashes ^ rows[lines.rows()])
    starts, windows = words.windows(WINDOW)
    _, shared = repeats(windows ^ rows[np.searchsorted(words.first, starts, "right") - 1])
    repeated = covered(len(words.hashes), starts[shared], starts[shared] + WINDOW)
    characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    sizes, line_sizes = characters[words.ends] - characters[words.starts], characters[lines.ends] - characters[lines.starts]
    total = per_row(line_sizes, lines.first)
    return Judgement(
        words, lines, failed, per_row(sizes, words.first), per_row(_is_in(words.data, SYMBOLS), words.offsets), per_row(again & ~blank, lines.first),
        per_row(repeated, words.first), per_row(line_sizes * failed, lines.first) / np.maximum(total, 1),
    )


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts behind the verdict on each document, and the verdict ``kept``."""

    def measure(column):
        j = judge(column)
        counts = (j.words.counts, j.word_chars, j.n_symbols, j.n_dup_lines, j.n_repeat_words, per_row(j.failed, j.lines.first))
        return [*(pa.array(x, pa.int64()) for x in counts), pa.array(j.lost), pa.array(j.base_failed), pa.array(j.kept)]

    return measure_texts(docs, measure, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_failed_lines long, lost_share double, base_failed boolean, kept boolean", key, text)


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that stay, without the lines that failed, in the columns of ``docs``."""
    at = docs.columns.index(text)

    def run(batches):
        for block in blocks(batches, text):
            j = judge(block.column(at))
            texts = block.column(at).to_pylist()
            for r in np.flatnonzero(j.kept & (j.lost > 0)):
                own = range(j.lines.first[r], j.lines.first[r + 1])
                texts[r] = b"\n".join(j.lines.text(k) for k in own if not j.failed[k]).decode()
            yield block.set_column(at, block.schema.field(at), pa.array(texts, block.column(at).type)).filter(pa.array(j.kept))

    return docs.mapInArrow(run, docs.schema)


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Quality counts of every document and whether it stays: ``doc_id, n_words, ..., base_failed, kept, n_failed_lines, lost_share``."""
    found = judge_documents(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.col("n_failed_lines"), F.col("lost_share"))
