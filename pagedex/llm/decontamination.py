"""Find and remove passages of benchmark items in training texts.

The items' words form a generalised suffix automaton: one state per class of
word sequences that end at the same places. Training words stream through it,
and the automaton always knows the longest sequence ending at the current word
that some item contains. A match of at least ``window`` words is a leak, as is
an item shorter than that when it occurs whole.

Words are runs of ASCII letters and digits and of any characters beyond ASCII,
with A-Z lower-cased, so punctuation and line breaks don't hide a passage.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagedex.llm.frames import read, store
from pagedex.llm.tokens import NOT_ALPHANUMERIC, blocks, covered, per_row, split_words

WINDOW = 10
#: Words of benchmark items in one automaton, which bounds what is broadcast at once.
AUTOMATON_WORDS = 250_000
#: A document with a larger share of leaked words is dropped whole.
MAX_COVERAGE = 0.5


class ItemAutomaton:
    """Suffix automaton over the word sequences of many items."""

    def __init__(self, items: Iterable[tuple[str | None, np.ndarray]], window: int = WINDOW):
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(words) for _, words in coded)])
        #: By state: the items' names for the sequence of each stated length that ends there.
        self.ends: dict[int, dict[int, set[str]]] = {}
        for name, words in coded:
            size = min(window, len(words))
            for _, state, length in self._walk(words):
                if length >= size:
                    names = self.ends.setdefault(self._suffix(state, size), {}).setdefault(size, set())
                    if name is not None:
                        names.add(name)
        #: By state: the nearest state on the way to the root, itself included, where a window ends.
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.ends else self.nearest[self.link[state]] if state else -1

    def _extend(self, last: int, word: int) -> int:
        """Append a word after state ``last``; sequences of earlier items are shared."""
        step, link, length = self.next, self.link, self.length
        if (known := step[last].get(word)) is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last != -1 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last != -1:
            known = step[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the sequences of ``known`` that are no longer than one word beyond ``last`` a state of their own."""
        step, link = self.next, self.link
        part = len(step)
        step.append(dict(step[known]))
        link.append(link[known])
        self.length.append(self.length[last] + 1)
        link[known] = part
        while last != -1 and step[last].get(word) == known:
            step[last][word] = part
            last = link[last]
        return part

    def _suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of ``state``."""
        while state and self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _walk(self, words: Iterable[int]):
        """Position, state and longest matching length after each word."""
        step, link, length = self.next, self.link, self.length
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if word in step[state]:
                state = step[state][word]
                matched += 1
            yield at, state, matched

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[set[str]]]:
        """Which words of a block of texts lie in a window, and the items found in each text."""
        found: list[set[str]] = [set() for _ in first[1:]]
        starts, ends = [], []
        if len(self.vocabulary) and len(hashes):
            codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[codes] == hashes
            # A match can't cross an unknown word or the end of a text, so only long enough runs of known words are walked.
            fresh = np.zeros(len(hashes) + 1, bool)
            fresh[first] = True
            begins = np.flatnonzero(known & (fresh[:-1] | ~np.concatenate(([False], known[:-1]))))
            stops = np.flatnonzero(known & (fresh[1:] | ~np.concatenate((known[1:], [False])))) + 1
            long = stops - begins >= self.shortest
            rows = np.searchsorted(first, begins[long], "right") - 1
            for begin, stop, row in zip(begins[long].tolist(), stops[long].tolist(), rows.tolist(), strict=True):
                for at, state, matched in self._walk(codes[begin:stop].tolist()):
                    state = self.nearest[state]
                    while state > 0:
                        for size, names in self.ends[state].items():
                            if size <= matched:
                                starts.append(begin + at + 1 - size)
                                ends.append(begin + at + 1)
                                found[row] |= names
                        state = self.nearest[self.link[state]]
        return covered(len(hashes), np.array(starts, np.int64), np.array(ends, np.int64)), found


def item_automata(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW, size: int = AUTOMATON_WORDS):
    """Automata over all benchmark items, each with about ``size`` words; the items stream to the driver."""
    rows, words = [], 0
    for name, content in benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).toLocalIterator():
        rows.append((name, split_words(pa.array([content], pa.string()), NOT_ALPHANUMERIC, lower=True).hashes))
        words += len(rows[-1][1])
        if words >= size:
            yield ItemAutomaton(rows, window)
            rows, words = [], 0
    if rows:
        yield ItemAutomaton(rows, window)


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _mark_spans(hit: np.ndarray, first: np.ndarray, spans: pa.Array) -> None:
    """Mark the words in each text's ``spans`` too."""
    for start, own in zip(first[:-1].tolist(), spans.to_pylist(), strict=True):
        for span in own:
            hit[start + span["start"] : start + span["end"]] = True


def _spans(hit: np.ndarray, first: np.ndarray) -> pa.Array:
    """The runs of marked words in each text."""
    texts = [hit[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.array([[{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _runs(flags)), strict=True)] if flags.any() else [] for flags in texts], _ARROW_SPANS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Passages of each document that benchmark items contain.

    Returns, for each row of ``docs``: its key, ``n_words``, ``spans`` (the
    leaked word positions as ``start, end`` pairs that neither touch nor
    overlap) and ``items`` (the ids of the items they are from, as sorted
    strings). Null and empty texts have no words; items without words match
    nothing; an item without an id counts in ``spans`` only.

    The benchmark is handled in blocks of bounded size. Documents pass once
    through each, without a shuffle.
    """
    found = docs.select(F.col(key), F.col(text).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for n, automaton in enumerate(item_automata(benchmark, item, item_text, window)):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def run(batches, shared=shared):
            for block in blocks(batches):
                words = split_words(block.column(1), NOT_ALPHANUMERIC, lower=True)
                hit, items = shared.value.find(words.hashes, words.first)
                _mark_spans(hit, words.first, block.column(3))
                items = [sorted(new.union(known)) for new, known in zip(items, block.column(4).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), block.column(1), pa.array(words.counts, pa.int64()), _spans(hit, words.first), pa.array(items, pa.list_(pa.string()))],
                    names=block.schema.names,
                )

        found = (store(found) if n else found).mapInArrow(run, found.schema)
    return found.drop("text")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with leaked passages cut out of the texts, in the same columns.

    Documents of which benchmark passages cover more than ``max_coverage`` of
    the words are dropped; all others stay, with everything around the
    passages unchanged. Null texts stay null. The passages of all items are
    found in the whole texts before any is cut.
    """
    at, last = docs.columns.index(text), len(docs.columns)

    def step(shared, cut: bool):
        def run(batches):
            for block in blocks(batches, text):
                column = block.column(at)
                words = split_words(column, NOT_ALPHANUMERIC, lower=True)
                hit, _ = shared.value.find(words.hashes, words.first)
                _mark_spans(hit, words.first, block.column(last))
                if not cut:
                    yield block.set_column(last, block.schema.field(last).with_type(_ARROW_SPANS), _spans(hit, words.first))
                    continue
                share = per_row(hit, words.first) / np.maximum(words.counts, 1)
                texts = column.to_pylist()
                for r in np.flatnonzero((share > 0) & (share <= max_coverage)):
                    low, high = words.first[r], words.first[r + 1]
                    raw, kept, done = texts[r].encode(), [], 0
                    base = int(words.offsets[r])
                    for a, b in zip(*_runs(hit[low:high]), strict=True):
                        kept.append(raw[done : words.starts[low + a] - base])
                        done = words.ends[low + b - 1] - base
                    texts[r] = b"".join([*kept, raw[done:]]).decode()
                arrays = [pa.array(texts, column.type) if k == at else block.column(k) for k in range(last)]
                yield pa.RecordBatch.from_arrays(arrays, names=block.schema.names[:last]).filter(pa.array(share <= max_coverage))

        return run

    marked, shared = docs.select("*", F.array().cast(_SPANS).alias("_leaks")), None
    for automaton in item_automata(benchmark, item, item_text, window):
        if shared is not None:
            marked = store(marked.mapInArrow(step(shared, cut=False), marked.schema))
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
    # The last automaton's pass also cuts, so that no text passes through Python twice for it.
    return docs if shared is None else marked.mapInArrow(step(shared, cut=True), docs.schema)


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """How much of each document is from benchmark items: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans``."""
    found = find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans"
    )
