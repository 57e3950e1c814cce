"""Audit how text filters interact: what each removes depends on what ran before it.

A document fails some set of filters, its failure mask. Per part of the corpus
the masks and their counts form a decision diagram with one filter per level.
Along the path on which every filter passes, the diagram tells what each filter
removes and keeps when the filters run in the order of the levels. Swapping two
neighbouring levels changes the order by one step, and a chain of such swaps
visits every order without going back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagedex.llm.frames import read, store

#: What the nodes of a diagram count.
WEIGHTS = ("documents", "good", "toxic")

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"


class FailureDiagram:
    """Decision diagram over failure masks whose nodes carry summed weights.

    A node is ``(weight, passed, failed)``: the diagrams of the documents that
    pass and fail the filter of its level, or None where there are none. Equal
    nodes are one object.
    """

    def __init__(self, masks: Mapping[int, tuple[int, ...]], filters: int):
        """``masks`` gives the weight of each failure mask; bit ``k`` stands for filter ``k``, at level ``k`` to begin with."""
        self._nodes: dict[tuple, tuple] = {}
        self.size = max((len(w) for w in masks.values()), default=1)
        self.order = list(range(filters))
        self.root = self._build(masks, 0)

    def _build(self, masks: Mapping[int, tuple[int, ...]], level: int) -> tuple | None:
        if not masks:
            return None
        if level == len(self.order):
            return self._shared((next(iter(masks.values())), None, None))
        passed, failed = ({m: w for m, w in masks.items() if m >> level & 1 == fails} for fails in (0, 1))
        return self._join(self._build(passed, level + 1), self._build(failed, level + 1))

    def _shared(self, node: tuple) -> tuple:
        return self._nodes.setdefault(node, node)

    def _join(self, passed: tuple | None, failed: tuple | None) -> tuple | None:
        if passed is None and failed is None:
            return None
        return self._shared((tuple(a + b for a, b in zip(self.weight(passed), self.weight(failed), strict=True)), passed, failed))

    def weight(self, node: tuple | None) -> tuple[int, ...]:
        return node[0] if node else (0,) * self.size

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the level below it."""
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]
        self.root = self._swapped(self.root, level)

    def _swapped(self, node: tuple | None, level: int) -> tuple | None:
        if node is None:
            return None
        _, passed, failed = node
        if level:
            return self._join(self._swapped(passed, level - 1), self._swapped(failed, level - 1))
        _, both, second = passed or (None, None, None)
        _, first, neither = failed or (None, None, None)
        return self._join(self._join(both, first), self._join(second, neither))

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Along the path on which all filters pass: each level's filter, and the weights that it removes and keeps."""
        node = self.root
        for name in self.order:
            _, passed, failed = node or (None, None, None)
            yield name, self.weight(failed), self.weight(passed)
            node = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after another, so that ``n`` levels go through all their orders."""
    if n < 2:
        return
    rest = neighbour_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1)
        if (level := next(rest, None)) is None:
            return
        yield level + 1
        yield from range(n - 1)
        if (level := next(rest, None)) is None:
            return
        yield level


def filter_steps(counts: DataFrame, filters: Sequence[str], part: str = "part") -> DataFrame:
    """What each filter does at each step of every order of ``filters``.

    ``counts`` has a row per ``part`` and failure mask (``mask``, bit ``k`` set
    where filter ``k`` fails) with the counts :data:`WEIGHTS`. A part thus has
    at most two to the power of the number of filters rows, and its diagram is
    built in one task however many documents it has. The orders of n filters
    are n! rows times n, so few filters at a time should be audited.

    Returns per part, ``filter_order`` (the filters' names joined) and ``step``
    (from 1): ``filter``, and in documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` (fail the filter but were removed earlier),
    ``unique_fails`` (fail this filter alone), ``good_lost`` and ``toxic_lost``
    (of those removed), and ``shapley``, what the filter removes in all orders
    together. A null part is a part of its own; an empty table gives no rows.
    """
    names = tuple(filters)

    def audit(rows: pa.Table) -> pa.Table:
        weights = zip(*(rows.column(w).to_pylist() for w in WEIGHTS), strict=True)
        diagram = FailureDiagram(dict(zip(rows.column("mask").to_pylist(), weights, strict=True)), len(names))
        steps = []
        for level in (None, *neighbour_swaps(len(names))):
            if level is not None:
                diagram.swap(level)
            order = "".join(names[k] for k in diagram.order)
            steps += [(order, n, k, removed, kept) for n, (k, removed, kept) in enumerate(diagram.steps(), 1)]
        fails = {k: removed[0] for _, n, k, removed, _ in steps if n == 1}
        alone = {k: removed[0] for _, n, k, removed, _ in steps if n == len(names)}
        total = dict.fromkeys(fails, 0)
        for _, _, k, removed, _ in steps:
            total[k] += removed[0]
        found = [
            (order, n, names[k], kept[0], removed[0], fails[k] - removed[0], alone[k], removed[1], removed[2], total[k])
            for order, n, k, removed, kept in steps
        ]
        columns = [pa.array(x) for x in zip(*found, strict=True)]
        columns[1] = columns[1].cast(pa.int32())
        return pa.Table.from_arrays([pa.repeat(rows.column(part)[0], len(found)), *columns], names=schema.fieldNames())

    fields = "filter_order string, step int, filter string, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    schema = T.StructType([counts.schema[part], *T.StructType.fromDDL(fields).fields])
    return counts.groupBy(part).applyInArrow(audit, schema)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text: A too few words, B repetitive, C many capitals, D symbols. Words end at ASCII white space."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> tuple[DataFrame, list[str]]:
    """Failure masks of all documents, counted per part, and the filters' names in the order of the masks' bits.

    The filters are those of :func:`text_failures` and E, which fails every
    document whose text a document with a smaller key has too. Null texts count
    as empty, null parts as the part with the empty name; a document without a
    key comes after all others. ``labels`` marks good (``quality`` 1) and toxic
    (``toxic`` 1) documents; those it lacks count as neither.

    Copies of a text share everything but their part and labels. So all of them
    are counted as failing E first, and then the first copy of each text is
    moved: no task ever holds the copies of a text together.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    failures = text_failures(body)
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures.values())), F.lit(0))
    measured = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(body, 256)).alias("same"))
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    measured = store(measured.join(marks, "key", "left").fillna(0, ["good", "toxic"]))

    kind = ["part", "mask", "good", "toxic"]
    firsts = measured.groupBy("same").agg(F.min_by(F.struct(*kind), F.struct(F.isnull("key"), "key")).alias("first")).select("first.*")
    repeated = 1 << len(failures)
    moved = measured.select("part", (F.col("mask") + repeated).alias("mask"), "good", "toxic", F.lit(1).alias("n")).unionByName(
        firsts.select("part", F.explode(F.array(F.struct("mask", F.lit(1).alias("n")), F.struct((F.col("mask") + repeated).alias("mask"), F.lit(-1).alias("n")))).alias("change"), "good", "toxic").select("part", "change.*", "good", "toxic")
    )
    counts = moved.groupBy("part", "mask").agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    return counts.where("documents > 0"), [*failures, "E"]


def filter_interactions(spark, folder: str) -> DataFrame:
    """Every order of the five filters, step by step, for each source of the documents."""
    return filter_steps(*failure_counts(read(spark, folder, "documents"), read(spark, folder, "labels")))
