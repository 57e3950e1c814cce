"""Mine hard negatives: rows of another label that are close to an anchor, yet clearly farther than its positives.

Every vector is stored with its norm and its angles to a few reference
directions, ordered so that neighbours lie in similar directions. By the
triangle inequality for angles, the angle between an anchor and a vector is at
least the difference and at most the sum of their angles to any reference. For
a window of neighbouring rows this gives an interval of cosines, and times the
norms an interval of scores, widened by more than any rounding. Only windows
whose interval reaches into the wanted range of scores are scored, in exact
integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagedex.llm.frames import store

REFERENCES = 16
WINDOW_ROWS = 256
#: Anchors that are searched for at once, which bounds what is broadcast.
ANCHORS = 8000
#: Found pairs that a task holds before it drops those that can't be among the best.
PENDING_PAIRS = 500_000
#: Added to each bound as a share of the largest possible score; angles err by less than a millionth of that.
SLACK = 1e-6

_LONG = np.iinfo(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of number lists as rows of one width; shorter lists end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    found = np.zeros((len(lengths), width))
    found[np.arange(width) < lengths[:, None]] = values
    return found


def integer_scores(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of vectors of whole numbers, exact as long as they fit in 64 bits, and cut to that range."""
    width = min(rows.shape[1], others.shape[1])
    rows, others = rows[:, :width], others[:, :width]
    largest = np.abs(rows).max(initial=0) * np.abs(others).max(initial=0) * width
    if 2**53 <= largest < 2**63:
        return rows.astype(np.int64) @ others.astype(np.int64).T
    scores = rows @ others.T
    if largest >= 2**63:
        return np.where(scores >= 2.0**63, _LONG.max, np.clip(scores, -(2.0**63), 2.0**63 - 1024).astype(np.int64))
    return scores.astype(np.int64)


def _angles(rows: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between rows and references of length one; a row without a direction is at a right angle to all."""
    width = min(rows.shape[1], references.shape[1])
    cosines = (rows / np.where(norms > 0, norms, 1)[:, None])[:, :width] @ references[:, :width].T
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(angles: np.ndarray, norms: np.ndarray, window_angles: np.ndarray, window_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score between each anchor and any row of a window."""
    least, most = window_angles.min(0), window_angles.max(0)
    nearest = np.maximum(angles - most, least - angles).max(1, initial=0)
    farthest = np.minimum(angles + most, 2 * np.pi - angles - least).min(1, initial=np.pi)
    ends = np.array([window_norms.min(), window_norms.max()])
    slack = SLACK * norms * ends[1] + 1
    lowest, highest = (norms * np.cos(x) for x in (farthest, nearest))
    return np.minimum(lowest * ends[0], lowest * ends[1]) - slack, np.maximum(highest * ends[0], highest * ends[1]) + slack


class BestPairs:
    """The ``size`` best rows of each group seen so far: highest scores first, ties by smaller key."""

    def __init__(self, groups: int, size: int):
        self.size = size
        #: Rows that score less than this can't be among the best of their group any more.
        self.least = np.full(groups, _LONG.min)
        self.parts: list[np.ndarray] = []
        self.pending = 0

    def add(self, groups: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        if len(groups):
            self.parts.append(np.stack((groups, keys, scores)))
            self.pending += len(groups)
            if self.pending > PENDING_PAIRS:
                self.trim()

    def trim(self) -> np.ndarray:
        """The best pairs as rows of groups, keys and scores."""
        pairs = np.concatenate([np.zeros((3, 0), np.int64), *self.parts], 1)
        pairs = pairs[:, np.lexsort((pairs[1], ~pairs[2], pairs[0]))]
        firsts = np.searchsorted(pairs[0], pairs[0])
        rank = np.arange(len(firsts)) - firsts
        last = rank == self.size - 1
        self.least[pairs[0, last]] = pairs[2, last]
        pairs = pairs[:, rank < self.size]
        self.parts, self.pending = [pairs], 0
        return pairs


def vector_index(vectors: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "embedding", scale: float = 256) -> DataFrame:
    """Vectors in whole numbers with norms and angles, stored in the order of their directions: ``key, label, vector, norm, angles``.

    Components become ``floor(scale * x)``. Rows with a null key or label, a
    null vector, or a null or non-finite component are left out. Of rows with
    the same key the one with the smallest label and vector stays. The
    reference directions are those of :data:`REFERENCES` rows picked by checksum.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: scale * x.cast("double"))
    rows = (
        vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & sound)
        .groupBy(F.col(key).cast("long").alias("key"))
        .agg(F.min(F.struct(F.col(label).cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
        .select("key", "row.*")
    )
    picked = rows.where(F.exists("vector", lambda x: F.floor(x) != 0)).orderBy(F.xxhash64("key"), "key").limit(REFERENCES).select("vector").toArrow()
    references = np.floor(_matrix(picked.column(0).combine_chunks())) if picked.num_rows else np.zeros((0, 0))
    references /= np.linalg.norm(references, axis=1)[:, None] if len(references) else 1

    def measure(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.floor(_matrix(batch.column(2)))
            norms = np.linalg.norm(values, axis=1)
            angles = _angles(values, norms, references)
            nearest = angles.argmin(1) if len(references) else np.zeros(len(values), np.int64)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64())) if x.shape[1] else pa.array([[]] * len(x), pa.list_(pa.float64())) for x in (values, angles)]
            columns = [batch.column(0), batch.column(1), lists[0], pa.array(norms), lists[1], pa.array(nearest), pa.array(angles.min(1, initial=np.pi))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "label", "vector", "norm", "angles", "nearest", "angle"])

    measured = store(rows.mapInArrow(measure, "key long, label long, vector array<double>, norm double, angles array<double>, nearest long, angle double"))
    order = ["nearest", "angle", "key"]
    return store(measured.repartitionByRange(*order).sortWithinPartitions(*order).drop("nearest", "angle"))


def _windows(batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys, labels, vectors, norms and angles of neighbouring rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, WINDOW_ROWS):
            part = batch.slice(at, WINDOW_ROWS)
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2)), part.column(3).to_numpy(), _matrix(part.column(4))


def _ranked(pairs: DataFrame, groups: list[str], size: int) -> DataFrame:
    """The best pairs of all tasks together."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "key")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _nearest_positives(index: DataFrame, anchors: tuple[np.ndarray, ...], size: int) -> DataFrame:
    """Of each anchor's own label, the other rows with the highest scores: ``anchor_id, key, score, rank``."""
    shared = index.sparkSession.sparkContext.broadcast(anchors)

    def run(batches):
        keys, labels, vectors, norms, angles = shared.value
        best = BestPairs(len(keys), size)
        for row_keys, row_labels, rows, row_norms, row_angles in _windows(batches):
            _, highest = score_bounds(angles, norms, row_angles, row_norms)
            near = np.flatnonzero((highest >= best.least) & np.isin(labels, row_labels))
            scores = integer_scores(vectors[near], rows)
            wanted = (labels[near, None] == row_labels) & (keys[near, None] != row_keys) & (scores >= best.least[near, None])
            a, r = np.nonzero(wanted)
            best.add(near[a], row_keys[r], scores[a, r])
        anchor, key, score = best.trim()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[anchor], key, score)], names=["anchor_id", "key", "score"])

    return _ranked(index.mapInArrow(run, "anchor_id long, key long, score long"), ["anchor_id"], size)


def _negatives(index: DataFrame, anchors: tuple[np.ndarray, ...], positives: pa.Table, size: int, share: tuple[int, int]) -> DataFrame:
    """For each anchor and positive, the best rows of other labels whose score is a fitting share of the positive's."""
    anchor, positive, score, rank = (positives.column(k).to_numpy() for k in range(4))
    at = np.argsort(anchors[0])
    at = at[np.searchsorted(anchors[0], anchor, sorter=at)]
    slots = int(rank.max(initial=0))
    # By anchor and place of the positive; an impossible range where there is no such positive.
    low, high = np.full((len(anchors[0]), slots), _LONG.max), np.full((len(anchors[0]), slots), _LONG.min)
    low[at, rank - 1] = [-(-share[0] * s // 100) for s in score.tolist()]
    high[at, rank - 1] = [share[1] * s // 100 for s in score.tolist()]
    ids, positive_scores = np.zeros_like(low), np.zeros_like(low)
    ids[at, rank - 1], positive_scores[at, rank - 1] = positive, score
    shared = index.sparkSession.sparkContext.broadcast((*anchors, low, high, ids, positive_scores))

    def run(batches):
        keys, labels, vectors, norms, angles, low, high, ids, positive_scores = shared.value
        best = BestPairs(low.size, size)
        for row_keys, row_labels, rows, row_norms, row_angles in _windows(batches):
            lowest, highest = score_bounds(angles, norms, row_angles, row_norms)
            least = np.maximum(low, best.least.reshape(low.shape))
            near = np.flatnonzero(((highest[:, None] >= least) & (lowest[:, None] <= high) & (least <= high)).any(1))
            scores = integer_scores(vectors[near], rows)
            other = labels[near, None] != row_labels
            for slot in range(low.shape[1]):
                a, r = np.nonzero(other & (scores >= least[near, slot, None]) & (scores <= high[near, slot, None]))
                best.add(near[a] * low.shape[1] + slot, row_keys[r], scores[a, r])
        group, key, score = best.trim()
        anchor = group // max(1, low.shape[1])
        columns = (keys[anchor], ids.ravel()[group], positive_scores.ravel()[group], key, score)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor_id", "positive_id", "positive_score", "key", "score"])

    found = index.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, key long, score long")
    return _ranked(found, ["anchor_id", "positive_id"], size).select(
        "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: float = 256,
) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` (a condition on ``key``) picks.

    A score is the inner product of two vectors in whole numbers
    (:func:`vector_index`, which also says which rows take no part). An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each of them come the ``negatives`` rows of other
    labels with the highest scores among those between ``share`` percent of
    the positive's score. Ties go to the smaller key. Anchors without
    positives, and positives without negatives, give no rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Keys and labels are whole numbers; vectors of other
    lengths count as filled up with zeros.

    Anchors go through the index in blocks of bounded size, each past all rows
    in two passes; tasks keep only the best pairs they have seen.
    """
    index = vector_index(vectors, key, label, vector, scale)
    chosen = index.withColumnRenamed("key", key).where(anchors).withColumnRenamed(key, "key")
    blocks = chosen.count() // ANCHORS + 1
    found = []
    for block in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toArrow().combine_chunks()
        columns = [own.column(k).combine_chunks() for k in range(5)]
        arrays = tuple(_matrix(c) if pa.types.is_list(c.type) else c.to_numpy() for c in columns)
        near = _nearest_positives(index, arrays, positives).select("anchor_id", "key", "score", "rank").toArrow()
        found.append(_negatives(index, arrays, near, negatives, share))
        if blocks > 1:
            found[-1] = store(found[-1])
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
