"""Remove lines that repeat an earlier line up to a few edits.

Lines within ``EDITS`` edits are found by a segment-partition join. Every line
is cut into one more segment than edits are allowed, so at least one segment of
a similar line is untouched. Lines are posted under the hash of each segment,
together with the line's length, and probe the postings of all lengths in reach
with those substrings that such an alignment still allows. Lines that meet are
verified by a banded bit-parallel edit distance.

Lines of less than ``MIN_BYTES`` repeat an earlier one only if they equal it: two
edits would make different names, numbers and headings the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagedex.llm.frames import read, store
from pagedex.llm.links import comparison_blocks, connected_components
from pagedex.llm.tokens import LINE_BREAK, blocks, covered, mix, per_row, split_words, text_bytes

#: Edits are insertions, deletions and substitutions of characters.
EDITS = 2
#: Shorter lines must be equal to count as repeats.
MIN_BYTES = 24
#: A document that loses more than this share of its text is a copy with changes, and goes as a whole.
MAX_LOST = 0.8
#: Lines that a task verifies together.
BATCH_LINES = 20_000


def _long_lines(column: pa.Array):
    lines = split_words(column, LINE_BREAK)
    return lines, np.flatnonzero(lines.ends - lines.starts >= MIN_BYTES)


def _character_begins(data: np.ndarray) -> np.ndarray:
    """Where each character of UTF-8 ``data`` begins."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 ``data`` begins, and its bytes as one number."""
    begins = _character_begins(data)
    sizes = np.diff(np.append(begins, len(data)))
    values = data[begins].astype(np.uint32)
    for k in range(1, 4):
        more = np.flatnonzero(sizes > k)
        values[more] = values[more] << np.uint32(8) | data[begins[more] + k]
    return begins, values


def _segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and size of each of the ``edits + 1`` segments of lines of these lengths; later ones take the remainder."""
    parts = edits + 1
    short = length // parts
    long = length - short * parts
    return [(k * short + np.maximum(k - (parts - long), 0), short + (k >= parts - long)) for k in range(parts)]


def _probes(lines, which: np.ndarray, edits: int = EDITS) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which the lines are posted or look for others, and each line's mark.

    The mark is the line's hash with its last bit set for a posting. A line's
    own segments serve as postings and as probes for lines of its length.
    """
    begins = np.append(_character_begins(lines.data), len(lines.data))
    starts = np.searchsorted(begins, lines.starts[which])
    lengths = np.searchsorted(begins, lines.ends[which]) - starts
    marks = lines.hashes[which] & ~np.uint64(1)
    keys, owners = [], []
    for shorter in range(edits + 1):
        target = lengths - shorter
        for k, (at, size) in enumerate(_segments(target, edits)):
            # Edits before the segment shift it by at most k, edits after it by at most the rest.
            for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1):
                begin = at + shift
                fits = (begin >= 0) & (begin + size <= lengths)
                found = lines.byte_hashes(begins[(starts + begin)[fits]], begins[(starts + begin + size)[fits]])
                keys.append(mix(found + target[fits].astype(np.uint64) * np.uint64(edits + 1) + np.uint64(k)))
                owners.append(marks[fits] | np.uint64(shorter == 0 and shift == 0))
    return np.concatenate(keys), np.concatenate(owners)


def within_edits(data: np.ndarray, a: np.ndarray, a_size: np.ndarray, b: np.ndarray, b_size: np.ndarray, edits: int = EDITS) -> np.ndarray:
    """Which pairs of strings ``data[a:a+a_size]`` and ``data[b:b+b_size]`` are at most ``edits`` edits apart.

    All pairs advance together, one character of ``b`` at a time. For each number
    of edits, the bits of a word say which diagonals of the band around the
    main one are reached; only ``2 * edits + 1`` of them can matter.
    """
    close = np.abs(a_size - b_size) <= edits
    result = np.zeros(len(a), bool)
    alive = np.flatnonzero(close)
    band = np.uint64((1 << (2 * edits + 1)) - 1)
    one = np.uint64(1)
    reached = [np.full(len(alive), sum(1 << (edits + k) for k in range(d + 1)), np.uint64) for d in range(edits + 1)]
    step = 0
    while len(alive):
        done = b_size[alive] == step
        if done.any():
            final = (a_size - b_size + edits)[alive[done]].astype(np.uint64)
            result[alive[done]] = (reached[edits][done] >> final) & one > 0
        go = ~done & (reached[edits] > 0)
        if not go.all():
            alive, reached = alive[go], [r[go] for r in reached]
            if not len(alive):
                break
        character, same = data[b[alive] + step], np.zeros(len(alive), np.uint64)
        for diagonal in range(2 * edits + 1):
            at = step + diagonal - edits
            inside = (at >= 0) & (at < a_size[alive])
            same |= (inside & (data[np.where(inside, a[alive] + at, 0)] == character)).astype(np.uint64) << np.uint64(diagonal)
        before = reached
        reached = [before[0] & same]
        for d in range(1, edits + 1):
            # An edit replaces the character, skips it, or skips one of the other string.
            now = (before[d] & same) | before[d - 1] | (before[d - 1] >> one) | reached[d - 1]
            reached.append((now | reached[d - 1] << one) & band)
        step += 1
    return result


def _verify(block: np.ndarray, column: pa.Array) -> np.ndarray:
    """For each line the first one of its block that it is tied to; lines come sorted by block."""
    data, offsets = text_bytes(column)
    begins, data = _characters(data)
    offsets = np.searchsorted(begins, offsets)
    sizes = np.diff(offsets)
    first = np.searchsorted(block, block, "left")
    last = np.searchsorted(block, block, "right")
    ties = np.arange(len(block))
    for k in range(int((last - first).max(initial=1)) - 1):
        # The k-th line of every block at once against the later ones that aren't tied to it.
        pivots = np.unique(first[last - first > k + 1]) + k
        counts = last[pivots] - pivots - 1
        a = np.repeat(pivots, counts)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        apart = ties[a] != ties[b]
        a, b = a[apart], b[apart]
        close = within_edits(data, offsets[a], sizes[a], offsets[b], sizes[b])
        for x, y in zip(a[close].tolist(), b[close].tolist(), strict=True):
            low, high = sorted((ties[x], ties[y]))
            if low != high:
                own = ties[first[x] : last[x]]
                own[own == high] = low
    return ties


def _similar(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that tie together all lines within reach of each other."""

    def run(batches):
        waiting: list[pa.RecordBatch] = []

        def settle(rows: pa.RecordBatch) -> pa.RecordBatch:
            ties = _verify(rows.column(0).to_numpy(), rows.column(2))
            tied = ties != np.arange(len(ties))
            return pa.RecordBatch.from_arrays([rows.column(1).filter(pa.array(tied)), rows.column(1).take(pa.array(ties[tied]))], names=["a", "b"])

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BATCH_LINES:
                rows = pa.concat_batches(waiting)
                keys = rows.column(0).to_numpy()
                cut = int(np.searchsorted(keys, keys[-1], "left"))  # the last block may go on
                waiting = [rows.slice(cut)]
                if cut:
                    yield settle(rows.slice(0, cut))
        if waiting:
            yield settle(pa.concat_batches(waiting))

    rows = comparison_blocks(members).join(texts, "member").select("block", "member", "line")
    return rows.repartition("block").sortWithinPartitions("block", "member").mapInArrow(run, "a long, b long")


def find_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines that repeat an earlier one: ``key, removed``, the numbers of such lines among a document's non-empty lines.

    Similar lines form groups, and the first line of each group stays: the one
    in the document with the smallest key, and the uppermost in it. Documents
    without such lines or without a key have no row.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")).where("doc is not null")

    def places(batches):
        for block in blocks(batches):
            lines = split_words(block.column(1), LINE_BREAK)
            row = lines.rows()
            yield pa.RecordBatch.from_arrays([block.column(0).take(pa.array(row)), pa.array((np.arange(len(row)) - lines.first[row]).astype(np.int32)), pa.array((lines.hashes & ~np.uint64(1)).view(np.int64))], names=["doc", "at", "member"])

    def probes(batches):
        for block in blocks(batches):
            lines, which = _long_lines(block.column(1))
            which = which[np.unique(lines.hashes[which], return_index=True)[1]]
            keys, marks = _probes(lines, which)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(marks.view(np.int64))], names=["group", "mark"])

    def contents(batches):
        for block in blocks(batches):
            lines, which = _long_lines(block.column(1))
            which = which[np.unique(lines.hashes[which], return_index=True)[1]]
            keep = np.zeros(len(lines.hashes), bool)
            keep[which] = True
            chosen = covered(len(lines.data), lines.starts[keep], lines.ends[keep])
            offsets = np.concatenate(([0], np.cumsum((lines.ends - lines.starts)[keep])))
            text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(lines.data[chosen])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array((lines.hashes[keep] & ~np.uint64(1)).view(np.int64)), text], names=["member", "line"])

    together = Window.partitionBy("group")
    member = F.col("mark").bitwiseAND(F.lit(-2))
    met = source.mapInArrow(probes, "group long, mark long").withColumn("posted", F.max(F.col("mark").bitwiseAND(F.lit(1))).over(together))
    met = met.withColumn("others", F.min(member).over(together) != F.max(member).over(together)).where("posted = 1 and others")
    members = store(met.select("group", member.alias("member")).distinct())
    wanted = members.select("member").distinct()
    texts = source.mapInArrow(contents, "member long, line string").join(wanted, "member", "left_semi").dropDuplicates(["member"])
    ties = connected_components(_similar(members, texts))
    lines = store(source.mapInArrow(places, "doc long, at int, member long").join(ties, "member", "left").select("doc", "at", F.coalesce("component", "member").alias("kind")))
    heads = lines.groupBy("kind").agg(F.min(F.struct("doc", "at")).alias("head"), F.count("*").alias("n")).where("n > 1")
    again = lines.join(heads, "kind").where((F.col("doc") != F.col("head.doc")) | (F.col("at") != F.col("head.at")))
    return again.groupBy(F.col("doc").alias(key)).agg(F.sort_array(F.collect_set("at")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` without repeated lines, in the same columns.

    Documents that lose more than ``max_lost`` of their text are dropped; all
    other lines and documents stay as they are.
    """
    names, schema = docs.columns, docs.schema
    at = names.index(text)
    removed = find_repeated_lines(docs, key, text).select(F.col(key).alias("_document"), F.col("removed").alias("_removed"))

    def run(batches):
        for block in blocks(batches, text):
            column, gone = block.column(at), block.column(len(names))
            lines = split_words(column, LINE_BREAK, hashed=False)
            sizes = gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flags = np.zeros(len(lines.starts), bool)
            flags[np.repeat(lines.first[:-1], sizes) + gone.flatten().to_numpy()] = True
            length = lines.ends - lines.starts
            lost = per_row(flags * length, lines.first) / np.maximum(per_row(length, lines.first), 1)
            texts = column.to_pylist()
            for r in np.flatnonzero((lost > 0) & (lost <= max_lost)):
                texts[r] = b"\n".join(lines.text(k) for k in range(lines.first[r], lines.first[r + 1]) if not flags[k]).decode()
            arrays = [pa.array(texts, column.type) if k == at else block.column(k) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays(arrays, names=names).filter(pa.array(lost <= max_lost))

    joined = docs.join(removed, docs[key] == removed["_document"], "left").drop("_document")
    return joined.mapInArrow(run, schema)


def repeated_lines(spark, folder: str) -> DataFrame:
    """Every document with the lines that an earlier line repeats: ``doc_id, n_removed, removed``."""
    docs = read(spark, folder, "documents").select("doc_id")
    found = docs.join(find_repeated_lines(read(spark, folder, "documents")), "doc_id", "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return found.select("doc_id", F.size(removed).alias("n_removed"), removed.alias("removed"))
