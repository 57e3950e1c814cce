"""Vectorised words and rolling hashes over columns of UTF-8 text.

Everything here works on the raw bytes of an Arrow string column at once, so a
task spends nanoseconds per character and holds one batch. UTF-8 never uses
ASCII bytes inside other characters, so splitting at ASCII separators and
lower-casing A-Z byte by byte is exact for any text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Text bytes a task looks at together; rows are never cut, so one longer text makes one larger block.
BLOCK_BYTES = 2 << 20

WHITE_SPACE = bytes([*range(9, 14), 32])
#: Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
LINE_BREAK = b"\n"

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.steps = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def get(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            for k, step in enumerate(self.steps):
                table = np.full(size, np.uint64(step), np.uint64)
                table[0] = 1
                self.tables[k] = np.multiply.accumulate(table)
        return self.tables


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WORD_BASE)


def _rolling_sums(values: np.ndarray, powers: _Powers) -> np.ndarray:
    """Sums from which the hash of any span of ``values`` follows."""
    up, _ = powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    _, down = powers.get(len(sums))
    found = sums[ends]
    found -= sums[starts]
    found *= down[starts]
    return mix(found ^ (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``data`` holds the texts' bytes one after another; word ``i`` is
    ``data[starts[i]:ends[i]]`` with the 64-bit hash ``hashes[i]``, and text
    ``r``, which begins at ``offsets[r]``, owns the words ``first[r]`` to
    ``first[r + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @cached_property
    def _byte_sums(self) -> np.ndarray:
        return _rolling_sums(_BYTE_VALUES[self.data], _byte_powers)

    @cached_property
    def _word_sums(self) -> np.ndarray:
        return _rolling_sums(self.hashes, _word_powers)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word is from."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()

    def joined(self, keep: np.ndarray) -> pa.Array:
        """The words of each text that ``keep`` marks, with one space between them."""
        rows = self.rows()[keep]
        starts, ends = self.starts[keep], self.ends[keep]
        follows = np.concatenate((rows[1:] == rows[:-1], [False]))[: len(rows)]  # a byte that is in no word follows such a word
        chosen = covered(len(self.data), starts, ends + follows)
        data = self.data.copy()
        data[ends[follows]] = 32
        sizes = per_row(chosen, self.offsets)
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[chosen])).cast(pa.string())

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes ``data[starts[i]:ends[i]]``."""
        return _span_hashes(self._byte_sums, starts, ends, _byte_powers)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the runs of ``size`` words inside one text, and the runs' hashes."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        limit = np.repeat(self.first[1:], self.counts)
        starts = np.flatnonzero(np.arange(n) + size <= limit)
        return starts, self.span_hashes(starts, starts + size)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences ``starts[i]:ends[i]``, equal for equal words wherever they stand."""
        return _span_hashes(self._word_sums, starts, ends, _word_powers)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False, hashed: bool = True) -> Words:
    """Words of each text: the longest runs of bytes that are not ``separators``."""
    data, offsets = text_bytes(column)
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    # One more separator after each text keeps words of neighbouring rows apart.
    inside = ~apart[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    words = Words(data, starts, ends, np.zeros(0, np.uint64), np.searchsorted(starts, offsets), offsets)
    if hashed:
        words.hashes = words.byte_hashes(starts, ends)
    return words


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one stands earlier, and whether any other equal one exists."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans ``starts[i]:ends[i]``."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over the slices ``first[r]:first[r + 1]``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def groups(batches, key: str):
    """Split Arrow batches that are sorted by ``key`` into one batch per value, also where a value spans several."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if rest and rest[0].column(key)[0].as_py() != keys[0]:
            yield pa.concat_batches(rest)
            rest = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if rest and a:
                yield pa.concat_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
    if rest:
        yield pa.concat_batches(rest)


def blocks(batches, column: str = "text", size: int = BLOCK_BYTES):
    """Cut Arrow batches into slices with about ``size`` bytes of text, at least a row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
