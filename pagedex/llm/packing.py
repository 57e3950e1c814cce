"""Pack tokenised documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full windows; what is left
of each is placed by best-fit decreasing: pieces come longest first, and a
segment tree over the room left in open sequences finds the tightest one that
still holds the piece.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagedex.llm.frames import read, store
from pagedex.llm.tokens import blocks

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Pieces that one task packs together. More pieces leave less padding, with less to gain the more there are.
GROUP_PIECES = 20_000

#: How a byte-level BPE vocabulary cuts text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def byte_level_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A fast function from a text to the ids of a byte-level BPE tokenizer, given the text of its JSON file."""
    import tiktoken
    from tokenizers import Tokenizer

    model = json.loads(definition)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    of = _byte_characters()
    ranks = {bytes(of[c] for c in token): n for token, n in model["model"]["vocab"].items() if token not in special}
    fast, exact = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special), Tokenizer.from_str(definition)

    def encode(content: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(content, allowed_special="all")
        except ValueError:  # runs of about a million spaces are too long for the split pattern
            return np.array(exact.encode(content, add_special_tokens=False).ids, np.uint32)

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Cut each document's tokens into pieces of at most ``size``: ``key, start, length, ids_crc32, doc_tokens, ids``.

    A document is its text's ids followed by ``end``; null and empty texts are
    the end token alone. All pieces but a document's last are full.
    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on the
    driver; it has a fixed size and is sent to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema[0], *T._parse_datatype_string("start long, length long, ids_crc32 long, doc_tokens long, ids array<int>").fields])

    def run(batches):
        encode = byte_level_encoder(definition.value)
        for block in blocks(batches):
            row, start, length, crc, total, pieces = [], [], [], [], [], []
            for r, content in enumerate(block.column(1).to_pylist()):
                ids = np.append(encode(content or ""), end).astype("<u4")
                for at in range(0, len(ids), size):
                    piece = ids[at : at + size]
                    row.append(r)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes()))
                    total.append(len(ids))
                    pieces.append(piece)
            offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([block.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total)), ids], names=schema.names)

    return rows.mapInArrow(run, schema)


class OpenSequences:
    """A segment tree that counts open sequences by the room left in them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces given longest first; returns the sequence and the offset of each."""
    tree, opened = OpenSequences(size), 0
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k, length in enumerate(lengths.tolist()):
        found = tree.take(length)
        if found is None:
            found = opened, size
            opened += 1
        sequence, room = found
        sequences[k], offsets[k] = sequence, size - room
        if room > length:
            tree.add(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, key: str = "doc_id", size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every row of ``pieces`` (``key, start, length, ...``) its ``sequence_id`` and ``offset``.

    Pieces are dealt by checksum into groups of about ``group_pieces``, each
    packed by one task, so no task grows with the corpus. Offsets of a
    sequence begin at 0 and have no gaps. Repeated rows are packed once each.
    """
    groups = pieces.count() // group_pieces + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "start"), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, *T._parse_datatype_string("sequence_id long, offset long").fields])

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", key, "start"], ascending=[False, True, True], kind="stable")
        sequences, offsets = best_fit_decreasing(group["length"].to_numpy(), size)
        return group.assign(sequence_id=sequences * groups + group["_group"].to_numpy(), offset=offsets)[schema.names]

    return dealt.groupBy("_group").applyInPandas(run, schema)


def packed_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every piece of every document, with its place in a sequence.

    Pieces are placed by their lengths alone; their ids join the result afterwards.
    """
    pieces = store(token_pieces(docs, tokenizer, key, text).withColumn("piece", F.monotonically_increasing_id()))
    return pieces.select("piece", "ids").join(pack(pieces.drop("ids"), key), "piece").drop("piece")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    return pack(store(token_pieces(read(spark, folder, "documents"), default_tokenizer()).drop("ids")))
