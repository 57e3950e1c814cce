"""Encode texts with a word-level BPE tokenizer by way of a table of distinct words, and decode them again.

Such a tokenizer drops white space and never merges across it, so a text's ids
are those of its words, one word after another. Running the merges is what
costs time. So the words of all texts are counted first, each frequent word is
encoded once, and its ids are joined back to every position where it stands.
Decoding joins each id to its piece of the vocabulary.

The joined table has a fixed size bound, however large the corpus is. Words
outside it are rare; those are encoded where they occur, once per block of texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagedex.llm.frames import read, store
from pagedex.llm.tokens import blocks

#: Rows of the joined word table at most, and bytes of a word in it.
TABLE_WORDS, WORD_BYTES = 500_000, 48
#: Text bytes, and token ids, that a task looks at together.
BLOCK_BYTES, BLOCK_IDS = 8 << 20, 4 << 20
WORDS_AT_ONCE = 5000
#: Classes of word frequency for each doubling of the count.
CLASSES = 4

_TOKENS = pa.list_(pa.int32())


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def load_definition(path: str) -> str:
    """The text of a tokenizer's JSON file; an error if its words can't be encoded and decoded one by one."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = _tokenizer(definition)
    apart = [x for word in ("some", "words") for x in tokenizer.encode(word, add_special_tokens=False).ids]
    if tokenizer.decoder is not None or tokenizer.encode(" some \n words", add_special_tokens=False).ids != apart:
        raise ValueError(f"{path} isn't a word-level tokenizer: white space changes its ids, or its pieces aren't plain words")
    return definition


def _encode_words(definition: str, words: pa.Array) -> pa.ListArray:
    """Ids of each word. The library returns far more than ids, so few words at a time are in its hands."""
    tokenizer = _tokenizer(definition)
    parts = [pa.array([x.ids for x in tokenizer.encode_batch(words.slice(at, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)], _TOKENS) for at in range(0, len(words), WORDS_AT_ONCE)]
    return pa.concat_arrays([pa.array([], _TOKENS), *parts])


def _words(texts: pa.Array) -> pa.ListArray:
    """Words of each text, between ASCII white space; null has none. Texts that begin or end with white space get empty words."""
    return pc.ascii_split_whitespace(texts.fill_null("") if texts.null_count else texts)


def word_table(docs: DataFrame, definition: str, text: str = "text", size: int = TABLE_WORDS) -> DataFrame:
    """The most frequent words of all texts with their token ids: ``word, n, ids``, ``size`` rows at most.

    Words are counted within tasks before they are shuffled. The table takes
    whole classes of frequency, from the most frequent words down, as long as
    they fit. Words of more than :data:`WORD_BYTES` bytes are left out.
    """

    def count(batches):
        for block in blocks(batches, size=BLOCK_BYTES):
            words = _words(block.column(0)).flatten().dictionary_encode()
            short = pc.less_equal(pc.binary_length(words.dictionary), WORD_BYTES)
            times = pa.array(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)), pa.int64())
            yield pa.RecordBatch.from_arrays([words.dictionary, times], names=["word", "n"]).filter(short)

    def encode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _encode_words(definition, batch.column(0))], names=["word", "n", "ids"])

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = store(counted.where("word <> ''"))
    frequency = F.floor(CLASSES * F.log2("n"))
    fit, least = 0, np.inf
    for row in counted.groupBy(frequency.alias("class")).count().orderBy(F.desc("class")).collect():  # a few hundred classes at most
        fit += row["count"]
        if fit > size:
            break
        least = row["class"]
    return counted.where(frequency >= float(least)).mapInArrow(encode, "word string, n long, ids array<int>")


def _encoder(docs: DataFrame, definition: str, text: str, size: int):
    """A step that turns batches of ``key, text`` into batches of ``key, ids``."""
    table = word_table(docs, definition, text, size).select("word", "ids").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([pa.concat_arrays([pa.array([], kind), *table.column(k).chunks]) for k, kind in enumerate((pa.string(), _TOKENS))])

    def run(batches):
        known, known_ids = shared.value
        for block in blocks(batches, size=BLOCK_BYTES):
            words = _words(block.column(1))
            coded = words.flatten().dictionary_encode()
            at = pc.index_in(coded.dictionary, value_set=known)
            # The ids of the block's distinct words: those from the table first, then the rare ones.
            ids = pa.concat_arrays([known_ids.take(at.drop_null()), _encode_words(definition, coded.dictionary.filter(at.is_null()))])
            rare = at.is_null().to_numpy(zero_copy_only=False)
            place = np.where(rare, len(rare) - rare.sum() + np.cumsum(rare) - 1, np.cumsum(~rare) - 1)
            tokens = ids.take(pa.array(place[coded.indices.to_numpy()]))
            yield pa.RecordBatch.from_arrays([block.column(0), pa.ListArray.from_arrays(tokens.offsets.take(words.offsets), tokens.flatten())], names=[block.schema.names[0], "ids"])

    return run


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with about :data:`BLOCK_IDS` ids, at least a row each."""
    ends = np.cumsum(pc.list_value_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_IDS, "right")))
        yield batch.slice(at, to - at)
        at = to


def _decoder(definition: str, at: int):
    """A step that adds ``decoded`` to batches whose column ``at`` holds ids."""
    tokenizer = _tokenizer(definition)
    pieces = pa.array([tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())], pa.string())

    def run(batches):
        for batch in batches:
            for part in _slices(batch, at):
                lists = part.column(at).fill_null([]) if part.column(at).null_count else part.column(at)
                flat = lists.flatten()
                inside = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces)))
                found = pieces.take(pc.if_else(inside, flat, pa.scalar(None, flat.type)))
                offsets = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
                if found.null_count:
                    kept = np.concatenate(([0], np.cumsum(found.is_valid().to_numpy(zero_copy_only=False))))
                    offsets, found = kept[offsets], found.drop_null()
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, joined], names=[*part.schema.names, "decoded"])

    return run


def encode_documents(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", size: int = TABLE_WORDS, decoded: bool = False) -> DataFrame:
    """Token ids of each whole text: ``key, ids``, without special tokens but for those that stand in the text.

    Null, empty and blank texts have no ids. Every row of ``docs`` gives one
    row, repeated keys too. ``definition`` comes from :func:`load_definition`.
    ``decoded`` adds what :func:`decode_documents` makes of the ids, in the same
    pass.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    encode, fields = _encoder(docs, definition, text, size), "ids array<int>"
    run = encode
    if decoded:
        decode, fields = _decoder(definition, 1), "ids array<int>, decoded string"

        def run(batches):
            return decode(encode(batches))

    return rows.mapInArrow(run, T.StructType([rows.schema[0], *T.StructType.fromDDL(fields).fields]))


def decode_documents(encoded: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the vocabulary's pieces for its ``ids``, with a space between them.

    Special tokens are kept. Ids that the vocabulary lacks are left out, and no
    ids, or null, give an empty text. A column called ``decoded`` is replaced.
    """
    rows = encoded.drop("decoded")
    return rows.mapInArrow(_decoder(definition, rows.columns.index(ids)), T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark, folder: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    definition = load_definition(default_tokenizer())
    return encode_documents(read(spark, folder, "documents"), definition, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
