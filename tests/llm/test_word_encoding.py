import hashlib

import pytest
from tokenizers import Tokenizer

from pagedex.llm import word_encoding
from tests.llm.rows import ODD_TEXTS, documents, sentences

TEXTS = [
    *sentences(5, 50, 300, 5, 200), *ODD_TEXTS, "It's  WE'LL\t12345 <|endoftext|> naïve 中文字 \r\n x  ", "a<|startoftext|>b <|ENDOFTEXT|>", "'s 'stop \"'s é Å İstanbul ΣΑΣ",
    "no break wide　space\u0085next\x1cline", "½ ² ٣ ①", "long words " * 3000, "y" * 20000,
]


@pytest.mark.parametrize("size", [0, 20, 500_000])
def test_ids_and_decoded_texts_equal_the_library(spark, size):
    """Whatever part of the words the table holds."""
    definition = word_encoding.load_definition(word_encoding.default_tokenizer())
    tokenizer = Tokenizer.from_file(word_encoding.default_tokenizer())
    docs = documents(spark, TEXTS)
    assert word_encoding.word_table(docs, definition, size=size).count() <= size
    rows = word_encoding.decode_documents(word_encoding.encode_documents(docs, definition, size=size), definition).collect()
    assert sorted(rows) == sorted(word_encoding.encode_documents(docs, definition, size=size, decoded=True).collect())
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        want = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want, TEXTS[r.doc_id]
        assert r.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_odd_ids_and_empty_tables(spark):
    definition = word_encoding.load_definition(word_encoding.default_tokenizer())
    rows = spark.createDataFrame([(1, [320, -5, 10**6, 49407]), (2, None), (3, []), (4, [None])], "decoded int, ids array<int>").coalesce(1)
    tokenizer = Tokenizer.from_file(word_encoding.default_tokenizer())
    assert [r.decoded for r in word_encoding.decode_documents(rows, definition).collect()] == [tokenizer.decode([320, 49407], skip_special_tokens=False), "", "", ""]
    assert word_encoding.encode_documents(documents(spark, ["a"]).limit(0), definition).count() == 0


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space"):
        word_encoding.load_definition(word_encoding.default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k"))


def test_digests(spark, tmp_path):
    documents(spark, ["one two", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in word_encoding.encoded_documents(spark, str(tmp_path)).collect()}
    ids = Tokenizer.from_file(word_encoding.default_tokenizer()).encode("one two", add_special_tokens=False).ids
    assert (rows[0].n_tokens, rows[0].ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
    assert rows[1].ids_sha256 == rows[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
