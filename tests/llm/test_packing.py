import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pagedex.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, sentences

TEXTS = [*sentences(11, 60, 300, 5, 900), *ODD_TEXTS, "it's  we'll\t12345 <|endoftext|> naïve 中文字 \r\n\r\n x  ", "long words " * 4000, " " * 1_500_000 + "x"]


def test_pieces_round_trip_and_sequences_have_no_gaps(spark):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.packed_tokens(documents(spark, TEXTS), packing.default_tokenizer()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == want
        assert [r.start for r in own] == list(range(0, len(want), packing.SEQUENCE_TOKENS))
        for r in own:
            assert (r.length, r.doc_tokens, r.ids_crc32) == (len(r.ids), len(want), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE_TOKENS


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_a_search_over_all_open_sequences(seed):
    lengths = -np.sort(-np.random.default_rng(seed).integers(1, 101, 300))
    sequences, offsets = packing.best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for length, sequence, offset in zip(lengths.tolist(), sequences.tolist(), offsets.tolist(), strict=True):
        fits = [r for r in room if r >= length]
        if fits:
            assert 100 - offset == room[sequence] == min(fits)
        else:
            assert (sequence, offset) == (len(room), 0)
            room.append(100)
        room[sequence] -= length


def test_empty_table(spark):
    pieces = packing.token_pieces(documents(spark, ["a"]).limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.pack(pieces).count() == 0
