import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortflow.llm.packing import CAPACITY, cuts, pack
from tests.llm.rows import ODD_TEXTS, make

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ODD_TEXTS | {
    12: "see <|endoftext|> here<|startoftext|>x", 13: "<|EndOfText|> is no token", 14: "y" * 40 + " " + "y" * 40,
} | {
    20 + i: f"It's the {i}-th text, WE'LL cut it here now é ́x \x1c \x85 'S ΑΣ İ ② x²é!'s " * (7 * i) for i in range(40)
}


def test_every_token_lies_in_one_piece_and_sequences_are_gapless(spark):
    docs = make(spark, TEXTS).repartition(3)
    rows = pack(docs, PATH).collect()
    model = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(TEXTS)
    for i, text in TEXTS.items():
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= CAPACITY
    total = sum(r.length for r in rows)
    assert len(sequences) * CAPACITY - total < 0.03 * total + 3 * CAPACITY  # one open sequence for each partition


@pytest.mark.parametrize("length", [0, 1, 5, 127, 128, 129, 683, 1024, 1025, 2047, 2048, 2049, 10_000])
def test_cuts_add_up_and_fill_their_class(length):
    pieces = cuts(length)
    assert sum(pieces) == length and len(pieces) <= length // CAPACITY + 8
    assert all(CAPACITY - n * (CAPACITY // n) < CAPACITY / 16 for n in pieces)


def test_empty_table(spark):
    assert pack(make(spark, {1: "x"}).limit(0), PATH).count() == 0
