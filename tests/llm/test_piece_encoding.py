import hashlib
import os
import random

from sentencepiece import SentencePieceProcessor

from cohortflow.llm.piece_encoding import PieceEncoder, encode, round_trip
from tests.llm.rows import ODD_TEXTS, make

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts():
    rnd = random.Random(2)
    parts = ["e", "t", "in", "the", "er", " ", "  ", "\n", "\t", "▁", "é", "ß", "中", "\U0001f600", "A", "1", "00", "'", ".", "ing", "\x00", "�"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randrange(80))) for _ in range(3000)]


def test_ids_equal_the_library():
    model, own = SentencePieceProcessor(model_file=PATH), PieceEncoder(PATH)
    for text in [*random_texts(), *(t or "" for t in ODD_TEXTS.values()), " ", " a", "a ", "aaaaaaaaaaaaaaaa" * 50]:
        want = model.encode(text, add_eos=True)
        assert own.encode(text) == want, repr(text)


def test_tables(spark):
    model = SentencePieceProcessor(model_file=PATH)
    docs = make(spark, ODD_TEXTS)
    ids = {r.doc_id: r.ids for r in encode(docs, PATH).collect()}
    assert ids == {i: model.encode(t or "", add_eos=True) for i, t in ODD_TEXTS.items()}
    for r in round_trip(docs, PATH).collect():
        text = model.decode(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest() and r.n_tokens == len(ids[r.doc_id])
    assert encode(docs.limit(0), PATH).count() == 0
