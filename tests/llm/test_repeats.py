import random

from cohortflow.llm.repeats import without_repeats
from tests.llm.rows import ODD_TEXTS, make


def brute_force(texts, length):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = b"\x01" * length
            seen.add(data[p:p + length])
        out[i] = bytes(b for b, g in zip(data, gone) if not g), sum(gone)
    return out


def texts_with_copies():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randrange(1, 8)))
    shared = [" ".join(word() for _ in range(40)) for _ in range(4)]
    out = {}
    for i in range(80):
        parts = [rnd.choice(shared)[rnd.randrange(60):] if rnd.random() < 0.5 else " ".join(word() for _ in range(25)) for _ in range(rnd.randrange(1, 6))]
        out[100 + i] = " ".join(parts)
    out |= {200: out[110], 201: out[110] + "!", 202: "ab" * 300, 203: "x" + "ab" * 200, 204: "a" * 99, 205: "a" * 100, 206: "a" * 101}
    return out


def test_removed_bytes_match_brute_force(spark):
    texts = texts_with_copies() | ODD_TEXTS
    docs = make(spark, texts).repartition(5)
    for length in (100, 37):
        want = brute_force(texts, length)
        got = without_repeats(docs, length).collect()
        assert len(got) == len(texts)
        for r in got:
            assert (bytes(r.kept), sum(s.end - s.start for s in r.removed)) == want[r.doc_id], (length, r.doc_id)
            assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_empty_table_and_odd_rows(spark):
    docs = make(spark, {1: "x" * 40 + "y" * 100, 2: None})
    assert without_repeats(docs.limit(0)).count() == 0
    assert {bytes(r.kept) for r in without_repeats(docs.unionByName(docs)).collect()} == {b"", b"x" * 40 + b"y" * 100}
    nameless = spark.createDataFrame([(None, "z" * 300, 1)] * 2, "doc_id bigint, text string, kept int")
    assert [len(r.kept) for r in without_repeats(nameless).collect()] == [300, 300]


def test_different_texts_under_one_id_are_told_apart(spark):
    rnd = random.Random(6)
    shared, a, b = ("".join(rnd.choice("abcdefgh ") for _ in range(150)) for _ in range(3))
    rows = [(1, shared), (2, a + shared), (2, b), (2, b), (None, shared)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), bytes(r.kept).decode()) for r in got) == sorted([
        ("1", shared), ("2", a), ("2", b), ("2", b), ("None", shared),
    ])
