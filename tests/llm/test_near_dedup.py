import random
from itertools import combinations

import numpy as np

from cohortflow.llm import near_dedup
from cohortflow.llm.near_dedup import near_duplicates, sketch, without_near_duplicates
from tests.llm.rows import ODD_TEXTS, make


def shingle_set(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4)) or frozenset([tuple(words)])


def brute_force(texts):
    parent = {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = {i: shingle_set(t) for i, t in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {i: top(i) for i in texts}


def corpus():
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcdefgé") for _ in range(rnd.randrange(2, 9)))
    texts = {}
    for group in range(12):
        base = [word() for _ in range(150)]
        for k in range(6):
            copy = list(base)
            for _ in range(k % 3):  # one changed word costs five shingles
                copy[rnd.randrange(len(copy))] = word()
            texts[100 * group + k] = " ".join(copy)
    return texts


def test_classes_match_brute_force(spark):
    texts = corpus() | {5000 + i: t for i, t in ODD_TEXTS.items() if i != 11}
    docs = make(spark, texts)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    want = brute_force(texts)
    assert {i: r.class_id for i, r in got.items()} == want
    assert all(r.class_size == list(want.values()).count(r.class_id) for r in got.values())
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_pairs_within_long_boilerplate_are_found(spark, monkeypatch):
    # All texts have a similarity of 0.74 by their boilerplate; two of each five have 0.82.
    monkeypatch.setattr(near_dedup, "SHARE", 50)
    words = lambda name, n: [f"{name}w{i}" for i in range(n)]
    texts = {
        i: " ".join(words("all", 174) + words(f"pair{i - (i % 5 == 1)}", 10) + words(f"own{i}", 20)) for i in range(1000)
    }
    want = {i: i - (i % 5 == 1) for i in texts}
    assert brute_force({i: texts[i] for i in range(50)}) == {i: want[i] for i in range(50)}
    assert {r.doc_id: r.class_id for r in near_duplicates(make(spark, texts)).collect()} == want


def test_texts_that_repeat_lines_unequally_are_near_copies(spark):
    texts = {}
    for i in range(0, 60, 3):
        once, line = " ".join(f"{i}w{k}" for k in range(304)), " ".join(f"{i}line{k}" for k in range(20))
        texts |= {i: f"{once} {line} {line}", i + 1: f"{once} end{i} " + f"{line} " * 60, i + 2: f"{once} " + f"{line} " * 9}
    want = {i: i - i % 3 for i in texts}
    assert brute_force(texts) == want
    assert {r.doc_id: r.class_id for r in near_duplicates(make(spark, texts)).collect()} == want


def test_different_texts_stay_without_an_id_and_under_one_id(spark):
    rows = [(None, "a"), (None, "b"), (7, "c"), (7, "d"), (7, "D"), (8, "a"), (9, "d")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == [("a", 8), ("b", None), ("c", 7), ("d", 7)]


def test_sketch_estimates_probability_jaccard():
    rnd = np.random.default_rng(1)
    shingles = rnd.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rnd.integers(1, 5, 300).astype(float), rnd.integers(1, 5, 300).astype(float)
    doc = np.repeat([0, 1], 300)
    found = sketch(doc, np.concatenate((shingles, shingles)), np.concatenate((a, b)), 2, 4096)
    exact = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in range(300))
    assert abs((found[0] == found[1]).mean() - exact) < 0.04


def test_empty_table(spark):
    assert near_duplicates(make(spark, {1: "x"}).limit(0)).count() == 0


def test_columns_of_any_name_stay(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", 5, 6), (2, "A b c d e f", 7, 8)], "doc_id bigint, text string, _row int, number int")
    assert [tuple(r) for r in without_near_duplicates(rows).collect()] == [(1, "a b c d e f", 5, 6)]
