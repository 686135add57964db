import hashlib
from collections import defaultdict

import pytest

from cohortflow.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from tests.llm.rows import ODD_TEXTS, make

UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[(t or "").translate(UPPER)].append(i)
    return {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    }


@pytest.mark.parametrize("support", [0.001, 0.2])
def test_groups_match_brute_force(spark, support):
    texts = ODD_TEXTS | {100 + i: "a text in HALF of all rows É" for i in range(20)} | {200: "a Text in half of all rows é"}
    got = exact_duplicates(make(spark, texts).repartition(3), support).collect()
    assert {tuple(r) for r in got} == brute_force(texts)
    assert len(got) == len(texts)


def test_one_row_of_each_text_stays_even_when_rows_repeat(spark):
    docs = make(spark, ODD_TEXTS)
    kept = without_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for _, k, _, s, _ in brute_force(ODD_TEXTS) if s)


def test_different_texts_stay_without_an_id_and_under_one_id(spark):
    rows = [(None, "a"), (None, "b"), (None, "B"), (7, "c"), (7, "d"), (7, "D"), (8, "a")]
    kept = without_exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == [("a", 8), ("b", None), ("c", 7), ("d", 7)]


def test_empty_table_null_ids_and_extra_columns(spark):
    docs = make(spark, ODD_TEXTS)
    assert exact_duplicates(docs.limit(0)).count() == 0
    odd = spark.createDataFrame(
        [(None, "same", 1, "x"), (5, "same", 2, "y"), (None, "alone", 3, "z")],
        "doc_id bigint, text string, keep_id int, text_sha256 string",
    )
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd).collect()}
    assert got == {(None, 5, 2, False), (5, 5, 2, True), (None, None, 1, True)}
    named = spark.createDataFrame([(1, "a", "x"), (2, "A", "y")], "doc_id bigint, text string, _text string")
    assert [tuple(r) for r in without_exact_duplicates(named).collect()] == [(2, "A", "y")]
