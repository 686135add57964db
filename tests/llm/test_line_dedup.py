import random
import re
from collections import defaultdict

from cohortflow.llm.line_dedup import without_shared_lines
from tests.llm.rows import ODD_TEXTS, make

LICENSE = "Permission is hereby granted, free of charge, to any person, É"


def brute_force(texts, min_chars=40, min_docs=5):
    def key(line):
        return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line).translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_kept_lines_match_brute_force(spark):
    rnd = random.Random(11)
    pool = [f"a shared line of the corpus, number {i}, long enough" for i in range(12)] + ["short", "", LICENSE, f"\t {LICENSE.upper().replace('É', 'É')} \r"]
    texts = ODD_TEXTS | {100 + i: "\n".join(rnd.choice(pool) for _ in range(rnd.randrange(1, 9))) for i in range(60)}
    for batches in (1, 7, None):  # seven batches fill the first level and compact it
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in without_shared_lines(make(spark, texts), batches=batches).collect()}
        assert got == brute_force(texts)
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith("line_runs")]


def test_empty_table_null_ids_and_clashing_columns(spark):
    docs = make(spark, {i: LICENSE for i in range(6)})
    assert without_shared_lines(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, LICENSE, 1)] * 5 + [(i, LICENSE, i) for i in range(6)], "doc_id int, text string, n_lines int")
    got = [(r.doc_id, r.n_dropped) for r in without_shared_lines(odd).collect()]
    assert sorted(got, key=str) == sorted([(None, 0)] * 5 + [(i, 1) for i in range(5)] + [(5, 0)], key=str)


def test_different_texts_under_one_id_lose_their_own_lines_only(spark):
    clean = "a clean line that no other document of this corpus has"
    rows = [(i, LICENSE, "x") for i in range(2, 8)] + [(1, f"{LICENSE}\n{clean}", "y"), (1, f"{clean}!\n{LICENSE}", "z")]
    got = without_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string, `drop` string")).collect()
    assert {(r.text, r["drop"]) for r in got if r.doc_id == 1} == {(clean, "y"), (f"{clean}!", "z")}
    assert sorted(r.n_dropped for r in got) == [0] + [1] * 7
