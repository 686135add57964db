import re

from cohortflow.llm.quality import POLICIES, RULES, ablation, apply_policy, ledger, mask
from tests.llm.rows import ODD_TEXTS, make

TEXTS = ODD_TEXTS | {
    20: " ".join(f"w{i}" for i in range(80)),
    21: "q w e r t y q w e\nr t y q w e r t y",
    22: "# $ % | < > & *\n" * 9 + "word",
    23: "x y x y x y x y z",
}


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(words) if covered is None else len(covered),
    )


def test_measurements_match_brute_force(spark):
    got = ledger(make(spark, TEXTS)).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(TEXTS[r.doc_id]), r


def test_policies_read_the_same_ledger(spark):
    entries = ledger(make(spark, TEXTS)).cache()
    base = {r.doc_id for r in apply_policy(entries, "base").where("kept").collect()}
    assert base == {20}
    expected = {r.doc_id for r in entries.collect() if not r.failures & mask(POLICIES["2"])}
    assert {r.doc_id for r in apply_policy(entries, "2").where("kept").collect()} == expected
    rows = entries.collect()
    for r in ablation(entries).collect():
        bit = mask([r.rule])
        assert r.failed == sum(bool(x.failures & bit) for x in rows)
        assert r.removed_by_this_alone == sum(x.failures == bit for x in rows)
    assert {r.rule for r in ablation(entries).collect()} <= set(RULES)


def test_empty_table_and_clashing_columns(spark):
    docs = make(spark, TEXTS)
    assert ledger(docs.limit(0)).count() == 0
    assert ledger(docs.withColumnRenamed("lang", "n_words").withColumnRenamed("source", "failures")).count() == len(TEXTS)
