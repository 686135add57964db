import hashlib
import random
import re
from collections import Counter

from cohortflow.llm.pii import KINDS, _labeler_model, learn, personal_data, personal_data_report, redact
from tests.llm.rows import ODD_TEXTS, make

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def brute_force(text):
    return [
        f"{kind}:{m.start()}:{m.end()}" for kind, p in PATTERNS.items()
        for m in re.finditer(p, text or "") if valid(kind, m[0])
    ]


# All addresses and numbers below are made up for the test.
KNOWN = [
    "write to jo.doe+x@mail.example.com, or call +1 (988) 555-2485 now", "é\U0001f600 4539 1488 0343 6467 ünd 10.0.0.1",
    "a@b.c_d@e.f-g@h.i", "1.2.3.4.5.6.7.8.9 0001.02.3.255 256.1.1.1", "4539148803436467 4539148803436468", "+49 30 123456",
]


def random_texts():
    rnd = random.Random(7)
    parts = ["@", ".", "-", "_", "+", " ", "(", ")", "a", "b9", "é", "\U0001f600", "\n", "1", "25", "255", "0", "4539148803436467", "x.y"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(400)]


def test_spans_match_brute_force(spark):
    texts = dict(enumerate([*KNOWN, *ODD_TEXTS.values(), *random_texts()]))
    got = personal_data_report(make(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = brute_force(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id]
        assert [r[f"n_{k}"] for k in KINDS] == [sum(w.startswith(k) for w in want) for k in KINDS]
        assert set(want) <= set(r.spans.split(","))


def test_very_long_runs_neither_overflow_nor_stall(spark):
    texts = {1: "1." * 100_000, 2: "7" * 200_000, 3: "a." * 100_000 + "@", 4: "x@" + "y." * 100_000 + "z", 5: "+1" + "(" * 100_000}
    got = {r.doc_id: r for r in personal_data_report(make(spark, texts)).collect()}
    assert got[4].n_email == 1 and got[1].n_ip == 25_000 and got[2].n_card == 0


def test_votes_reveal_the_labelers_reliability():
    rnd = random.Random(3)
    votes, truth = Counter(), Counter()
    for _ in range(20_000):
        real = rnd.random() < 0.6
        v = tuple((1 if real else -1) * (1 if rnd.random() < a else -1) for a in (0.95, 0.8, 0.7))
        votes[v] += 1
        truth[v] += real
    belief = _labeler_model(votes)
    assert all(abs(belief[v] - truth[v] / n) < 0.08 for v, n in votes.items())


def test_classifier_adds_spans_that_fail_their_check(spark):
    # A card number with one digit wrong (made up), part of a phone number, and a plain number.
    docs = make(spark, {1: "visa card 4539 1488 0343 6468", 2: "phone +1 988 555 2000", 3: "order 12 99"})
    weights = [0.0] * (1 + len(KINDS)) + [1.0, 1.0, 1.0]  # the majority decides
    got = {r.doc_id: [tuple(s) for s in r.s] for r in docs.select("doc_id", personal_data(docs.text, weights).alias("s")).collect()}
    assert got == {1: [("card", 10, 29, False)], 2: [("phone", 6, 21, True)], 3: []}


def test_redaction_replaces_spans_and_keeps_columns(spark):
    texts = {1: KNOWN[0], 2: "nothing here", 3: None, 4: "a@b.cc", 5: "é 10.0.0.1 and 10.0.0.2."}
    docs = make(spark, texts)
    got = {r.doc_id: r for r in redact(docs).collect()}
    assert redact(docs).columns == docs.columns
    assert got[1].text == "write to [email], or call [phone] now"
    assert got[1].n_chars == len(got[1].text)
    assert (got[2].text, got[3].text, got[4].text) == ("nothing here", None, "[email]")
    assert got[5].text == "é [ip] and [ip]."


def test_empty_table(spark):
    empty = make(spark, {1: "x"}).limit(0)
    assert set(learn(empty)) == {0.0}
    assert personal_data_report(empty).count() == redact(empty).count() == 0
