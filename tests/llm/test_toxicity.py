import random
import zlib
from math import isclose, log

import pyarrow as pa

from cohortflow.llm.toxicity import (
    ORDER, PASSAGE, WORD, Letters, Ratios, Scorer, count_words, kneser_ney, learn, score, without_toxic, words_of,
)
from tests.llm.rows import ODD_TEXTS, make

# Made-up vocabulary; the last words stand for abuse.
CALM = ["river", "stone", "walks", "garden", "letter", "window", "quiet", "harbour", "morning", "paper", "bridge", "table"]
RUDE = ["zorgface", "blurgface", "zorghead"]


def corpus():
    rnd = random.Random(9)
    texts, labels = {}, []
    for i in range(900):
        toxic = i % 4 == 0
        words = [rnd.choice(CALM) + rnd.choice(["", "s", "ly"]) for _ in range(rnd.randrange(20, 120))]
        for _ in range(3 * toxic):
            words[rnd.randrange(len(words))] = rnd.choice(RUDE)
        texts[i] = " ".join(words)
        labels.append((i, int(toxic)))
    return texts, labels


def test_held_out_documents_are_told_apart(spark):
    texts, labels = corpus()
    docs = make(spark, texts | {1000 + i: t for i, t in ODD_TEXTS.items()})
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in score(docs, learn(docs, known)).collect()}
    assert len(got) == len(texts) + len(ODD_TEXTS)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held_out = [(i, t) for i, t in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    right = sum(got[i].predicted == t for i, t in held_out)
    assert right >= 0.97 * len(held_out)

    # Labels of the held-out fold are never used.
    turned = spark.createDataFrame([(i, 1 - t if zlib.crc32(str(i).encode()) % 5 == 0 else t) for i, t in labels], known.schema)
    again = {r.doc_id: r.score for r in score(docs, learn(docs, turned)).collect()}
    assert all(abs(again[i] - got[i].score) < 1e-9 for i in again)

    kept = without_toxic(docs, known)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.predicted}


def test_every_labelled_row_is_counted(spark):
    texts, labels = corpus()  # three times as many ordinary texts as toxic ones
    counted = [(texts[i], t) for i, t in labels if zlib.crc32(str(i).encode()) % 5 > 1]
    want = kneser_ney(count_words(spark.createDataFrame(counted, "text string, toxic int")))
    assert want.extra
    assert learn(make(spark, texts), spark.createDataFrame(labels, "doc_id bigint, toxic int")).ratios == want


def ratio(model, word):
    """The ratio of a word by definition, letter by letter from the shortest context to the longest."""
    text, total = "\x02" * (ORDER - 1) + word + "\x03", 0.0
    for end in range(ORDER, len(text) + 1):
        q0 = q1 = model.shared.get(text[end - 1], 1e-6)
        for start in range(end - 1, end - ORDER - 1, -1):
            if text[start:end - 1] not in model.rest:
                break
            e, rest = model.extra.get(text[start:end], (0.0, 0.0)), model.rest[text[start:end - 1]]
            q0, q1 = e[0] + rest[0] * q0, e[1] + rest[1] * q1
        total += log(q1 / q0)
    return total


def test_words_looked_up_together_have_the_ratios_of_their_letters(spark):
    texts, labels = corpus()
    rows = [(texts[i] + " Ärger 中文", t) for i, t in labels]
    model = kneser_ney(count_words(spark.createDataFrame(rows, "text string, toxic int")))
    assert model.extra
    some = [*ODD_TEXTS.values(), *texts.values(), "zorgfaces ärgerlich 文中 \u0130x"]
    for ratios in (model, Ratios()):
        scorer = Scorer(Letters(ratios))
        for _ in range(2):  # the second time, all words are remembered
            for text, (whole, passage) in zip(some, scorer.features(pa.array(some)).tolist()):
                each = [ratio(ratios, w) for w in words_of(text or "")]
                n = min(PASSAGE, len(each))
                assert isclose(whole, sum(each) / max(len(each), 1), abs_tol=1e-9)
                most = max((sum(each[i:i + n]) for i in range(len(each) - n + 1)), default=0.0)
                assert isclose(passage, most / PASSAGE, abs_tol=1e-9)
    assert Scorer(Letters(model)).features(pa.array([], pa.string())).shape == (0, 2)


def test_words_are_runs_of_letters():
    for text in [*ODD_TEXTS.values(), "Ab_c9d\x1fE-f\tg", "Straße_ 9é\u0130x"]:
        assert words_of(text or "") == WORD.findall((text or "").lower())


def test_without_labels_nothing_is_toxic(spark):
    docs = make(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score for r in score(docs, learn(docs, none)).collect()} == {0.0}
    assert without_toxic(docs, none).count() == len(ODD_TEXTS)
    assert score(docs.limit(0), learn(docs, none)).count() == 0
