"""Collocations against a plain-Python count of every phrase, on small made-up texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortflow.llm.phrases import collocations
from tests.llm.rows import ODD_TEXTS, make


def plain(rows, least, top, longest=5):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    chosen = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {
        (p[0], *p[i:j]) for p, a in chosen.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]
    }
    out = []
    for p, a in chosen.items():
        if p not in covered:
            lang, n = p[0], totals[p[0]]
            cuts = [(counts[p[:k]], counts[(lang, *p[k:])], k) for k in range(2, len(p))]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for l, r, k in cuts)
            out.append((lang, " ".join(p[1:]), a, l, r, n, score))
    ranked = []
    for lang in totals:
        own = sorted((x for x in out if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))[:top]
        ranked += [(lang, i + 1, *x[1:]) for i, x in enumerate(own)]
    return sorted(ranked)


def texts():
    rnd = random.Random(3)
    vocabulary = ["a", "B", "b", "c", "É", "é", "中文", "d'e", "-", "\x85x", "rare1", "rare2"]
    rows = []
    for i in range(400):
        words = rnd.choices(vocabulary, weights=[9, 5, 5, 5, 3, 3, 3, 2, 2, 2, 1, 1], k=rnd.randrange(0, 30))
        text = "".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for w in words)
        rows.append((text + rnd.choice(["", "New York City is big", " new york city"]), rnd.choice(["en", "en", "fr", None, "und"])))
    return rows + [(t, "en") for t in ODD_TEXTS.values()]


def test_equals_plain_counts(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    for least, top in ((3, 1000), (8, 5)):
        assert sorted(map(tuple, collocations(docs, least, top).collect())) == plain(rows, least, top)
    assert sorted(map(tuple, collocations(docs, 4, 50, longest=2).collect())) == plain(rows, 4, 50, 2)


def test_empty_tables_and_texts(spark):
    docs = make(spark, {1: None, 2: "", 3: " .\n"})
    assert collocations(docs, 1).count() == 0
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.withColumn("text", F.lit("one two")), 3).first()["phrase"] == "one two"
