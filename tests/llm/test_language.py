"""Language identification: the automaton against plain search, and accuracy on documents it has not learned."""

import random

from pyspark.sql import functions as F

from cohortflow.llm.language import Languages, SuffixAutomaton, identify, identify_documents, learn
from tests.llm.rows import ODD_TEXTS, make


def plain_phrases(text, words):
    whole, count = [f" {w} " for w in words], 0
    while text:
        n = 1
        while n < len(text) and any(text[:n + 1] in w for w in whole):
            n += 1
        text, count = text[n:], count + 1
    return count


def test_phrases_are_longest_matches():
    rnd = random.Random(2)
    for _ in range(200):
        words = ["".join(rnd.choices("abc", k=rnd.randrange(1, 7))) for _ in range(rnd.randrange(0, 8))]
        text = "".join(rnd.choices("abcd ", k=rnd.randrange(0, 30)))
        assert SuffixAutomaton(words).phrases(text) == plain_phrases(text, words), (words, text)


def test_held_out_documents(spark, sf001):
    found = identify_documents(spark, sf001)
    lang = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    r = found.join(lang, "doc_id").where("held_out and lang is not null").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"),
        F.min("score").alias("low"), F.max("score").alias("high"),
    ).first()
    assert r.n > 200 and r.right > 0.95 and 0 <= r.low <= r.high <= 1
    assert found.count() == lang.count()


def test_odd_rows_and_ties(spark):
    docs = make(spark, ODD_TEXTS)
    words = {"b": ["two", "one"], "a": ["two", "one"], "c": ["zzz"]}
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs.unionByName(docs), words).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4][0] == "a" and 0 < found[4][1] <= 0.5 and found[10][0] == "c"
    assert set(found) == set(ODD_TEXTS)
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    assert identify(docs.limit(0), words).count() == 0
    assert learn(docs.withColumn("lang", F.lit(None).cast("string"))) == {}
    assert set(learn(docs)) == {"en"}


def test_a_language_with_few_words_gains_nothing():
    found = Languages({"x": ["q"], "y": ["word", "wordy"]})
    assert found.best("words")[0] == "y" and found.best("word " * 9 + "z" * 70_000)[0] == "y"
