"""Personal data in texts, found by labelers whose reliability is learned.

Patterns propose spans.  Three labelers vote on each: the pattern's own check
(digits, check sum), a gazetteer of issuers, dial codes, address ranges and
domain endings, and the words just before the span.  No span has a true label,
so expectation-maximisation estimates how reliable each labeler is from how they
agree.  The resulting probabilities train a logistic span classifier.  Spans
that pass their own check are always reported; the classifier adds others.

Votes are counted by pattern of votes first, so the learning reads a table whose
size the labelers bound, not the corpus.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import documents, let, whole_text
from cohortflow.llm.spans import digest, find_spans, joined, of_kind

# Possessive quantifiers keep matching linear, and free of deep recursion, in very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)

DOMAIN_ENDINGS = "com|org|net|edu|gov|io|co|info|de|fr|es|it|nl|uk|ch|at|be|eu|us|ca|mx|br"
DIAL_CODES = "1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6"
PRIVATE_NETWORKS = r"0|10|127|169\.254|172\.(1[6-9]|2[0-9]|3[01])|192\.168|2[2-5][0-9]"
# Words before a span that speak for or against personal data, in the corpus languages.
FOR = "mail|contact|kontakt|contacto|phone|tel|fax|call|mobil|card|karte|carte|tarjeta|visa|account|konto|address|adresse"
AGAINST = "version|isbn|issn|order|total|page|seite|chapter|section|figure|table|release|price|year"

LABELERS = ("check", "gazetteer", "context")


def _digits(v: Column) -> Column:
    return F.regexp_replace(v, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _check(s: Column) -> Column:
    """Whether a span passes the check of its own kind."""
    v, n = s["value"], F.char_length(_digits(s["value"]))
    return (
        F.when(s["kind"] == "ip", F.rlike(v, F.lit(r"^(?:0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")))
        .when(s["kind"] == "card", F.when(n.between(16, 19), _luhn(_digits(v))).otherwise(False))
        .when(s["kind"] == "phone", n.between(8, 15))
        .otherwise(True)
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _gazetteer(s: Column) -> Column:
    known = (
        F.when(s["kind"] == "email", F.rlike(s["value"], F.lit(rf"\.(?i:{DOMAIN_ENDINGS})$")))
        .when(s["kind"] == "ip", ~F.rlike(s["value"], F.lit(rf"^(?:{PRIVATE_NETWORKS})\.")))
        .when(s["kind"] == "card", F.rlike(s["value"], F.lit(rf"^(?:{CARD_ISSUERS})")) & (F.char_length(_digits(s["value"])) >= 13))
        .otherwise(F.rlike(s["value"], F.lit(rf"^\+(?:{DIAL_CODES})")))
    )
    return _vote(known, ~known)


def _context(s: Column) -> Column:
    return _vote(F.rlike(s["before"], F.lit(rf"(?i)\b(?:{FOR})")), F.rlike(s["before"], F.lit(rf"(?i)\b(?:{AGAINST})")))


def proposals(text: Column) -> Column:
    """Every span that has the shape of personal data, with its labelers' votes."""
    found = F.concat(*[find_spans(text, kind, pattern) for kind, pattern in PATTERNS.items()])
    return F.transform(found, lambda s: F.struct(
        s["kind"], s["start"], s["end"], F.when(_check(s), 1).otherwise(-1).alias("check"),
        _gazetteer(s).alias("gazetteer"), _context(s).alias("context"),
    ))


def _labeler_model(votes: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span is personal data, for each pattern of votes, by expectation-maximisation.

    Each labeler has one accuracy, kept within (0.55, 0.99) so that the labels keep
    their meaning; a vote of 0 abstains.
    """
    accuracy, prior = [0.8] * len(LABELERS), 0.5
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for v in votes:
            odds = math.log(prior / (1 - prior)) + sum(x * math.log(a / (1 - a)) for x, a in zip(v, accuracy))
            belief[v] = 1 / (1 + math.exp(-odds))
        total = sum(votes.values())
        prior = min(0.95, max(0.05, sum(n * belief[v] for v, n in votes.items()) / total))
        for k in range(len(LABELERS)):
            cast = sum(n for v, n in votes.items() if v[k])
            right = sum(n * (belief[v] if v[k] > 0 else 1 - belief[v]) for v, n in votes.items() if v[k])
            accuracy[k] = min(0.99, max(0.55, (right + 8) / (cast + 10)))
    return belief


def _features(kind: str, votes: tuple) -> list[float]:
    return [1.0, *(float(kind == k) for k in KINDS), *map(float, votes)]


def learn(docs: DataFrame, rounds: int = 300) -> list[float]:
    """Weights of the span classifier, learned from all proposals in ``docs`` without labels."""
    counted = docs.select(F.inline(proposals(whole_text()))).groupBy("kind", *LABELERS).count()
    # One row per kind and pattern of votes: 4 x 2 x 2 x 3 at most.
    rows = [(r["kind"], tuple(r[x] for x in LABELERS), r["count"]) for r in counted.collect()]
    votes = dict.fromkeys(product((-1, 1), (-1, 1), (-1, 0, 1)), 0)
    for _, v, n in rows:
        votes[v] += n
    belief = _labeler_model({v: n for v, n in votes.items() if n}) if rows else {}
    weights = [0.0] * len(_features("", (0, 0, 0)))
    total = sum(n for *_, n in rows)
    for _ in range(rounds if rows else 0):  # gradient ascent on the expected log-likelihood
        slope = [-0.001 * w for w in weights]
        for kind, v, n in rows:
            x = _features(kind, v)
            p = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x))))
            for i, f in enumerate(x):
                slope[i] += n / total * (belief[v] - p) * f
        weights = [w + g for w, g in zip(weights, slope)]
    return weights


def personal_data(text: Column, weights: list[float]) -> Column:
    """Spans of personal data in ``text``: ``kind, start, end`` and ``base``, whether the own check passed.

    A span that only the classifier accepts is left out where it overlaps a checked one.
    """
    bias, by_kind, by_vote = weights[0], weights[1:1 + len(KINDS)], weights[1 + len(KINDS):]

    def accepted(s: Column) -> Column:
        score = F.lit(bias) + sum(F.when(s["kind"] == k, w).otherwise(0.0) for k, w in zip(KINDS, by_kind))
        return score + sum(s[x] * w for x, w in zip(LABELERS, by_vote)) > 0

    def select(spans: Column) -> Column:
        checked = F.filter(spans, lambda s: s["check"] == 1)
        added = let(checked, lambda c: F.filter(
            spans,
            lambda s: (s["check"] != 1) & accepted(s)
            & ~F.exists(c, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        ))
        return F.transform(
            F.concat(checked, added), lambda s: F.struct(s["kind"], s["start"], s["end"], (s["check"] == 1).alias("base"))
        )

    return let(proposals(text), select)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by ``[kind]``.

    Overlapping spans become one, named after the first.  ``n_chars`` follows the new
    text where the column exists; rows without personal data are returned as they are.
    """
    weights = learn(docs)
    text = whole_text()

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        fresh = (F.size(done) == 0) | (s["start"] >= F.get(done, F.size(done) - 1)["end"])
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when(fresh, F.concat(done, F.array(s))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        )

    ordered = F.sort_array(F.transform("__personal_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    merged = F.aggregate(ordered, F.array().cast("array<struct<start:int,end:int,kind:string>>"), merge)
    rebuilt = let(merged, lambda m: F.concat(
        F.array_join(F.transform(m, lambda s, i: F.concat(
            F.substring(text, F.coalesce(F.get(m, i - 1)["end"], F.lit(0)) + 1,
                        s["start"] - F.coalesce(F.get(m, i - 1)["end"], F.lit(0))),
            F.lit("["), s["kind"], F.lit("]"),
        )), ""),
        F.substring(text, F.element_at(m, -1)["end"] + 1, F.char_length(text)),
    ))
    out = docs.withColumn("__personal_spans", personal_data(text, weights)).withColumn(
        "text", F.when(F.size("__personal_spans") > 0, rebuilt).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        changed = F.when(F.size("__personal_spans") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts by kind, positions and their digest.

    NULL and empty texts have no spans; an empty table gives an empty result.
    """
    def order(s: Column) -> list[Column]:
        return [F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["start"]]

    weights = learn(docs)
    found = docs.select("doc_id", personal_data(whole_text(), weights).alias("all"))
    base = F.filter("all", lambda s: s["base"])
    return found.select("doc_id", let(base, lambda b: F.struct(
        *[of_kind(b, k).alias(f"n_{k}") for k in KINDS], digest(b, order).alias("base_sha256"),
    )).alias("b"), joined(F.col("all"), order).alias("spans")).select("doc_id", "b.*", "spans")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data_report(documents(spark, data_dir))
