"""Quality rules as a ledger: every rule is evaluated once and stored as one bit.

The ledger keeps each document's measurements and a bitmask of failed rules.
Policies are versioned bitmasks over the same ledger, so a new policy or an
ablation ("what would stay without this rule?") needs no second look at texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import documents, let, whole_text

WORD_GAP = "[ \\t-\\r]+"


# Rule name to the condition under which a document fails it; a rule's bit is its position.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 1 and 10 * n_dup_lines > 3 * n_lines",
}

# Version to the rules that decide; the newest version is the default.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_passages"],
    "2": list(RULES),
}


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _repeat_words(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more in the text.

    Windows are compared by 64-bit hash.  Sorting (hash, position) pairs puts equal
    windows side by side, so the cost stays near linear in the text's length.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(pairs, lambda p: F.filter(
            p,
            lambda x, k: (F.get(p, k - 1)["h"] == x["h"]).eqNullSafe(True)
            | (F.get(p, k + 1)["h"] == x["h"]).eqNullSafe(True),
        ))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")),
            lambda a: a["n"],
        )

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < 3, 0).otherwise(counted)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` reduced to doc_id and its measurements, in one pass over each text.

    Words are runs of characters other than ASCII white space, lines end at line
    feeds.  NULL and empty texts measure zero throughout, with one line.
    """
    text = whole_text()
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(F.translate(x, "\t\x0b\x0c\r", "    ")) != "")
    values = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
    ))
    return docs.select(
        "doc_id", values.alias("_v"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )).alias("_l"),
    ).select("doc_id", "_v.*", "n_symbols", "_l.*")


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failures``, the bitmask of failed rules, for each row of ``docs``.

    An empty table gives an empty ledger, repeated rows give repeated entries, and
    columns other than doc_id and text are ignored.
    """
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measure(docs).withColumn("failures", total.cast("long"))


def apply_policy(entries: DataFrame, policy: str = "2") -> DataFrame:
    """The ledger with ``kept``: no rule of the policy failed."""
    return entries.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0)


def ablation(entries: DataFrame, policy: str = "2") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule removes."""
    active = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    by_mask = entries.groupBy(active.alias("active")).agg(F.count(F.lit(1)).alias("n"))  # one row per mask
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]])
    return by_mask.select("active", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("active").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("active") == F.col("bit"), F.col("n")).otherwise(0)).alias("removed_by_this_alone"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict for every document."""
    base = F.col("failures").bitwiseAND(F.lit(mask(POLICIES["base"]))) != 0
    return apply_policy(ledger(documents(spark, data_dir))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failures",
    )
