"""The language of a text, by cross-parsing it with suffix automata of known languages.

For each language a suffix automaton is built over words of labelled documents; it
accepts every part of them.  A text is cut greedily into phrases, each the longest
match found in the language's words.  A language that knows the text's words and
endings needs few long phrases, a foreign one many short ones.  Phrases for each letter of the
text, times what it costs to point at one, estimate the text's cross-entropy.  The language
that needs the fewest wins.

Phrases end with their word, so a word's costs are worked out once and remembered.
The automata are built from a bounded sample of labelled rows and fit into every worker;
all documents are parsed whole, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import documents, whole_text
from cohortflow.llm.memory import WordMemory, worker_memory

MAX_ROWS = 3_000  # labelled rows of each language that words are taken from, about
MAX_WORDS = 6_000  # most frequent words of each language in its automaton, at most
ALL_WORDS = 60_000  # words of all automata together, at most
REMEMBERED_BYTES = 64 << 20
FOLDS = 3  # fold 1 is held out
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")


def fold(doc_id: str = "doc_id") -> Column:
    """Fold of a row, from the CRC-32 of its id in decimal."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


class SuffixAutomaton:
    """The parts of some words, each a path of letters from state 0."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        for word in words:
            last = 0
            for letter in f" {word} ":
                last = self._extend(last, letter)

    def _clone(self, state: int, at: int, letter: str) -> int:
        """Split off the shorter strings of ``state``, which follow ``at`` by ``letter``."""
        new = len(self.next)
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(self.length[at] + 1)
        self.link[state] = new
        while at >= 0 and self.next[at].get(letter) == state:
            self.next[at][letter] = new
            at = self.link[at]
        return new

    def _extend(self, last: int, letter: str) -> int:
        """The state of the string of ``last`` and one more letter."""
        known = self.next[last].get(letter)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(known, last, letter)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        at = last
        while at >= 0 and letter not in self.next[at]:
            self.next[at][letter] = new
            at = self.link[at]
        if at >= 0:
            state = self.next[at][letter]
            self.link[new] = state if self.length[state] == self.length[at] + 1 else self._clone(state, at, letter)
        return new

    def phrases(self, text: str) -> int:
        """How many longest matches, one after another, cover the text; an unknown letter is one of its own."""
        count, state, step = 0, 0, self.next
        for letter in text:
            following = step[state].get(letter)
            if following is None:
                count += state != 0
                following = step[0].get(letter, 0)
                count += following == 0
            state = following
        return count + (state != 0)


class Languages:
    """How many phrases words, and so texts, need in each of some languages."""

    def __init__(self, words: dict[str, list[str]]):
        self.names = sorted(words)
        self.automata = [SuffixAutomaton(words[name]) for name in self.names]
        # Pointing at a phrase costs the same in all, so that a language with few words gains nothing by that.
        self.bits = np.log2(2 + max((sum(map(len, w)) for w in words.values()), default=0))
        self.known = WordMemory(REMEMBERED_BYTES, 160 + 4 * len(self.names))

    def phrases(self, words: list[str]) -> np.ndarray:
        """How many phrases some words need, by language."""
        known = self.known
        for w in words:
            if w not in known:
                known[w] = array("I", [a.phrases(f" {w} ") for a in self.automata]).tobytes()
        counts = np.frombuffer(b"".join([known[w] for w in words]), np.uint32).reshape(len(words), -1)
        known.trim(words)
        return counts.sum(axis=0, dtype=np.int64)

    def best(self, text: str) -> tuple[str, float]:
        """The language of a text, and its share of the probability that the phrases' costs give to all."""
        words = WORD.findall(text.lower())
        if not words or not self.names:
            return UNKNOWN, 0.0
        counts = self.phrases(words)
        i = int(counts.argmin())  # ties go to the first name
        return self.names[i], float(1 / np.exp2(np.maximum(self.bits * (counts[i] - counts), -1000)).sum())


def learn(labelled: DataFrame, max_rows: int = MAX_ROWS, max_words: int = MAX_WORDS) -> dict[str, list[str]]:
    """The most frequent words of each language in ``labelled(doc_id, text, lang)``.

    They are taken from about ``max_rows`` rows of each language, chosen by a hash of the
    id, and count once for each document, so long or repetitive texts weigh no more than others.
    """
    usable = labelled.where("lang is not null")
    # One row for each language; with very many, those with most documents are learned.
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(1000).collect()
    if not sizes:
        return {}
    rates = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, max_rows / r["n"]))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = usable.where(chance < F.element_at(rates, F.col("lang")))
    found = sample.select("lang", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    most = min(max_words, ALL_WORDS // len(sizes))
    ranked = found.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "rank", F.expr("row_number() over (partition by lang order by n desc, word)")
    ).where(F.col("rank") <= most)
    out: dict[str, list[str]] = {}
    for r in ranked.orderBy("lang", "rank").select("lang", "word").toLocalIterator():
        out.setdefault(r["lang"], []).append(r["word"])
    return out


def identify(docs: DataFrame, words: dict[str, list[str]]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``, from each language's ``words``.

    Texts that are NULL or have no letter are ``und`` with score 0, as is everything when no
    language is known.  Equal counts go to the language first in order of names.  Repeated
    rows and NULL ids pass through, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)  # at most ALL_WORDS words

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = worker_memory(("languages", tuple((k, len(v), v[-1]) for k, v in sorted(shared.value.items()))),
                                  lambda: Languages(shared.value))
        for batch in batches:
            found = [languages.best(t.as_py()) for t in batch[1]]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        work, "doc_id bigint, lang_pred string, score double"
    )


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold() == 1, F.lit(False))
    words = learn(docs.where(fold() != 1).select("doc_id", "text", "lang"))
    return identify(docs, words).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
