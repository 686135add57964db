"""Phrases whose words come together more often than chance explains.

The counts come from an FM-index over word numbers, one for each shard of the texts.
Its rows are the places of the text in the order of the words that follow; a phrase is
an interval of rows.  The words found before an interval extend the phrase to the left,
and the place of the first of them leads to the longer phrase's own interval.  So all
phrases up to a given length are enumerated with their counts, which are then summed
across shards.

A phrase can only be frequent if all its parts are.  So words are counted first, then
short keys of pairs of frequent words, and the index holds runs of frequent pairs only.
Each step hands the next a filter of fixed size; what passes it by chance is counted
exactly and falls out.  Frequent phrases alone go on to scoring, which is plain joins of counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.columns import documents, stored, whole_text
from cohortflow.llm.shingles import BASE, mix

LONGEST = 5  # words of a phrase
LEAST = 100  # occurrences of a phrase in its language
TOP = 2_000  # phrases of each language
UNKNOWN = "und"
SHARD_BYTES = 4 << 20  # of text in one index, about
FILTER_BITS = 1 << 26  # of a filter for frequent phrases, which takes 8 MB
BITMAP = 32_768  # bits of one of Spark's bitmaps

PARTS = np.zeros(256, bool)  # bytes that end a piece: . , ; : ! ? and line breaks
PARTS[list(b".,;:!?\n\x0b\x0c\r")] = True
BLANK = PARTS.copy()
BLANK[list(b" \t")] = True
SPACE = pa.scalar(" ", pa.large_string())
COUNTS = "lang string, size int, phrase string, n bigint"


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of some texts in order, A-Z lower-cased, and whether each goes on to the next within a piece."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    inside = ~BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = ends[:-1][ends[:-1] < ends[-1]] - ends[0]
    first[starts] = inside[starts]  # a text's first letter starts a word, whatever the text before ends with
    at = np.flatnonzero(first)
    letters = data[inside]
    letters = letters + np.where((letters >= 65) & (letters <= 90), 32, 0).astype(np.uint8)
    offsets = np.append(np.cumsum(inside)[at] - 1, len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    breaks = PARTS[data].astype(np.int64)
    breaks[starts] += 1
    piece = np.cumsum(breaks)[at]
    return words.dictionary_encode(), piece[1:] == piece[:-1]


class WordIndex:
    """An FM-index of word numbers from 1 on, where 0 parts pieces and comes last."""

    def __init__(self, numbers: np.ndarray, depth: int):
        self.base = int(numbers.max(initial=0)) + 1
        rank, width = numbers.astype(np.int64), 1
        while width < depth:  # ranks by twice as many words each time
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
            rank, width = np.unique(key, return_inverse=True)[1], 2 * width
        order = np.argsort(rank, kind="stable")
        row = np.empty_like(order)
        row[order] = np.arange(len(order))
        self.before = numbers[order - 1]  # the word before each row's place
        self.back = row[order - 1]  # the row of that word's place
        starts = numbers[order]
        self.word, self.first, self.count = np.unique(starts, return_index=True, return_counts=True)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, first row and number of rows of each word's interval."""
        known = self.word > 0
        return self.word[known], self.first[known], self.count[known]

    def extended(self, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each interval extended to the left by each word before it: interval, word, first row, number of rows."""
        of = np.repeat(np.arange(len(first)), count)
        rows = np.arange(len(of)) + np.repeat(first - np.cumsum(count) + count, count)
        word = self.before[rows]
        of, rows, word = of[word > 0], rows[word > 0], word[word > 0]
        key = of * self.base + word
        order = np.argsort(key, kind="stable")
        key, back = key[order], self.back[rows[order]]
        at = np.flatnonzero(np.diff(key, prepend=-1))
        # Places that differ far behind the phrase only may lie in another order one word earlier.
        first = np.minimum.reduceat(back, at) if len(at) else back
        return key[at] // self.base, key[at] % self.base, first, np.diff(np.append(at, len(key)))


def runs(numbers: np.ndarray, linked: np.ndarray, least: int) -> np.ndarray:
    """The runs of linked numbers that have at least ``least`` of them, each followed by 0."""
    run = np.concatenate(([0], np.cumsum(~linked)))
    kept = np.bincount(run)[run] >= least
    numbers, run = numbers[kept], run[kept]
    last = np.flatnonzero(np.append(run[1:] != run[:-1], True)) if len(run) else np.zeros(0, int)
    return np.insert(numbers, last + 1, 0)


def frequent_bits(keys: DataFrame) -> np.ndarray:
    """A filter that every ``key`` passes, of the same size whatever their number."""
    maps = keys.select((F.col("key") % FILTER_BITS).alias("slot")).groupBy(F.floor(F.col("slot") / BITMAP).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITMAP).alias("bits")
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in maps.toLocalIterator():
        out[r["part"] * BITMAP // 8:(r["part"] + 1) * BITMAP // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys % FILTER_BITS
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


class Shard:
    """The words of some texts of one language, numbered from 1 on, and which of them go on to the next."""

    def __init__(self, lang: str, texts: pa.Array, filters: list[np.ndarray]):
        """``filters`` hold the keys of frequent words and of frequent pairs; they cut runs at all others."""
        words, self.linked = words_of(texts)
        self.names = words.dictionary
        self.numbers = words.indices.to_numpy().astype(np.int64) + 1
        if filters and len(self.names):
            keys = np.array([0, *(zlib.crc32(f"{lang} {w}".encode()) for w in self.names.to_pylist())], np.int64)
            known = _passes(filters[0], keys)[self.numbers]
            self.linked = self.linked & known[1:] & known[:-1]
            self.keys = keys
        if len(filters) > 1 and len(self.names):
            at = np.flatnonzero(self.linked)
            self.linked[at] = _passes(filters[1], self.pair_keys())

    def pair_keys(self) -> np.ndarray:
        """A key of 48 bits for each word that goes on and the next."""
        at = np.flatnonzero(self.linked)
        left, right = (self.keys[self.numbers[i]].astype(np.uint64) for i in (at, at + 1))
        return (mix(left * BASE + right) >> np.uint64(16)).astype(np.int64)

    def phrases(self, least: int, most: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Size, phrases and counts of all phrases of ``least`` to ``most`` words."""
        numbers = runs(self.numbers, self.linked, least) if len(self.numbers) else self.numbers
        if not len(numbers):
            return
        index = WordIndex(numbers, most)
        word, first, count = index.words()
        phrases = self.names.take(pa.array(word - 1))
        for size in range(1, most + 1):
            if size > 1:
                of, word, first, count = index.extended(first, count)
                phrases = pc.binary_join_element_wise(self.names.take(pa.array(word - 1)), phrases.take(pa.array(of)), SPACE)
            if size >= least:
                yield size, phrases, count


def shards(batches: Iterator[pa.RecordBatch], filters: list[np.ndarray]) -> Iterator[tuple[str, Shard]]:
    """The rows ``lang, text`` as shards of one language and about equal size."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            part = np.cumsum(pc.binary_length(texts).to_numpy()) // SHARD_BYTES
            ends = np.append(np.flatnonzero(np.diff(part)) + 1, len(texts))
            for start, end in zip([0, *ends], ends):
                yield lang, Shard(lang, texts.slice(start, end - start), filters)


def pair_counts(docs: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """``key, n``: how often each pair of frequent words occurs, where a few pairs may share a key."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in shards(batches, shared.value):
            if len(shard.numbers):
                keys, n = np.unique(shard.pair_keys(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return docs.mapInArrow(work, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int, most: int, filters: list[np.ndarray]) -> DataFrame:
    """``lang, size, phrase, n`` over all rows of ``docs(lang, text)``; only phrases that pass the filters."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards(batches, shared.value):
            for size, phrases, count in shard.phrases(least, most):
                n = len(phrases)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, n), pa.repeat(pa.scalar(size, pa.int32()), n), phrases.cast(pa.string()), pa.array(count, pa.int64())],
                    ["lang", "size", "phrase", "n"],
                )

    return docs.mapInArrow(work, COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _joined(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the frequent phrases of two words or more, by their weakest cut.

    ``frequent`` has every frequent ``lang, size, phrase, n``, single words included, and ``totals``
    the number ``words`` of all words of each ``lang``.
    """
    words = F.split("phrase", " ")
    cuts = frequent.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "size")
    cuts = cuts.withColumns({"left": _joined(words, 1, F.col("k")), "right": _joined(words, F.col("k") + 1, F.col("size") - F.col("k"))})
    parts = {side: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right")}
    cuts = cuts.join(parts["left"], ["lang", "left"]).join(parts["right"], ["lang", "right"]).join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r", "words")}
    cuts = cuts.withColumn("over", wide["a"] * wide["words"] * 1000).withColumn("under", wide["l"] * wide["r"])
    return cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", F.col("words").alias("n"))).alias("cut")
    ).select("lang", "phrase", "cut.*").drop("k")


def extended_everywhere(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the count of the most frequent extension of a phrase by one word, on either side."""
    words = F.split("phrase", " ")
    inner = F.array(_joined(words, 1, F.col("size") - 1), _joined(words, 2, F.col("size") - 1))
    return frequent.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer")
    )


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` has ``text`` and ``lang``.  A phrase has two to ``longest`` words within a piece between
    punctuation or line breaks, and at least ``least`` occurrences ``a`` in its language.  Cut in two
    parts that occur ``l`` and ``r`` times among ``n`` words, it scores ``1000 * a * n / (l * r)``; the
    weakest cut counts.  A phrase that always occurs within the same longer one is left out.  Ties are
    broken by count and then by the phrase.  NULL texts are empty, a NULL ``lang`` counts as ``und``,
    repeated rows count again, other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), whole_text().alias("text"))
    # Rare words become one row for each language, so that little has to be stored.
    words = stored(phrase_counts(texts, 1, 1, []).groupBy(
        "lang", "size", F.when(F.col("n") >= least, F.col("phrase")).alias("phrase")
    ).agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    frequent = words.where("phrase is not null")
    filters = [frequent_bits(frequent.select(F.crc32(F.encode(F.concat_ws(" ", "lang", "phrase"), "UTF-8")).alias("key")))]
    filters.append(frequent_bits(pair_counts(texts, filters).where(F.col("n") >= least)))
    frequent = frequent.unionByName(stored(phrase_counts(texts, 2, longest, filters).where(F.col("n") >= least)))
    # An extension by several words that is as frequent implies one by a single word.
    phrases = scored(frequent, totals).join(extended_everywhere(frequent), ["lang", "phrase"], "left").where(
        "longer is null or longer < a"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(documents(spark, data_dir))
