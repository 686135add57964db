"""Toxic documents, told by two Kneser-Ney language models.

One model is counted from toxic documents and one from ordinary ones.  Both
predict a word letter by letter from the letters before it, so inflected, joined
and misspelt forms of an expression support each other.  A word counts once for
each different word before it (a continuation count), so copies of a text add
nothing.  Counts are discounted, and what is taken off goes to shorter contexts
and in the end to counts that both models share: an expression too rare to say
anything about either class gets the same probability from both.

What is compared is the log-likelihood ratio per word, over the whole text and
over its most toxic passage, because a long text may be toxic in one place only.
A logistic fit on rows that neither model was counted from turns the two ratios
into a probability.

The models are counted from every labelled row outside the held-out fold.  What is
left of the counts beyond the discount is small beside the texts and fits into every
worker, so all documents are scored in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import documents, stored, whole_text
from cohortflow.llm.memory import WordMemory, worker_memory

BROADCAST_ROWS = 10_000_000  # labels that are sent to every executor, at most
DISCOUNT = 8.0  # taken off every count of the smaller class and given to shorter contexts
ORDER = 6  # letters, the predicted one included
REMEMBERED_BYTES = 32 << 20  # of words in each Python worker
UNKNOWN = 1e-6  # probability of a letter that neither class knows
PASSAGE = 16  # words
TOGETHER = 1 << 21  # bytes of text whose words are looked up together
FOLDS = 5  # fold 0 is held out, fold 1 fits the probability, the others are counted

WORD = re.compile(r"[^\W\d_]+")
NO_LETTERS = {c: " " for c in range(128) if not chr(c).isalpha()}


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, lower-cased; plain ASCII needs no slower pattern search."""
    text = text.lower()
    return text.translate(NO_LETTERS).split() if text.isascii() else WORD.findall(text)


def fold(doc_id: str = "doc_id") -> Column:
    """Fold of a row, from the CRC-32 of its id in decimal."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


@dataclass
class Ratios:
    """Log-likelihood ratios, toxic to ordinary, of words."""

    # Letters to the share that follows them in either class, beyond the discount.
    extra: dict[str, tuple[float, float]] = field(default_factory=dict)
    # Contexts to the share that either class leaves to the shorter context.
    rest: dict[str, tuple[float, float]] = field(default_factory=dict)
    shared: dict[str, float] = field(default_factory=dict)  # single letters in both classes


class Letters:
    """The ratios in sorted arrays, which look up the letters of many words at once.

    Contexts are numbered from 1; number 0 is an unknown one, which changes nothing.  A gram's
    key joins the number of its context and its last letter.  Every known context
    continues a shorter known one, so its number is found letter by letter.
    """

    def __init__(self, ratios: Ratios):
        number = {context: i for i, context in enumerate(ratios.rest, 1)}
        keyed = sorted((number[g[:-1]] << 21 | ord(g[-1]), g) for g in ratios.extra.keys() | ratios.rest.keys() if g)
        grams = [g for _, g in keyed]
        self.keys = np.array([-1, *(k for k, _ in keyed)])
        self.extra = np.array([(0.0, 0.0), *(ratios.extra.get(g, (0.0, 0.0)) for g in grams)]).T.copy()
        self.rest = np.array([(1.0, 1.0), *ratios.rest.values()]).T.copy()
        self.shared = np.array([UNKNOWN, *(ratios.shared.get(g, UNKNOWN) for g in grams)])
        self.longer = np.array([0, *(number.get(g, 0) for g in grams)])  # each gram as a context
        self.start = [number.get("\x02" * n, 0) for n in range(ORDER)]  # contexts of start marks only

    def words(self, words: list[str]) -> np.ndarray:
        """The ratio of each word, the sum of its letters'; letters that neither class knows say nothing."""
        letter = np.frombuffer("".join([w + "\x03" for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.append(0, np.flatnonzero(letter == 3)[:-1] + 1)
        q0, q1 = np.full((2, len(letter)), UNKNOWN)
        context = np.full(len(letter), self.start[0])
        for n in range(ORDER):  # letters of context
            at = np.flatnonzero(context)
            known = context[at]
            key = known << 21 | letter[at]
            order = np.argsort(key)  # neighbouring keys are found much faster one after another
            gram = np.empty_like(order)
            gram[order] = np.searchsorted(self.keys, key[order], "right") - 1
            gram[self.keys[gram] != key] = 0
            if n == 0:
                q0[at] = q1[at] = self.shared[gram]
            q0[at] = self.extra[0][gram] + self.rest[0][known] * q0[at]
            q1[at] = self.extra[1][gram] + self.rest[1][known] * q1[at]
            if n + 1 < ORDER:
                context = np.zeros(len(letter) + 1, np.int64)
                context[at + 1] = self.longer[gram]
                context = context[:-1]
                context[first] = self.start[n + 1]
        return np.add.reduceat(np.log(q1 / q0), first)


class Scorer:
    """Ratios of texts, with those of words worked out so far."""

    def __init__(self, letters: Letters):
        self.letters = letters  # also keeps its identity, by which a worker finds this scorer
        self.known = WordMemory(REMEMBERED_BYTES)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Ratio per word of each whole text, and of its most toxic passage."""
        found, known = np.zeros((len(texts), 2)), self.known
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size // TOGETHER)) + 1):
            split = [words_of(texts[int(row)].as_py() or "") for row in rows]
            here = dict.fromkeys(chain.from_iterable(split))  # small beside all known words, so faster to look up
            here = dict(zip(here, map(known.get, here)))
            fresh = [w for w, ratio in here.items() if ratio is None]
            for i in range(0, len(fresh), 10_000):
                part = fresh[i:i + 10_000]
                here.update(zip(part, self.letters.words(part).tolist()))
            for row, words in zip(rows, split):
                if words:
                    sums = np.zeros(len(words) + 1)
                    np.cumsum(np.fromiter(map(here.__getitem__, words), float, len(words)), out=sums[1:])
                    n = min(PASSAGE, len(words))
                    found[row] = sums[-1] / len(words), (sums[n:] - sums[:-n]).max() / PASSAGE
            known.update((w, here[w]) for w in fresh)
            known.trim(fresh)
        return found


def scorer(shared: Broadcast) -> Scorer:
    """One scorer for each Python worker, which keeps the ratios of known words from task to task."""
    return worker_memory(("toxicity", id(shared.value)), lambda: Scorer(shared.value))


def count_words(labelled: DataFrame) -> DataFrame:
    """``word, n0, n1``: after how many different words each word comes, in either class of ``text, toxic``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part, found = batch.slice(i, 200), set()
                for text, toxic in zip(part[0].to_pylist(), part[1].to_pylist()):
                    words = words_of(text)
                    found.update(zip(["", *words], words, [toxic] * len(words)))
                before, word, toxic = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before, pa.string()), pa.array(word, pa.string()), pa.array(toxic, pa.int32())],
                    ["before", "word", "toxic"],
                )

    found = labelled.select(whole_text().alias("text"), F.col("toxic").cast("int")).mapInArrow(
        work, "before string, word string, toxic int"
    )
    return found.distinct().groupBy("word").agg(*[F.count_if(F.col("toxic") == c).alias(f"n{c}") for c in (0, 1)])


def kneser_ney(words: DataFrame, discount: float = DISCOUNT) -> Ratios:
    """The ratios of two letter models with absolute discounts and one shared backoff.

    The discount of the larger class is larger in proportion, so an expression equally
    frequent in both stays above the discount in both or in neither.
    """
    text = F.concat(F.lit("\x02" * (ORDER - 1)), F.col("word"), F.lit("\x03"))
    both = [F.sum("n0").alias("n0"), F.sum("n1").alias("n1")]
    longest = stored(words.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") + 1), lambda i: F.substring(text, i, F.lit(ORDER)))).alias("gram"),
        "n0", "n1",
    ).groupBy("gram").agg(*both))
    found = [n or 0 for n in longest.agg(*both).first()]
    if not min(found):
        return Ratios()
    grams = longest.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER)), lambda k: F.right("gram", k))).alias("gram"), "n0", "n1"
    ).groupBy("gram").agg(*both).select(F.expr("left(gram, char_length(gram) - 1)").alias("context"), "*")
    # Whole numbers have exact sums, whatever order they are added in.
    kept = [F.greatest(F.col(f"n{c}") - float(round(discount * found[c] / min(found))), F.lit(0.0)) for c in (0, 1)]
    grams = stored(grams.withColumns({"k0": kept[0], "k1": kept[1]}))
    contexts = grams.groupBy("context").agg(*both, F.sum("k0").alias("k0"), F.sum("k1").alias("k1")).where("k0 + k1 > 0")
    # Letter groups above the discount: texts repeat them, so there are far fewer than rows.
    sizes, rest = {}, {}
    for r in contexts.toPandas().itertuples():
        sizes[r.context] = n = max(r.n0, 1), max(r.n1, 1)
        rest[r.context] = 1 - r.k0 / n[0], 1 - r.k1 / n[1]
    if min(sizes.get("", (0, 0))) <= 1:
        return Ratios()
    extra = {
        r.context + r.gram[-1]: (r.k0 / sizes[r.context][0], r.k1 / sizes[r.context][1])
        for r in grams.where("k0 + k1 > 0").toPandas().itertuples()
    }
    total = sum(sizes[""])
    shared = {r.gram: (r.n0 + r.n1) / total for r in grams.where("context = ''").toPandas().itertuples()}
    return Ratios(extra, rest, shared)


def _logistic(rows: DataFrame, steps: int = 30) -> np.ndarray:
    """Weights of a logistic fit to ``rows(whole, passage, toxic)`` by Newton steps, slightly held back."""
    x = [F.lit(1.0), 100 * F.col("whole"), 10 * F.col("passage")]
    w, hold = np.zeros(len(x)), np.eye(len(x)) * 1e-2
    for _ in range(steps):
        z = sum((float(a) * c for a, c in zip(w, x)), F.lit(0.0))
        p = F.lit(1.0) / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))))
        found = rows.select("toxic", p.alias("p"), *[c.alias(f"x{i}") for i, c in enumerate(x)]).agg(
            *[F.sum((F.col("toxic") - F.col("p")) * F.col(f"x{i}")) for i in range(len(x))],
            *[F.sum(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i in range(len(x)) for j in range(len(x))],
        ).first()
        slope, curve = np.array(found[:len(x)]), np.array(found[len(x):]).reshape(len(x), -1)
        step = np.linalg.solve(curve + hold, slope - hold @ w)
        w = w + step
        if np.abs(step).max() < 1e-10:
            break
    return w


def _features(texts: DataFrame, ratios: Ratios) -> DataFrame:
    """Every column of ``texts`` but the text, with the two ratios."""
    shared = texts.sparkSession.sparkContext.broadcast(Letters(ratios))
    rest = [c for c in texts.columns if c != "text"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = scorer(shared)
        for batch in batches:
            columns = [pa.array(f) for f in ratios.features(batch.column("text")).T]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *columns], [*rest, "whole", "passage"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(work, f"{kinds}, whole double, passage double")


@dataclass
class Classifier:
    """Ratios and the weights that turn them into a probability; without weights every score is 0."""

    ratios: Ratios = field(default_factory=Ratios)
    weights: np.ndarray | None = None


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from all rows of ``labels(doc_id, toxic)`` outside the held-out fold."""
    usable = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn(
        "fold", fold()
    ).where("fold != 0")
    sizes = {(r["toxic"], r["counted"]): r["n"] for r in usable.groupBy("toxic", (F.col("fold") != 1).alias("counted")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if not all((c, True) in sizes for c in (0, 1)):
        return Classifier()
    if sum(sizes.values()) <= BROADCAST_ROWS:  # else Spark joins by shuffling the texts
        usable = F.broadcast(usable)
    rows = docs.select("doc_id", whole_text().alias("text")).join(usable, "doc_id")
    ratios = kneser_ney(count_words(rows.where("fold != 1")))
    fitted = stored(_features(rows.where("fold = 1").select("text", "toxic"), ratios))
    if fitted.select("toxic").distinct().count() < 2:
        return Classifier()
    return Classifier(ratios, _logistic(fitted))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs(doc_id, text)``.

    NULL and empty texts have ratios of zero and so the score of a text that says
    nothing.  Repeated rows and NULL ids pass through, and other columns are ignored.
    """
    found = _features(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")), model.ratios)
    if model.weights is None:
        value = F.lit(0.0)
    else:
        bias, whole, passage = map(float, model.weights)
        value = 1 / (1 + F.exp(-(F.lit(bias) + 100 * whole * F.col("whole") + 10 * passage * F.col("passage"))))
    return found.select("doc_id", value.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not predicted to be toxic, with all their columns."""
    model = learn(docs, labels)
    if model.weights is None:
        return docs
    bias, whole, passage = map(float, model.weights)
    shared = docs.sparkSession.sparkContext.broadcast(Letters(model.ratios))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ratios = names.index("text"), scorer(shared)
        for batch in batches:
            found = ratios.features(batch[at])
            ordinary = bias + 100 * whole * found[:, 0] + 10 * passage * found[:, 1] < 0
            yield batch.filter(pa.array(ordinary))

    names = docs.columns
    return docs.mapInArrow(work, docs.schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table of the same folder."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return score(docs, learn(docs, labels)).select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")
