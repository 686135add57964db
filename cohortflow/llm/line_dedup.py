"""Lines that many documents share, found through levelled sorted runs of line hashes.

The corpus is read in batches from the greatest doc_id down.  A batch reduces
its lines to one row per distinct line, then merge-anti-joins the stored runs:
lines found in no run are new, and the batch adds them as a sorted run of its own
together with the document that holds them.  The others are repeats, of which only
the counts are noted.  Runs are bucketed by hash and share no line, so these joins
shuffle the batch alone, and compacting runs needs no regrouping.  Once a level holds
``fanout`` runs, they are compacted into one run of the next level, which keeps the
number of runs to join logarithmic.

Because later batches have smaller ids, a line's first run names its greatest
doc_id, the one document that keeps the line.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import WHITE, ascii_lower, documents, let, sha256, stored, whole_text
from cohortflow.session import work_root

KEY = ["h1", "h2"]
BATCH_ROWS = 100_000_000  # documents of a batch, at most
LEAST_BATCHES = 5  # so that small corpora are read no differently: their first level fills, too


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE)))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]  # 128 bits together


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, content, h1, h2, line`` for every line of at least ``min_chars``.

    ``line`` is its position in the text whose hash is ``content``.
    """
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64(whole_text()).alias("content"), F.posexplode(F.split(whole_text(), "\n")).alias("line", "key")
    )
    return lines.select("doc_id", "content", "line", line_key(F.col("key")).alias("key")).where(
        F.char_length("key") >= min_chars
    ).select("doc_id", "content", *_hashes(F.col("key")), "line")


class LineRuns:
    """Levelled runs ``h1, h2, n_docs, last_doc`` and counts of repeats, stored as bucketed tables.

    The tables lie in a database of their own in the shared folder, which goes when the ``with`` block ends.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.database = f"line_runs_{uuid.uuid4().hex}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.repeats: list[str] = []

    def __enter__(self) -> LineRuns:
        self.spark.sql(f"CREATE DATABASE {self.database} LOCATION '{work_root(self.spark)}/{self.database}'")
        return self

    def __exit__(self, *error: object) -> None:
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")

    def write(self, rows: DataFrame) -> str:
        """Store ``rows`` sorted in buckets; the name of the new table."""
        name = f"{self.database}.run_{uuid.uuid4().hex}"
        rows.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name)
        return name

    def tables(self) -> list[str]:
        return [*(name for level in self.levels for name in level), *self.repeats]

    def add(self, batch: DataFrame) -> None:
        """Add lines ``doc_id, h1, h2`` of documents whose ids are all below those added before."""
        own = stored(batch.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one")).groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")
        ))
        fresh = own
        for level in self.levels:
            for run in level:
                fresh = fresh.join(self.spark.table(run), KEY, "left_anti")
        run = self.write(fresh)
        if any(self.levels):
            self.repeats.append(self.write(own.join(self.spark.table(run), KEY, "left_anti")))
        self.levels[0].append(run)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                self._compact(level)

    def _compact(self, level: int) -> None:
        old = self.levels[level]
        merged = self.write(reduce(DataFrame.unionByName, map(self.spark.table, old)))
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append(merged)
        self.levels[level] = []
        for name in old:
            self.spark.sql(f"DROP TABLE {name}")

    def shared(self, min_docs: int) -> DataFrame:
        """Lines held by at least ``min_docs`` documents, each with the greatest of their ids."""
        every = reduce(DataFrame.unionByName, map(self.spark.table, self.tables()))
        # Spark 4.1 takes a union of bucketed tables for grouped already and would miscount;
        # another number of partitions makes it deal the rows out.
        return every.repartition(self.buckets + 1, *KEY).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
        ).where(F.col("n_docs") >= min_docs)


def _batch_ends(docs: DataFrame, batches: int | None) -> list[int]:
    """The greatest ids of batches that hold about equally many rows, from the last batch to the first."""
    n = batches or max(LEAST_BATCHES, -(-docs.count() // BATCH_ROWS))
    cuts, last = docs.agg(
        F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [1.0], 20 * n), F.max("doc_id")
    ).first()
    return sorted({*(cuts or []), last} - {None}, reverse=True)


def shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int | None = None) -> DataFrame:
    """``doc_id, content, drop``: the sorted positions of the lines that each text loses.

    ``content`` is the hash of the text, as an id may stand for several.
    """
    ends = _batch_ends(docs, batches)
    with LineRuns(docs.sparkSession) as runs:
        if not ends:
            runs.add(long_lines(docs, min_chars))
        for end, below in zip(ends, [*ends[1:], None]):
            batch = docs.where((F.col("doc_id") <= end) & (F.lit(True) if below is None else F.col("doc_id") > below))
            runs.add(long_lines(batch, min_chars))
        # Stored with its size known, so Spark broadcasts it only while it is small.  It has no
        # buckets, so that of a larger one Spark can split the lines that very many texts hold.
        shared = f"{runs.database}.shared"
        runs.shared(min_docs).write.saveAsTable(shared)
        lost = long_lines(docs, min_chars).join(docs.sparkSession.table(shared), KEY).where(F.col("doc_id") != F.col("last_doc"))
        return stored(lost.groupBy("doc_id", "content").agg(F.sort_array(F.collect_set("line")).alias("drop")))


def _without(lines: Column, drop: Column) -> Column:
    """The lines between dropped positions, joined again; each line is copied once."""
    def before(i: Column) -> Column:
        return F.coalesce(F.get(drop, i - 1), F.lit(-1))

    kept = F.transform(F.sequence(F.lit(0), F.size(drop)), lambda i: F.slice(
        lines, before(i) + 2, F.coalesce(F.get(drop, i), F.size(lines)) - before(i) - 1
    ))
    return F.array_join(F.flatten(kept), "\n")


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int | None = None) -> DataFrame:
    """``docs`` without lines that at least ``min_docs`` documents share, plus ``n_lines`` and ``n_dropped``.

    Lines end at line feeds; they are equal when their ``line_key`` is, and only keys
    of at least ``min_chars`` characters count.  The document with the greatest doc_id
    keeps all its copies.  A NULL or empty text has one empty line and stays as it is.
    Rows without a doc_id neither count nor lose lines.  Rows that repeat a doc_id count
    as one document, and each loses lines of its own text only.  Columns named like the
    two new ones are replaced.
    """
    drops = shared_lines(docs, min_chars, min_docs, batches)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("hash"))
    lines = F.split(whole_text("row.text"), "\n")
    text = F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(let(lines, lambda x: _without(x, F.col("drop"))))
    return rows.join(drops, (rows["id"] == drops["doc_id"]) & (rows["hash"] == drops["content"]), "left").select(
        *[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, with the digest of what it keeps."""
    kept = without_shared_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(whole_text()).alias("kept_sha256"))
