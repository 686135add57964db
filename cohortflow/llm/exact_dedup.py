"""Exact duplicates, with frequent texts split off from the ordinary shuffle.

A text copied into a large share of all rows would put that share into one
shuffle partition.  A Misra-Gries summary of the digests (``freqItems``) names
at most ``1 / support`` candidates that can be that frequent.  Their true
counts are then verified, and the verified winners, a table of bounded size,
are broadcast so that their rows are settled where they are read.  Every other
digest belongs to less than ``support`` of the rows and is grouped by an
ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import ascii_lower, documents, sha256, stored, whole_text

SUPPORT = 0.001


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``, saying which row of its group stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty,
    so all empty texts form one group.  The greatest doc_id of a group stays.
    Rows that repeat a kept doc_id with the same text are all marked kept, and a
    NULL doc_id stays only in a group without any other.  An empty table gives
    an empty result; columns other than doc_id and text are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    hashed = stored(docs.select("doc_id", sha256(ascii_lower(whole_text())).alias("text_sha256")))
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    candidates = hashed.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    winners = stored(
        hashed.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*group)
        .where("group_size > 1")
    )  # at most 1 / support rows
    frequent = hashed.join(F.broadcast(winners), "text_sha256")

    rest = hashed.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
    ordinary = rest.join(rest.groupBy("text_sha256").agg(*group), "text_sha256")
    return frequent.unionByName(ordinary).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs`` that stay, one per text, with all their columns.

    Rows are told apart by id and text, so texts without an id, or with the id of another, stay too.
    """
    kept = exact_duplicates(docs, support).where("kept").select("doc_id", "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), sha256(ascii_lower(whole_text())).alias("digest"))
    same = rows["id"].eqNullSafe(kept["doc_id"]) & (rows["digest"] == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["digest"]).select("row.*")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over the whole documents table."""
    return exact_duplicates(documents(spark, data_dir))
