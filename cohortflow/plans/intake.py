"""The raw extract loaded once into clean tables, with rows that refer to nothing kept apart.

The clean tables are named ``clean_sources.<table>``.  Tables of single students are
dealt into files by student ID, so joins between them on it need no shuffle.  Rejected
rows stay readable in ``clean_sources.rejected``, with their table and the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import code, sid
from cohortflow.sources import SCHEMAS, Sources
from cohortflow.sources.schemas import STUDENT_KEYS
from cohortflow.sources.store import Run, kept

JOB = "clean_sources"
UNCHECKED = ("students", "institutions", "code_tables", "programs")


def known_ids(students: DataFrame) -> DataFrame:
    """Every current and previous student ID, trailing spaces removed."""
    ids = F.concat(F.array("student_id"), F.coalesce("prev_ids", F.array().cast("array<string>")))
    return students.select(F.explode(ids).alias("_id")).select(sid("_id").alias("_id")).distinct()


def _refer(rows: DataFrame, key, known: DataFrame, reason: str) -> DataFrame:
    """``rows`` with ``_reason`` set where ``key`` is not among the single column of ``known``."""
    found = known.toDF("_known").distinct()
    return rows.join(found, key == F.col("_known"), "left").withColumn(
        "_reason", F.coalesce("_reason", F.when(F.col("_known").isNull(), F.lit(reason)))
    ).drop("_known")


def source_intake(sources: Sources, run: Run, buckets: int) -> DataFrame:
    """Store every table of ``sources`` clean; return how many rows were read, repeated, rejected and stored.

    Of rows equal in every column one is kept.  A kept row is rejected if its student ID
    is no current or previous ID in ``students``, or if its school, class registration or
    student record does not exist.
    """
    ids = kept(known_ids(sources.students))
    checked: dict[str, DataFrame] = {}
    for name in sorted(SCHEMAS, key=lambda n: n == "class_grades"):  # grades refer to stored registrations
        rows = getattr(sources, name).distinct().withColumn("_reason", F.lit(None).cast("string"))
        if name in STUDENT_KEYS and name not in UNCHECKED:
            rows = _refer(rows, sid(STUDENT_KEYS[name]), ids, "unknown student")
        if name == "credentials":
            rows = _refer(rows, code("inst_id"), sources.institutions.select(code("inst_id")), "unknown school")
        if name == "birth_dates":
            rows = _refer(rows, F.col("record_id"), sources.students.select("record_id"), "unknown student record")
        if name == "class_grades":
            classes = checked["class_enrollments"].where("_reason is null").select("enrollment_isn")
            rows = _refer(rows, F.col("enrollment_isn"), classes, "unknown class registration")
        checked[name] = kept(rows)
        clean, key = checked[name].where("_reason is null").drop("_reason"), STUDENT_KEYS.get(name)
        if key:
            clean = clean.withColumn(key, sid(key))
        run.stage(name, lambda df=clean: df, bucket_by=key, buckets=buckets)
    run.stage("rejected", lambda: reduce(DataFrame.unionByName, [
        df.where("_reason is not null").select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*SCHEMAS[name].fieldNames())).alias("row")
        ) for name, df in checked.items()
    ]))
    run.publish()
    counts = [
        getattr(sources, name).agg(F.count(F.lit(1)).alias("rows_read")).join(df.agg(
            F.count("_reason").alias("rejected"), F.count_if(F.col("_reason").isNull()).alias("stored")
        )).select(F.lit(name).alias("table_name"), "rows_read", (F.col("rows_read") - F.col("rejected") - F.col("stored")).alias("repeats"),
                  "rejected", "stored")
        for name, df in checked.items()
    ]
    return reduce(DataFrame.unionByName, counts)
