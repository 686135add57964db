"""Highest award and award count per cohort student."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import code, is_nonblank, sid
from cohortflow.operators import latest_per_key
from cohortflow.spec import DEFAULT_SPEC, CohortSpec


def base_row_order():
    """Order choosing a student's base row among their cohort rows."""
    return [
        F.col("grad_dt").desc_nulls_last(),
        F.col("diploma_type").asc_nulls_last(),
        F.col("record_id").asc_nulls_last(),
    ]


def base_rows(rows: DataFrame) -> DataFrame:
    """One cohort row per student: latest grad_dt, then smallest diploma_type and record_id."""
    return latest_per_key(rows, ["student_id"], base_row_order())


def earned_objectives(objectives: DataFrame) -> DataFrame:
    """Objectives with a non-blank graduation term, one row per objective_isn."""
    return objectives.where(is_nonblank("grad_term")).select(
        "objective_isn", sid("student_id").alias("student_id"), "award_type"
    )


def best_award(student_ids: DataFrame | None, objectives: DataFrame, ranks: DataFrame) -> DataFrame:
    """Highest-ranked earned award type per student (ties to the smallest type).

    With ``student_ids`` the result covers those students only; with None it
    covers every student with a ranked award.
    """
    earned = earned_objectives(objectives)
    if student_ids is not None:
        earned = earned.join(student_ids.select("student_id"), "student_id", "left_semi")
    ranked_types = ranks.select(code("award_type").alias("_k"), F.col("award_type").alias("highest_award"), "award_rank")
    ranked = earned.join(ranked_types, code(earned["award_type"]) == ranked_types["_k"])
    top = latest_per_key(ranked, ["student_id"],
                         [F.col("award_rank").desc_nulls_last(), F.col("highest_award").asc_nulls_last()])
    return top.select("student_id", "highest_award")


def objective_summary(objectives: DataFrame, ranks: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Highest award, number of awards and latest start term outside the dual programme, in one pass.

    One row per student with an objective; awards count once however often their row is repeated.
    """
    # An award type listed twice counts with its greater rank; the order is rank, then type.
    best = ranks.groupBy(code("award_type").alias("_type")).agg(
        F.min(F.struct((-F.col("award_rank")).alias("_rank"), F.col("award_type").alias("type"))).alias("_best")
    )
    rows = objectives.select(
        sid("student_id").alias("student_id"), code("award_type").alias("_type"),
        F.when(is_nonblank("grad_term"), F.col("objective_isn")).alias("_award"),
        F.when(F.rtrim("program_id") != spec.dual_program_id, F.col("eff_term")).alias("_start"),
    ).join(best, "_type", "left")
    return rows.groupBy("student_id").agg(
        F.min(F.when(F.col("_award").isNotNull(), F.col("_best")))["type"].alias("highest_award"),
        F.count_distinct("_award").alias("award_count"), F.max("_start").alias("_latest_objective"),
    )


def highest_award(rows: DataFrame, objectives: DataFrame, ranks: DataFrame) -> DataFrame:
    base = base_rows(rows).select("student_id", "record_id", "grad_dt", "diploma_type")
    return base.join(best_award(base, objectives, ranks), "student_id", "left")


def award_count(student_ids: DataFrame, objectives: DataFrame) -> DataFrame:
    """Earned objectives per student, exact repeats once.

    With ``student_ids`` (unique) every listed student gets a row, 0 when
    none; with None only students with an earned objective appear.
    """
    earned = earned_objectives(objectives)
    counts = earned.groupBy("student_id").agg(F.count_distinct("objective_isn").alias("award_count"))
    if student_ids is None:
        return counts.withColumn("award_count", F.col("award_count").cast("bigint"))
    ids = student_ids.select("student_id")
    return ids.join(counts, "student_id", "left").select(
        "student_id", F.coalesce("award_count", F.lit(0)).cast("bigint").alias("award_count")
    )


def award_counts_by_program(objectives: DataFrame) -> DataFrame:
    o = objectives.dropDuplicates(["objective_isn"]).select(
        "program_id", "award_type", sid("student_id").alias("sid"),
        F.coalesce(is_nonblank("grad_term"), F.lit(False)).alias("_earned"),
    )
    per_student = o.groupBy("program_id", "award_type", "sid").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_earned").alias("_earned"))
    return per_student.groupBy("program_id", "award_type").agg(
        F.sum("_n").alias("objectives"),
        F.sum("_earned").alias("earned"),
        F.count("sid").alias("students"),
        F.count_if((F.col("_earned") > 0) & F.col("sid").isNotNull()).alias("earners"),
    )
