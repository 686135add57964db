"""Attendance after graduation and the latest term GPA."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import sid
from cohortflow.operators import latest_per_key
from cohortflow.plans.cohort import APPLICATION_FIELDS
from cohortflow.spec import DEFAULT_SPEC, NEVER, CohortSpec


def later_objective_terms(objectives: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Greatest start term per student of objectives outside the dual programme."""
    eligible = objectives.where(
        F.col("program_id").isNotNull() & (F.rtrim("program_id") != spec.dual_program_id)
    )
    return eligible.groupBy(sid("student_id").alias("student_id")).agg(F.max("eff_term").alias("_latest_objective"))


def attendance_expr(spec: CohortSpec = DEFAULT_SPEC):
    """Attended / No Show / NULL from a base row with span and application fields.

    The window runs from the graduation year's fall term to the next year's
    fall term, compared as text, so dates ``YYYYMMDD`` and terms ``YYYYT``
    are tested against the same bounds.
    """
    g = F.substring("grad_dt", 1, 4).cast("int")
    lo = F.concat(g.cast("string"), F.lit(spec.boundary_term_digit))
    hi = F.concat((g + 1).cast("string"), F.lit(spec.boundary_term_digit))
    applied = reduce(lambda a, b: a | b, [F.col(c).between(lo, hi) for c in APPLICATION_FIELDS])
    later = (F.col("last_dual_term") != NEVER) & (F.col("_latest_objective") > F.col("last_dual_term"))
    return F.when(F.col("last_term") != NEVER, F.lit("Attended")).when(applied | later, F.lit("No Show"))


def no_show_status(base: DataFrame, span: DataFrame, objectives: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """``base``: one row per student with grad_dt and the application fields of its record."""
    j = (
        base.select("student_id", "grad_dt", *APPLICATION_FIELDS)
        .join(span.select("student_id", "grad_dt", "last_dual_term", "last_term"), ["student_id", "grad_dt"], "left")
        .join(later_objective_terms(objectives, spec), "student_id", "left")
    )
    return j.select("student_id", attendance_expr(spec).alias("attendance_status"))


def positive_gpa_terms(student_terms: DataFrame) -> DataFrame:
    return student_terms.where(F.col("gpa") > 0).select(sid("student_id").alias("student_id"), "term", "gpa")


def latest_positive_gpa(terms: DataFrame) -> DataFrame:
    """Latest term with GPA above 0 per student; ties to the greatest GPA."""
    return latest_per_key(terms, ["student_id"], [F.col("term").desc(), F.col("gpa").desc()]).select(
        "student_id", "term", F.col("gpa").alias("latest_gpa")
    )


def latest_gpa(student_ids: DataFrame | None, student_terms: DataFrame) -> DataFrame:
    """Latest positive GPA per student of ``student_ids`` (unique), NULL if none.

    With None, every student with a positive GPA gets a row.
    """
    latest = latest_positive_gpa(positive_gpa_terms(student_terms)).drop("term")
    if student_ids is None:
        return latest
    return student_ids.select("student_id").join(latest, "student_id", "left")


def student_term_history(student_terms: DataFrame) -> DataFrame:
    t = student_terms.dropDuplicates(["term_isn"]).select(sid("student_id").alias("student_id"), "term", "gpa")
    pos = F.col("gpa") > 0
    return t.groupBy("student_id").agg(
        F.min("term").alias("first_term"),
        F.max("term").alias("last_term"),
        F.count_distinct("term").alias("terms"),
        F.count_if(pos).alias("gpa_terms"),
        F.avg(F.when(pos, F.col("gpa"))).alias("mean_gpa"),
    )


def gpa_by_term(student_terms: DataFrame) -> DataFrame:
    t = student_terms.where(F.col("gpa") > 0).dropDuplicates(["term_isn"])
    return t.groupBy("term").agg(
        F.count_distinct(sid("student_id")).alias("students"),
        F.avg("gpa").alias("mean_gpa"),
        F.min("gpa").alias("min_gpa"),
        F.max("gpa").alias("max_gpa"),
    )
