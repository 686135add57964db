"""Summaries of the report for school leaders and planners.

Each takes the report DataFrame; they aggregate its one-row-per-student
output, which is small next to the sources, with a single shuffle each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import year_of
from cohortflow.spec import NEVER

ATTENDED, NO_SHOW = "Attended", "No Show"


def _grad_year(report: DataFrame) -> DataFrame:
    return report.withColumn("grad_year", year_of("grad_dt"))


def outcomes_by_school(report: DataFrame) -> DataFrame:
    r = _grad_year(report)
    return r.groupBy("school_code", "school_name", "grad_year").agg(
        F.count(F.lit(1)).alias("graduates"),
        F.count_if(F.col("dev_ed_exempted") == "Exempted").alias("exempted"),
        F.count_if(F.col("last_dual_term") != NEVER).alias("dual"),
        F.count_if(F.col("attendance_status") == ATTENDED).alias("attended"),
        F.count_if(F.col("attendance_status") == NO_SHOW).alias("no_shows"),
        F.count_if(F.col("award_count") > 0).alias("with_award"),
        F.avg("latest_gpa").alias("mean_gpa"),
    )


def cohort_funnel(report: DataFrame) -> DataFrame:
    """Per graduation year, how many graduates applied, then enrolled, then earned an award.

    Each stage counts students of the stage before it.
    """
    applied = F.coalesce(F.col("attendance_status").isin(ATTENDED, NO_SHOW), F.lit(False))
    enrolled = applied & (F.col("first_term") != NEVER)
    return _grad_year(report).groupBy("grad_year").agg(
        F.count(F.lit(1)).alias("graduates"),
        F.count_if(applied).alias("applicants"),
        F.count_if(enrolled).alias("first_term_enrollees"),
        F.count_if(enrolled & (F.col("award_count") > 0)).alias("award_earners"),
    )


def outcomes_by_demographics(report: DataFrame) -> DataFrame:
    r = _grad_year(report)
    return r.groupBy("grad_year", "gender", "ethnicity").agg(
        F.count(F.lit(1)).alias("graduates"),
        F.count_if(F.col("attendance_status") == ATTENDED).alias("attended"),
        F.count_if(F.col("attendance_status") == NO_SHOW).alias("no_shows"),
        F.sum("award_count").cast("bigint").alias("awards"),
        F.avg("latest_gpa").alias("mean_gpa"),
    )


def dual_enrollment_outcomes(report: DataFrame) -> DataFrame:
    r = _grad_year(report).withColumn("was_dual", F.col("last_dual_term") != NEVER)
    out = r.groupBy("grad_year", "was_dual").agg(
        F.count(F.lit(1)).alias("graduates"),
        F.count_if(F.col("attendance_status") == ATTENDED).alias("attended"),
        F.avg("award_count").alias("mean_awards"),
        F.avg("latest_gpa").alias("mean_gpa"),
    )
    return out.select(
        "grad_year", "was_dual", "graduates", "attended",
        (F.col("attended") / F.col("graduates")).alias("attend_rate"), "mean_awards", "mean_gpa",
    )


def dev_ed_label_counts(report: DataFrame) -> DataFrame:
    return report.groupBy("school_code", "dev_ed_eligibility", "dev_ed_exempted").agg(
        F.count(F.lit(1)).alias("graduates")
    )


def highest_award_distribution(report: DataFrame) -> DataFrame:
    r = _grad_year(report)
    return r.groupBy("grad_year", "highest_award").agg(
        F.count(F.lit(1)).alias("graduates"), F.sum("award_count").cast("bigint").alias("awards")
    )


def cohort_persistence(report: DataFrame, regular: DataFrame, horizon: int = 4) -> DataFrame:
    """Of each graduation year's cohort, how many took regular classes 1..horizon years later.

    ``report`` needs only ``student_id`` and ``grad_dt``, one row per
    graduate: the report itself or its base rows.
    """
    r = _grad_year(report).select("student_id", "grad_year")
    graduates = r.groupBy("grad_year").agg(F.count(F.lit(1)).alias("graduates"))
    offsets = graduates.withColumn("years_after", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    # Years with regular classes per student, deduplicated before the join.
    class_years = regular.select("student_id", F.substring("eff_term", 1, 4).alias("_year")).distinct()
    enrolled = (
        r.join(class_years, "student_id")
        .withColumn("years_after", (F.col("_year").try_cast("int") - F.col("grad_year")).cast("int"))
        .where(F.col("years_after").between(1, horizon))
        .groupBy("grad_year", "years_after")
        .agg(F.count_distinct("student_id").alias("enrolled"))
    )
    return (
        offsets.join(enrolled, ["grad_year", "years_after"], "left")
        .select("grad_year", "years_after", F.col("graduates").cast("bigint"),
                F.coalesce("enrolled", F.lit(0)).cast("bigint").alias("enrolled"))
    )
