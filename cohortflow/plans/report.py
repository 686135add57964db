"""The graduate outcomes report: one row per cohort high-school graduate.

The cohort is reduced to one base row per student and stored first.  Its IDs
then filter every large table where it is read, before any shuffle.  Every
summary (eligibility, exemption, span, objectives, GPA) is computed from its own
source in one pass, reduced to one row per student, and left-joined to the base
rows on ``student_id``, so no fact table meets wide rows and no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import decode_labels
from cohortflow.plans.attendance import attendance_expr, latest_gpa
from cohortflow.plans.awards import base_rows, objective_summary
from cohortflow.plans.cohort import award_rank_lookup, cohort_rows, ethnicity_expr
from cohortflow.plans.deved import eligibility_code, exempted_label, passed_placement, term_crosswalk_entries
from cohortflow.plans.enrollment import classified_classes, span_columns, span_summary
from cohortflow.sources import Sources
from cohortflow.sources.store import kept
from cohortflow.spec import DEFAULT_SPEC, DEV_ED_LABELS, STATEWIDE_SPEC, CohortSpec

REPORT_COLUMNS = (
    "student_id", "gender", "ethnicity", "school_name", "school_code", "grad_dt", "diploma_type",
    "dev_ed_eligibility", "dev_ed_exempted", "last_dual_term", "first_term", "last_term",
    "highest_award", "award_count", "attendance_status", "latest_gpa",
)


def report_parts(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> dict[str, DataFrame]:
    """The stored base rows and every summary of the report as lazy DataFrames, by name."""
    base = kept(base_rows(cohort_rows(sources, spec)))
    src = sources.of_cohort(base.select("student_id"))
    return {
        "base": base,
        "eligibility": eligibility_code(src.state_submissions, term_crosswalk_entries(src.code_tables, spec), spec),
        "passed": passed_placement(src.placement_tests, spec),
        "span": span_summary(classified_classes(src.class_enrollments, src.fee_exemptions, src.code_tables, spec)),
        "objectives": objective_summary(src.objectives, award_rank_lookup(src.code_tables, src.programs, spec), spec),
        "gpa": latest_gpa(None, src.student_terms),
    }


def assemble_report(parts: dict[str, DataFrame], spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Join the per-student parts onto the base rows and project the report columns.

    Every part is keyed by ``student_id`` alone and the base rows appear once
    in the plan, so the cohort is computed once; values that depend on the
    graduation date (exemption label, span from the graduation year on) are
    derived after the joins.
    """
    j = (
        parts["base"]
        .join(parts["eligibility"], "student_id", "left")
        .join(parts["passed"], "student_id", "left")
        .join(parts["span"], "student_id", "left")
        .join(parts["objectives"], "student_id", "left")
        .join(parts["gpa"], "student_id", "left")
    )
    j = j.withColumns({
        "dev_ed_exempted": exempted_label("_passed"),
        **span_columns("_regular_terms", "last_dual_term", "grad_dt"),
    })
    return j.select(
        "student_id",
        F.col("sex").alias("gender"),
        ethnicity_expr().alias("ethnicity"),
        "school_name", "school_code", "grad_dt", "diploma_type",
        decode_labels("_dev_ed_code", DEV_ED_LABELS).alias("dev_ed_eligibility"),
        "dev_ed_exempted", "last_dual_term", "first_term", "last_term", "highest_award",
        F.coalesce("award_count", F.lit(0)).cast("bigint").alias("award_count"),
        attendance_expr(spec).alias("attendance_status"),
        F.col("latest_gpa").cast("double").alias("latest_gpa"),
    )


def graduate_outcomes_report(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    return assemble_report(report_parts(sources, spec), spec)


def graduate_outcomes_statewide(sources: Sources, spec: CohortSpec = STATEWIDE_SPEC) -> DataFrame:
    """The report for every county and graduation years 2010-2019, with the county."""
    report = graduate_outcomes_report(sources, spec)
    return report.withColumn("county", F.substring("school_code", 1, 2))
