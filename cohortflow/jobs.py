"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (``<table>.parquet``).  The
returned DataFrame is lazy unless the job has to store results on the way
(stored stages, exports, streams), in which case it is read back from the
stored output.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans import (
    approx, attendance, awards, changes, cohort, courses, demand, deved, diagnostics, enrollment, entrants, export, identity,
    intake, models, release, report, staged, summaries,
)
from cohortflow.session import work_root
from cohortflow.sources import Sources, load_sources
from cohortflow.sources.store import Run, kept, save_table
from cohortflow.spec import DEFAULT_SPEC


def _cohort(spark: SparkSession, data_dir: str):
    src = load_sources(spark, data_dir)
    return src, cohort.cohort_rows(src, DEFAULT_SPEC)


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select("student_id", "grad_dt").distinct()


def _ids(rows: DataFrame) -> DataFrame:
    return rows.select("student_id").distinct()


# Report stages -------------------------------------------------------------

def award_rank_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return cohort.award_rank_lookup(src.code_tables, src.programs)


def cohort_school_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _cohort(spark, data_dir)
    return cohort.cohort_school_pick(rows)


def cohort_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _cohort(spark, data_dir)
    return cohort.cohort_detail(rows)


def ethnicity_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _cohort(spark, data_dir)
    return cohort.ethnicity_classify(rows)


def previous_ids_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _cohort(spark, data_dir)
    return cohort.previous_ids_wide(rows)


def dev_ed_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    return deved.dev_ed_eligibility(
        _ids(rows),
        deved.state_records(src.state_submissions, DEFAULT_SPEC.submitted_batch),
        deved.term_crosswalk_entries(src.code_tables),
        deved.state_records(src.state_submissions, DEFAULT_SPEC.build_batch),
    )


def dev_ed_exempted(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    return deved.dev_ed_exempted(_pairs(rows), src.placement_tests)


def pell_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    exempted = deved.dev_ed_exempted(_pairs(rows), src.placement_tests)
    return deved.pell_eligibility(exempted, src.aid_applications)


def _classified(src):
    return enrollment.classified_classes(src.class_enrollments, src.fee_exemptions, src.code_tables)


def regular_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment.regular_enrollments(_classified(load_sources(spark, data_dir)))


def dual_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment.dual_enrollments(_classified(load_sources(spark, data_dir)))


def enrollment_span(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    pairs = kept(_pairs(rows))
    classes = _classified(src.of_cohort(_ids(pairs)))
    return enrollment.enrollment_span_from_summary(pairs, enrollment.span_summary(classes))


def highest_award(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    return awards.highest_award(rows, src.objectives, cohort.award_rank_lookup(src.code_tables, src.programs))


def award_count(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    return awards.award_count(_ids(rows), src.objectives)


def no_show_status(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    base = kept(awards.base_rows(rows))
    src = src.of_cohort(base.select("student_id"))
    span = enrollment.enrollment_span_from_summary(base, enrollment.span_summary(_classified(src)))
    return attendance.no_show_status(base, span, src.objectives)


def latest_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    return attendance.latest_gpa(_ids(rows), src.student_terms)


def graduate_outcomes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, stored as the table ``graduate_outcomes.report`` in place of an earlier run's."""
    return save_table(report.graduate_outcomes_report(load_sources(spark, data_dir)), "graduate_outcomes", "report")


def graduate_outcomes_statewide(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.graduate_outcomes_statewide(load_sources(spark, data_dir))


# Lookups and source checks -------------------------------------------------

def credit_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return enrollment.credit_type_lookup(src.class_enrollments, src.code_tables)


def term_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return deved.term_crosswalk(src.code_tables, src.state_submissions)


def latest_state_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return deved.latest_state_submission(src.state_submissions, src.code_tables)


def unmapped_state_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return deved.unmapped_state_terms(src.state_submissions, src.code_tables)


def race_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.race_counts(load_sources(spark, data_dir).students)


def code_table_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.code_table_flatten(load_sources(spark, data_dir).code_tables)


def current_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    progs = cohort.current_programs(load_sources(spark, data_dir).programs)
    return progs.select("program_isn", "program_id", "award_type", "eff_term", "program_name")


def aid_status_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return deved.aid_status_all_years(load_sources(spark, data_dir).aid_applications)


def pell_by_aid_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return deved.pell_by_aid_year(load_sources(spark, data_dir).aid_applications)


def placement_pass_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return deved.placement_pass_by_area(load_sources(spark, data_dir).placement_tests)


def student_term_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.student_term_history(load_sources(spark, data_dir).student_terms)


def gpa_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.gpa_by_term(load_sources(spark, data_dir).student_terms)


def duplicate_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.duplicate_student_ids(load_sources(spark, data_dir).students)


def orphan_class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return diagnostics.orphan_class_rows(src.class_enrollments, src.students)


def malformed_grad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.malformed_grad_dates(load_sources(spark, data_dir).credentials)


def multi_school_graduates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.multi_school_graduates(load_sources(spark, data_dir))


def exemptions_without_class(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return enrollment.exemptions_without_class(src.fee_exemptions, src.class_enrollments)


def course_term_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.course_term_enrollment(load_sources(spark, data_dir).class_enrollments)


def term_enrollment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment.term_enrollment_counts(_classified(load_sources(spark, data_dir)))


def dual_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment.dual_course_counts(enrollment.dual_enrollments(_classified(load_sources(spark, data_dir))))


def award_counts_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return awards.award_counts_by_program(load_sources(spark, data_dir).objectives)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.source_profile(load_sources(spark, data_dir))


# Report summaries -----------------------------------------------------------

def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.graduate_outcomes_report(load_sources(spark, data_dir))


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cohort_funnel(_report(spark, data_dir))


def outcomes_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.outcomes_by_school(_report(spark, data_dir))


def outcomes_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.outcomes_by_demographics(_report(spark, data_dir))


def dual_enrollment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.dual_enrollment_outcomes(_report(spark, data_dir))


def dev_ed_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.dev_ed_label_counts(_report(spark, data_dir))


def highest_award_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.highest_award_distribution(_report(spark, data_dir))


def cohort_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    # One report row per graduate is one base row; the other report columns are not needed.
    src, rows = _cohort(spark, data_dir)
    return summaries.cohort_persistence(awards.base_rows(rows), enrollment.regular_enrollments(_classified(src)))


def dev_ed_by_any_id(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rows = _cohort(spark, data_dir)
    return deved.dev_ed_by_any_id(_ids(rows), src.students, src.state_submissions, src.code_tables)


def report_changes_since(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2017, 1, 1)) -> DataFrame:
    work_root(spark)  # the students with late rows are checkpointed
    return changes.report_changes_since(load_sources(spark, data_dir), since)


def deidentified_outcomes_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release under the secret key of the setting ``spark.cohortflow.release.key``.

    Without that setting the run draws a key and forgets it, so its ids match no other release.
    """
    work_root(spark)
    key = spark.conf.get("spark.cohortflow.release.key", None) or secrets.token_hex(16)
    return release.deidentified_outcomes_release(_report(spark, data_dir), key.encode())


# Entrants --------------------------------------------------------------------

def entrant_outcomes_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return entrants.entrant_outcomes_by_age(
        enrollment.regular_enrollments(_classified(src)), src.students, src.birth_dates, src.objectives, src.student_terms
    )


def graduation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return entrants.graduation_rates(enrollment.regular_enrollments(_classified(src)), src.objectives, src.student_terms)


# Courses ---------------------------------------------------------------------

def course_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return courses.course_success_rates(src.class_enrollments, src.class_grades, src.fee_exemptions)


def student_course_history(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return courses.student_course_history(src.class_enrollments, src.class_grades)


def aid_progress_check(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return courses.aid_progress_check(src.aid_applications, src.class_enrollments, src.class_grades)


def course_sequence_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses.course_sequence_flows(load_sources(spark, data_dir).class_enrollments)


def exemption_course_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    latest = deved.latest_state_submission(src.state_submissions, src.code_tables)
    return courses.exemption_course_outcomes(
        enrollment.regular_enrollments(_classified(src)), src.class_grades, latest, src.placement_tests
    )


def course_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.course_demand_forecast(kept(demand.course_terms(load_sources(spark, data_dir).class_enrollments)))


# Stored outputs -------------------------------------------------------------

def staged_outcomes_report(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Run the report as stored stages; pass the ``run_id`` of a stopped run to resume it."""
    return staged.staged_outcomes_report(load_sources(spark, data_dir), Run(spark, staged.JOB, run_id))


def report_stage_catalog(spark: SparkSession, sources: Sources) -> DataFrame:
    """Run the report from ``sources``, wherever they lie, and list the stages it leaves as named tables."""
    staged.staged_outcomes_report(sources, Run(spark, staged.JOB))
    return staged.stage_catalog(spark)


def outcomes_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = report.graduate_outcomes_report(load_sources(spark, data_dir))
    return export.export_delimited(rep, f"{work_root(spark)}/exports/graduate_outcomes_report")


def source_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into the tables ``clean_sources.*``, in as many buckets as a shuffle has partitions."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return intake.source_intake(load_sources(spark, data_dir), Run(spark, intake.JOB), buckets)


def class_enrollments_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = diagnostics.class_enrollments_dedup(load_sources(spark, data_dir).class_enrollments)
    return save_table(clean, "clean_extract", "class_enrollments")



# Estimates, samples and identity ---------------------------------------------

def approx_distinct_students_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_students_per_term(load_sources(spark, data_dir).class_enrollments)


def approx_top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_courses(load_sources(spark, data_dir).class_enrollments)


def approx_gpa_quantiles_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_gpa_quantiles_by_school(_report(spark, data_dir))


def stratified_report_sample(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    return approx.stratified_report_sample(_report(spark, data_dir), seed=seed)


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.student_identity_clusters(load_sources(spark, data_dir).students)


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    clusters = kept(identity.student_identity_clusters(src.students))
    return identity.person_records(clusters, src.class_enrollments, src.objectives, src.student_terms)


# Models ----------------------------------------------------------------------

def no_show_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)  # training data is checkpointed
    return models.no_show_risk_model(load_sources(spark, data_dir))


def gpa_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)
    return models.gpa_forecast_model(load_sources(spark, data_dir))
