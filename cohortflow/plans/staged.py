"""The report as a chain of stored stages that a stopped run can resume.

Each stage is written under its own name before the next stage reads it
back, which also cuts the query lineage between stages, so a lost executor
costs at most the stage in flight.  A finished run names its stages in the
catalog, where later work finds them as ``report_stages.<stage>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions import decode_labels
from cohortflow.plans import attendance, awards, cohort, deved, enrollment
from cohortflow.plans.report import REPORT_COLUMNS
from cohortflow.sources import Sources
from cohortflow.sources.store import Run
from cohortflow.spec import DEFAULT_SPEC, DEV_ED_LABELS, CohortSpec

JOB = "report_stages"
STAGES = (
    "award_rank_lookup", "cohort_school_pick", "cohort_detail", "ethnicity_classify", "previous_ids_wide",
    "dev_ed_eligibility", "dev_ed_exempted", "pell_eligibility", "enrollment_span", "highest_award", "award_count",
    "no_show_status", "latest_gpa", "graduate_outcomes_report",
)


def staged_outcomes_report(sources: Sources, run: Run, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Run (or resume) every stage of ``run``, publish them together and return the stored report."""
    ranks = run.stage("award_rank_lookup", lambda: cohort.award_rank_lookup(sources.code_tables, sources.programs, spec))
    pick = run.stage("cohort_school_pick", lambda: cohort.school_pick(sources, spec))
    # The rows with every field that later stages need; the detail stage shows some of them.
    rows = run.stage("cohort_rows", lambda: cohort.cohort_rows_at(sources, pick, spec))
    run.stage("cohort_detail", lambda: cohort.cohort_detail(rows))
    ids = rows.select("student_id").distinct()
    pairs = rows.select("student_id", "grad_dt").distinct()
    ethnicity = run.stage("ethnicity_classify", lambda: cohort.ethnicity_classify(rows))
    run.stage("previous_ids_wide", lambda: cohort.previous_ids_wide(rows))
    eligibility = run.stage("dev_ed_eligibility", lambda: deved.dev_ed_eligibility(
        ids,
        deved.state_records(sources.state_submissions, spec.submitted_batch),
        deved.term_crosswalk_entries(sources.code_tables, spec),
        deved.state_records(sources.state_submissions, spec.build_batch),
    ))
    exempted = run.stage("dev_ed_exempted", lambda: deved.dev_ed_exempted(pairs, sources.placement_tests, spec))
    run.stage("pell_eligibility", lambda: deved.pell_eligibility(exempted, sources.aid_applications, spec))

    def span_stage():
        classified = enrollment.classified_classes(
            sources.class_enrollments, sources.fee_exemptions, sources.code_tables, spec)
        return enrollment.enrollment_span(pairs, *enrollment.span_facts(classified))

    span = run.stage("enrollment_span", span_stage)
    highest = run.stage("highest_award", lambda: awards.highest_award(rows, sources.objectives, ranks))
    counts = run.stage("award_count", lambda: awards.award_count(ids, sources.objectives))

    def base_stage():
        # The base row's record and grad_dt come from the highest-award stage.
        h = highest.select("student_id", "record_id", "grad_dt", "diploma_type")
        cond = [h[c].eqNullSafe(rows[c]) for c in ("student_id", "record_id", "grad_dt", "diploma_type")]
        return h.join(rows, cond).select(rows["*"]).dropDuplicates(["student_id"])

    attended = run.stage("no_show_status", lambda: attendance.no_show_status(base_stage(), span, sources.objectives, spec))
    gpa = run.stage("latest_gpa", lambda: attendance.latest_gpa(ids, sources.student_terms))

    def report_stage():
        base = base_stage()
        code = eligibility.groupBy("student_id").agg(F.min("dev_ed_code").alias("_code"))
        j = (
            base.join(ethnicity.select("credential_isn", "record_id", "ethnicity"), ["credential_isn", "record_id"])
            .join(code, "student_id", "left")
            .join(exempted.select("student_id", "grad_dt", "dev_ed_exempted"), ["student_id", "grad_dt"], "left")
            .join(span.select("student_id", "grad_dt", "last_dual_term", "first_term", "last_term"),
                  ["student_id", "grad_dt"], "left")
            .join(highest.select("student_id", "highest_award"), "student_id", "left")
            .join(counts, "student_id", "left")
            .join(attended, "student_id", "left")
            .join(gpa, "student_id", "left")
        )
        return j.select(
            "student_id", F.col("sex").alias("gender"), "ethnicity", "school_name", "school_code", "grad_dt",
            "diploma_type", decode_labels("_code", DEV_ED_LABELS).alias("dev_ed_eligibility"),
            "dev_ed_exempted", "last_dual_term", "first_term", "last_term", "highest_award",
            F.coalesce("award_count", F.lit(0)).cast("bigint").alias("award_count"), "attendance_status",
            F.col("latest_gpa").cast("double").alias("latest_gpa"),
        )

    out = run.stage("graduate_outcomes_report", report_stage).select(*REPORT_COLUMNS)
    run.publish()
    return out


def stage_catalog(spark: SparkSession) -> DataFrame:
    """Rows and distinct students of every stage of the newest run, read from the tables by name."""
    counts = []
    for name in STAGES:
        table = spark.table(f"{JOB}.{name}")
        by = "student_id" if "student_id" in table.columns else F.lit(None).cast("string").alias("student_id")
        students = F.count("student_id") if "student_id" in table.columns else F.lit(None).cast("bigint")
        counts.append(table.groupBy(by).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(name).alias("stage_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            students.alias("student_count"),
        ))
    return reduce(DataFrame.unionByName, counts)
