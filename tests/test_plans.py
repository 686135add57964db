"""Plan checks: the physical plans stay distributed and JVM-side."""

import re

import pytest

from cohortflow import jobs

LAZY = [
    "cohort_detail", "dev_ed_eligibility", "enrollment_span", "highest_award", "no_show_status", "latest_gpa",
    "term_enrollment_counts", "course_term_enrollment", "outcomes_by_school", "cohort_persistence",
    "student_term_history", "duplicate_student_ids", "multi_school_graduates",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_cartesian_python_or_single_partition(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "SinglePartition"):
        assert bad not in plan, bad


def test_report_scans_read_only_needed_columns(spark, sf0001):
    from cohortflow.plans.report import graduate_outcomes_report
    from cohortflow.sources import load_sources
    plan = _plan(graduate_outcomes_report(load_sources(spark, sf0001)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", plan)
    assert schemas
    for s in schemas:
        # Load timestamps, scores and test dates never feed the report.
        assert "loaded_at" not in s and "score" not in s and "test_date" not in s


def test_report_uses_partial_top_one(spark, sf0001):
    from cohortflow.plans.report import graduate_outcomes_report
    from cohortflow.sources import load_sources
    plan = _plan(graduate_outcomes_report(load_sources(spark, sf0001)))
    assert "WindowGroupLimit" in plan


def test_class_rows_are_filtered_before_their_first_shuffle(spark, sf0001):
    from cohortflow.plans.report import graduate_outcomes_report
    from cohortflow.sources import load_sources
    for df in (graduate_outcomes_report(load_sources(spark, sf0001)), jobs.enrollment_span(spark, sf0001), jobs.no_show_status(spark, sf0001)):
        lines = _plan(df).splitlines()
        scan = next(i for i, line in enumerate(lines) if "class_enrollments.parquet" in line)
        above = [line for line in reversed(lines[:scan]) if "Exchange hashpartitioning" in line or "LeftSemi" in line]
        assert "LeftSemi" in above[0] and "BroadcastHashJoin" in above[0]


def test_report_reads_objectives_once(spark, sf0001):
    from cohortflow.plans.report import graduate_outcomes_report
    from cohortflow.sources import load_sources
    plan = _plan(graduate_outcomes_report(load_sources(spark, sf0001)))
    assert plan.count("objectives.parquet") == 1 and plan.count("class_enrollments.parquet") == 1


def _above_class_rows(df):
    """Groupings, joins and shuffles over the scan of the class rows, nearest first."""
    lines = _plan(df).splitlines()
    scans = [i for i, line in enumerate(lines) if "class_enrollments.parquet" in line]
    assert len(scans) == 1
    return [line for line in reversed(lines[:scans[0]]) if re.search("Aggregate|Join|Exchange", line)]


def test_course_counts_deal_out_class_rows_before_grouping_them(spark, sf0001):
    assert "Exchange hashpartitioning" in _above_class_rows(jobs.course_term_enrollment(spark, sf0001))[0]


def test_course_sequences_shuffle_class_rows_once(spark, sf0001):
    above = _above_class_rows(jobs.course_sequence_flows(spark, sf0001))
    assert "Exchange hashpartitioning(student_id" in above[0]
    assert not any("Join" in line or "student_id" in line for line in above if "Exchange" in line or "Join" in line if line != above[0])
