"""Clean stored tables: what is rejected, and that the report does not change."""

import json

from cohortflow import jobs
from cohortflow.plans.intake import JOB, source_intake
from cohortflow.plans.report import graduate_outcomes_report
from cohortflow.sources import SCHEMAS, load_sources
from cohortflow.sources.store import Run
from tests.builders import diploma, make_sources, student
from tests.compare import normalized


def test_rejects_rows_that_refer_to_nothing(spark, tmp_path):
    def registration(isn, i):
        return dict(enrollment_isn=isn, student_id=i, course_id="ENC1101", eff_term="20143")

    src = make_sources(
        spark, students=[student("A ", 1, prev_ids=["P", None]), student("B", 2)],
        credentials=[diploma(1, "A"), diploma(1, "A"), diploma(2, "A", inst="0"), diploma(3, "Z", inst="0")],
        class_enrollments=[registration(1, "P  "), registration(2, "Z"), registration(1, "P  ")],
        class_grades=[dict(enrollment_isn=i, grade="A", credit_hours=3.0) for i in (1, 2, 3)],
        birth_dates=[dict(record_id=1), dict(record_id=9, birth_dt="20000101")],
    )
    found = {r[0]: tuple(r[1:]) for r in source_intake(src, Run(spark, JOB, root=str(tmp_path)), 2).collect()}
    assert set(found) == set(SCHEMAS)
    assert found["credentials"] == (4, 1, 2, 1) and found["class_enrollments"] == (3, 1, 1, 1)
    assert found["class_grades"] == (3, 0, 2, 1) and found["birth_dates"] == (2, 0, 1, 1) and found["objectives"] == (0, 0, 0, 0)
    rejected = {(r.table_name, r.reason, json.loads(r.row).get("credential_isn")) for r in spark.table(f"{JOB}.rejected").collect()}
    assert ("credentials", "unknown school", 2) in rejected and ("credentials", "unknown student", 3) in rejected
    assert [r.student_id for r in spark.table(f"{JOB}.class_enrollments").collect()] == ["P"]


def test_report_is_the_same_from_the_stored_tables(spark, sf0001):
    counts = jobs.source_intake(spark, sf0001).collect()
    assert all(r.rows_read == r.repeats + r.rejected + r.stored and r.repeats >= 0 for r in counts)
    clean = load_sources(spark, locations={t: f"table:{JOB}.{t}" for t in SCHEMAS})
    got, want = (normalized(graduate_outcomes_report(s).collect()) for s in (clean, load_sources(spark, sf0001)))
    assert got == want
