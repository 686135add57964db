"""Declared schemas of the student-records extract, one per table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()
LIST = ArrayType(StringType(), True)

SCHEMAS: dict[str, StructType] = {
    "students": _s(
        ("record_id", L), ("student_id", S), ("sex", S), ("ethnicity_flag", S),
        ("races", LIST), ("prev_ids", LIST), ("cr_appl_dt", S), ("cr_readmit_term", S),
        ("vc_readmit_term", S), ("vc_appl_dt", S), ("ba_appl_dt", S), ("ba_readmit_term", S),
    ),
    "institutions": _s(("inst_id", S), ("school_name", S), ("school_code", S), ("sector", S)),
    "credentials": _s(
        ("credential_isn", L), ("student_id", S), ("inst_id", S), ("credential_cd", S),
        ("grad_dt", S), ("diploma_type", S),
    ),
    "code_tables": _s(("code_id", L), ("table_name", S), ("status", S), ("field_values", LIST)),
    "programs": _s(
        ("program_isn", L), ("program_id", S), ("award_type", S), ("eff_term", S),
        ("end_term", S), ("program_name", S),
    ),
    "state_submissions": _s(("student_id", S), ("state_term", S), ("dev_ed_code", S), ("batch", S)),
    "placement_tests": _s(
        ("test_isn", L), ("student_id", S), ("area", S), ("status", S), ("test_date", S),
        ("score", L),
    ),
    "aid_applications": _s(
        ("application_id", L), ("aid_year", I), ("student_id", S), ("transaction_no", I),
        ("pell_flag", S),
    ),
    "class_enrollments": _s(
        ("enrollment_isn", L), ("student_id", S), ("course_id", S), ("eff_term", S),
        ("txn_type", S), ("credit_type", S), ("loaded_at", TimestampNTZType()),
    ),
    "fee_exemptions": _s(
        ("exemption_isn", L), ("applied_student_id", S), ("student_id", S), ("course_ref", S),
        ("eff_term", S), ("fee_type", S), ("exemption_cd", S),
    ),
    "objectives": _s(
        ("objective_isn", L), ("student_id", S), ("program_id", S), ("award_type", S),
        ("eff_term", S), ("grad_term", S),
    ),
    "student_terms": _s(
        ("term_isn", L), ("student_id", S), ("term", S), ("gpa", D), ("credit_hours", D),
    ),
    "class_grades": _s(("enrollment_isn", L), ("grade", S), ("credit_hours", D)),
    "birth_dates": _s(("record_id", L), ("birth_dt", S)),
}

# The tables behind the outcomes report; the others serve single reports only.
TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in ("class_grades", "birth_dates"))

# Tables that hold rows of single students, and the column naming the student.
STUDENT_KEYS = {
    "students": "student_id",
    "credentials": "student_id",
    "state_submissions": "student_id",
    "placement_tests": "student_id",
    "aid_applications": "student_id",
    "class_enrollments": "student_id",
    "fee_exemptions": "applied_student_id",
    "objectives": "student_id",
    "student_terms": "student_id",
}
