"""Course reports: success rates, student histories, aid progress, course sequences and exempt students.

All start from class registrations that were not dropped, exact repeats once, and
most look up the final grade by registration number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.text import case_classify, code, is_nonblank, sid
from cohortflow.plans.enrollment import CLASS_KEY, exemption_keys
from cohortflow.spec import PRE_SB1720

POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}
PASSED = ("A", "B", "C", "D")
GRADED = (*POINTS, "W", "I")  # W withdrawn, I incomplete
# First letters of a subject's course IDs, and the placement areas and results that exempt from its preparatory courses.
SUBJECTS = {"English": ("ENC", ("ENG", "REA")), "Maths": ("MAC", ("MAT",))}
PLACED = ("F", "Z")
MIN_COMPLETED, MIN_GPA = 0.67, 2.0  # shares of attempted hours, and grade points, that aid asks for


def registrations(class_enrollments: DataFrame) -> DataFrame:
    """Class rows that were not dropped, exact repeats once; a row without a transaction type is left out."""
    return class_enrollments.where(code("txn_type") != "D").select(
        "enrollment_isn", "student_id", "course_id", "eff_term"
    ).distinct()


def _grades(class_grades: DataFrame) -> DataFrame:
    return class_grades.select("enrollment_isn", code("grade").alias("grade"), "credit_hours")


def course_success_rates(
    class_enrollments: DataFrame, class_grades: DataFrame, fee_exemptions: DataFrame
) -> DataFrame:
    """Completion and pass rates per course and term, dual enrolment apart from the rest."""
    keyed = registrations(class_enrollments).withColumns({
        "student_id": sid("student_id"), "_course_key": code("course_id"), "_term_key": F.rtrim("eff_term"),
    })
    rows = keyed.join(exemption_keys(fee_exemptions), list(CLASS_KEY), "left").withColumn(
        "is_dual", F.col("_all_have_student").isNotNull()
    ).join(_grades(class_grades), "enrollment_isn", "left")

    def having(grades) -> Column:
        return F.count_if(F.col("grade").isin(*grades))

    return rows.groupBy("course_id", "eff_term", "is_dual").agg(
        F.count(F.lit(1)).alias("registrations"), having(GRADED).alias("graded"),
        having(POINTS).alias("completed"), having(PASSED).alias("passed"),
    ).withColumns({
        "completion_rate": F.try_divide("completed", "graded"), "pass_rate": F.try_divide("passed", "completed"),
    })


def student_course_history(class_enrollments: DataFrame, class_grades: DataFrame) -> DataFrame:
    """Attempts of each student at each course, with the grade of the last graded term."""
    grade = F.when(is_nonblank("grade"), F.col("grade"))
    by_term = registrations(class_enrollments).join(_grades(class_grades), "enrollment_isn", "left").groupBy(
        sid("student_id").alias("student_id"), F.rtrim("course_id").alias("course_id"), "eff_term"
    ).agg(F.count(F.lit(1)).alias("n"), F.min(grade).alias("grade"))
    last = F.max(F.when(F.col("grade").isNotNull(), F.struct("eff_term", "grade")))
    return by_term.groupBy("student_id", "course_id").agg(
        F.sum("n").alias("attempts"), last["eff_term"].alias("last_grade_term"), last["grade"].alias("last_grade"),
        (F.count(F.lit(1)) > 1).alias("repeated"),
    )


def aid_progress_check(aid_applications: DataFrame, class_enrollments: DataFrame, class_grades: DataFrame) -> DataFrame:
    """Whether each applicant's grades and completed hours before the aid year allow aid."""
    def hours(grades) -> Column:
        return F.sum(F.when(F.col("grade").isin(*grades), F.col("credit_hours")).otherwise(0.0))

    points = sum((F.when(F.col("grade") == g, p * F.col("credit_hours")).otherwise(0.0) for g, p in POINTS.items()), F.lit(0.0))
    terms = registrations(class_enrollments).join(_grades(class_grades), "enrollment_isn").groupBy(
        sid("student_id").alias("student_id"), "eff_term"
    ).agg(
        hours(GRADED).alias("attempted"), hours(PASSED).alias("completed"), hours(POINTS).alias("counted"),
        F.sum(points).alias("points"),
    )
    applied = aid_applications.select(sid("student_id").alias("student_id"), "aid_year").distinct()
    before = F.col("eff_term") < F.concat((F.col("aid_year") - 1).cast("string"), F.lit("3"))
    joined = applied.join(
        terms.withColumnRenamed("student_id", "_student"), (F.col("student_id") == F.col("_student")) & before, "left"
    )
    total = {c: F.coalesce(F.sum(c), F.lit(0.0)) for c in ("attempted", "completed")}
    sums = joined.groupBy("student_id", "aid_year").agg(
        total["attempted"].alias("attempted_hours"), total["completed"].alias("completed_hours"),
        F.try_divide(F.sum("points"), F.sum("counted")).alias("gpa"),
    )
    enough = (F.try_divide("completed_hours", "attempted_hours") >= MIN_COMPLETED) & (F.col("gpa") >= MIN_GPA)
    return sums.withColumn("meets_progress", (F.col("attempted_hours") == 0) | F.coalesce(enough, F.lit(False)))


def course_sequence_flows(class_enrollments: DataFrame) -> DataFrame:
    """Moves from each course to the courses of the same student's next term.

    The rows are dealt out by student once.  All that follows, up to the counts per
    pair of courses, stays within a student and needs neither a join nor a shuffle.
    """
    taken = class_enrollments.where(code("txn_type") != "D").select(
        sid("student_id").alias("student_id"), F.struct(F.rtrim("course_id").alias("id")).alias("course"), "eff_term"
    ).where("student_id is not null and eff_term is not null").repartition("student_id")
    terms = taken.groupBy("student_id", "eff_term").agg(F.collect_set("course").alias("courses"))
    in_order = Window.partitionBy("student_id").orderBy("eff_term")
    left = terms.withColumn("next", F.lead("courses").over(in_order)).where("next is not null")
    # Besides its moves, each course left has one row without a next course, which counts how often it was left.
    moves = left.select("student_id", F.explode("courses").alias("course"), "next").select(
        "student_id", F.col("course.id").alias("course_id"), F.explode(F.concat("next", F.array(F.lit(None)))).alias("next")
    ).select("student_id", "course_id", F.col("next").isNull().alias("_leaving"), F.col("next.id").alias("next_course_id"))
    of_student = Window.partitionBy("student_id", "course_id", "_leaving", "next_course_id").orderBy("student_id")
    pairs = moves.withColumn("_nth", F.row_number().over(of_student)).groupBy("course_id", "_leaving", "next_course_id").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if(F.col("_nth") == 1).alias("students")
    )
    times_left = F.max(F.when(F.col("_leaving"), F.col("moves"))).over(Window.partitionBy("course_id"))
    return pairs.where("course_id is not null").withColumn("_left", times_left).where("not _leaving").select(
        "course_id", "next_course_id", "moves", "students", (F.col("moves") / F.col("_left")).alias("share")
    )


def _subject(column: str, belongs: Callable[[str, tuple[str, ...]], Column]) -> Column:
    """The subject whose course letters and placement areas ``belongs`` accepts, else NULL."""
    return case_classify([(belongs(letters, areas), name) for name, (letters, areas) in SUBJECTS.items()]).alias(column)


def exemption_course_outcomes(
    regular: DataFrame, class_grades: DataFrame, latest_submission: DataFrame, placement_tests: DataFrame,
) -> DataFrame:
    """How students did in their first college course of English and of maths, by what exempted them before.

    ``regular`` are regular registrations, ``latest_submission`` each student's latest
    submitted state record.  A student without one has a NULL exemption code.
    """
    first = regular.select("*", _subject("subject", lambda letters, _: code("course_id").startswith(letters))).where(
        "subject is not null"
    ).groupBy("student_id", "subject").agg(F.min(F.struct("eff_term", "enrollment_isn"))["enrollment_isn"].alias("enrollment_isn"))
    placed = placement_tests.where(code("status").isin(*PLACED)).select(
        sid("student_id").alias("student_id"), _subject("subject", lambda _, areas: code("area").isin(*areas)),
    ).where("subject is not null").distinct().withColumn("_placed", F.lit(True))
    exempt = latest_submission.select(
        "student_id", F.when(F.trim("dev_ed_code") == "", PRE_SB1720).otherwise(F.col("dev_ed_code")).alias("dev_ed_code")
    )
    rows = first.join(_grades(class_grades), "enrollment_isn", "left").join(placed, ["student_id", "subject"], "left").join(
        exempt, "student_id", "left"
    )
    return rows.groupBy("subject", "dev_ed_code", F.coalesce("_placed", F.lit(False)).alias("placement_passed")).agg(
        F.count(F.lit(1)).alias("students"), F.count_if(F.col("grade").isin(*GRADED)).alias("graded"),
        F.count_if(F.col("grade").isin(*PASSED)).alias("passed"),
    ).withColumn("pass_rate", F.try_divide("passed", "graded"))
