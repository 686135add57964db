"""Fast estimates and audit samples.

Estimates use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which combine map-side and
shuffle one small sketch per group instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import code, sid


def _registrations(class_enrollments: DataFrame) -> DataFrame:
    return class_enrollments.where(code("txn_type") != "D")


def approx_distinct_students_per_term(class_enrollments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students per term (relative standard deviation ``rsd``)."""
    return _registrations(class_enrollments).groupBy("eff_term").agg(
        F.approx_count_distinct(sid("student_id"), rsd).alias("students_est")
    )


def approx_top_courses(class_enrollments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-registered courses with their registration counts.

    Courses are few next to rows, so per-course counts combine map-side into
    one small row per course and task; the counts are then exact and the
    top-k is taken with a bounded sort.
    """
    counts = _registrations(class_enrollments).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("registrations_est")
    )
    return counts.orderBy(F.col("registrations_est").desc(), F.col("course_id")).limit(k)


def approx_gpa_quantiles_by_school(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of latest GPA per school (rank error <= 1/accuracy)."""
    r = report.where(F.col("latest_gpa").isNotNull())
    q = F.percentile_approx("latest_gpa", [0.5, 0.9], accuracy)
    return r.groupBy("school_code").agg(F.count(F.lit(1)).alias("graduates"), q.alias("_q")).select(
        "school_code", "graduates", F.col("_q")[0].alias("gpa_p50"), F.col("_q")[1].alias("gpa_p90")
    )


def stratified_sample(df: DataFrame, stratum: str, key: str, per_stratum: int, seed: int | Column) -> DataFrame:
    """Up to ``per_stratum`` rows of each stratum, every row equally likely.

    Rows are ranked inside their stratum by a seeded hash of ``key``, a
    random permutation that does not depend on partitioning, so a seed
    always gives the same sample.  The ranked top-k is cut per task before
    the shuffle, so even a huge stratum sends only ``per_stratum`` rows per
    task.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    w = Window.partitionBy(stratum).orderBy(F.xxhash64(seed_col, F.col(key)), F.col(key))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_stratum).drop("_rn")


def stratified_report_sample(report: DataFrame, per_school: int = 10, seed: int = 17) -> DataFrame:
    sample = stratified_sample(report, "school_code", "student_id", per_school, seed)
    return sample.select("student_id", "school_code", "school_name", "grad_dt", "attendance_status", "latest_gpa")
