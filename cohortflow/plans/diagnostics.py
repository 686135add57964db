"""Checks on the raw extract that explain surprises in the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cohortflow.functions import code, sid
from cohortflow.sources import Sources


def code_table_flatten(code_tables: DataFrame) -> DataFrame:
    """One row per code entry and list position; NULL and blank values kept."""
    return code_tables.select(
        "code_id", "table_name", "status", F.posexplode("field_values").alias("slot", "field_value")
    ).withColumn("slot", F.col("slot").cast("int"))


def duplicate_student_ids(students: DataFrame) -> DataFrame:
    """Student IDs held by two or more records, with their record IDs in order."""
    recs = students.select(sid("student_id").alias("student_id"), "record_id")
    counts = recs.groupBy("student_id").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") >= 2)
    # Lists are built only for repeated IDs, after the cheap count has found them.
    dup = recs.join(counts.select("student_id"), "student_id", "left_semi")
    lists = dup.groupBy("student_id").agg(F.sort_array(F.collect_list("record_id")).alias("record_ids"))
    return counts.join(lists, "student_id")


def orphan_class_rows(class_enrollments: DataFrame, students: DataFrame) -> DataFrame:
    classes = class_enrollments.select("enrollment_isn", sid("student_id").alias("student_id"), "eff_term")
    orphans = classes.join(students.select(sid("student_id").alias("student_id")), "student_id", "left_anti")
    return orphans.groupBy("student_id").agg(
        F.count_distinct("enrollment_isn").alias("class_rows"),
        F.min("eff_term").alias("first_term"),
        F.max("eff_term").alias("last_term"),
    )


def malformed_grad_dates(credentials: DataFrame) -> DataFrame:
    """Credentials whose graduation date is missing or not a calendar date YYYYMMDD."""
    g = F.col("grad_dt")
    valid = g.rlike("^[0-9]{8}$") & F.try_to_date(g, "yyyyMMdd").isNotNull()
    missing = g.isNull() | (F.trim(g) == "")
    return credentials.where(~F.coalesce(valid, F.lit(False))).select(
        "credential_isn", "student_id", "grad_dt",
        F.when(missing, F.lit("missing")).otherwise(F.lit("malformed")).alias("problem"),
    )


def course_term_enrollment(class_enrollments: DataFrame) -> DataFrame:
    """Registrations, drops and registered students of each course and term, exact repeats once."""
    # As repeats go first and students are counted as rows, no count is distinct, which would copy every row.
    # Few rows repeat, so they are dealt out first: grouping them before that would fill a task's memory for nothing.
    per_student = class_enrollments.select(
        "enrollment_isn", "course_id", "eff_term", sid("student_id").alias("sid"), code("txn_type").alias("_txn")
    ).repartition("course_id", "eff_term", "sid").distinct().groupBy("course_id", "eff_term", "sid").agg(
        F.count_if(F.col("_txn") != "D").alias("_registered"), F.count_if(F.col("_txn") == "D").alias("_dropped")
    )
    return per_student.groupBy("course_id", "eff_term").agg(
        F.sum("_registered").alias("registrations"), F.sum("_dropped").alias("drops"),
        F.count_if((F.col("_registered") > 0) & F.col("sid").isNotNull()).alias("students"),
    )


def class_enrollments_dedup(class_enrollments: DataFrame) -> DataFrame:
    """Distinct class rows, values as stored; NULLs compare equal."""
    return class_enrollments.distinct()


def _profile_one(name: str, df: DataFrame) -> DataFrame:
    exprs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        exprs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            blank = F.count_if(F.trim(c) == "")
        elif isinstance(f.dataType, ArrayType):
            blank = F.count_if(F.size(c) == 0)
        else:
            blank = F.lit(0).cast("bigint")
        exprs.append(blank.alias(f"_b{i}"))
    # One pass over the table, then unpivot the per-column counts.
    wide = df.agg(*exprs)
    stack = ", ".join(f"'{f.name.lower()}', `_n{i}`, `_b{i}`" for i, f in enumerate(fields))
    return wide.selectExpr(
        f"'{name}' AS table_name", "_rows AS row_count",
        f"stack({len(fields)}, {stack}) AS (column_name, null_count, blank_count)",
    ).select(
        "table_name", "column_name", F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"), F.col("blank_count").cast("bigint"),
    )


def source_profile(sources: Sources) -> DataFrame:
    """Rows, NULLs and blanks of every column of every table."""
    frames = [_profile_one(name, df) for name, df in sources.as_dict().items()]
    return reduce(lambda a, b: a.unionByName(b), frames)
