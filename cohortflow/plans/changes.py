"""What rows that arrived late have changed in the outcomes report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import sid
from cohortflow.plans.report import REPORT_COLUMNS, graduate_outcomes_report
from cohortflow.sources import Sources
from cohortflow.spec import DEFAULT_SPEC, CohortSpec


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, column_name, old_value, new_value`` for each value that differs; NULL differs from every value.

    Both tables have the same columns and each key once; keys found in one of them only give no row.
    """
    names = [c for c in new.columns if c != key]
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), old[c].cast("string").alias("old_value"), new[c].cast("string").alias("new_value"))
        for c in names
    ])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return old.join(new, old[key] == new[key]).select(new[key], F.explode(changed).alias("_c")).select(key, "_c.*")


def report_changes_since(sources: Sources, since: dt.datetime, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Report values that class rows loaded at ``since`` or later have changed.

    Only students with such rows can differ, so the report is run for them alone: once
    without those rows, as it stood then, and once with them.
    """
    late = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    classes = sources.class_enrollments
    touched = classes.where(late).select(sid("student_id").alias("student_id")).distinct().checkpoint()
    narrowed = sources.of_students(touched)
    # The earlier run cannot know rows whose load time is missing.
    then = narrowed.replace(class_enrollments=narrowed.class_enrollments.where(~late))
    old, new = (graduate_outcomes_report(s, spec).select(*REPORT_COLUMNS) for s in (then, narrowed))
    return differences(old, new, "student_id")
