"""Cohort selection: award ranks, the picked school, cohort rows, ethnicity.

The cohort is built once as *cohort rows*: every qualifying credential at the
student's picked school joined to every student record of that ID.  The
student record travels with the row (races, previous IDs, application
fields), so later stages need no second join to ``students``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import code, int_or_zero, is_blank, is_nonblank, sid, slot
from cohortflow.operators import keep_group_max
from cohortflow.spec import DEFAULT_SPEC, CohortSpec
from cohortflow.sources import Sources

# Race codes counted by the ethnicity rule, in the order they are tried.
RACE_CODES = ("W", "A", "B", "I", "P")
APPLICATION_FIELDS = (
    "cr_appl_dt", "cr_readmit_term", "vc_readmit_term", "vc_appl_dt", "ba_appl_dt", "ba_readmit_term",
)


def code_entries(code_tables: DataFrame, table_name: str) -> DataFrame:
    """Entries of one generic code table, matching its name ignoring case."""
    return code_tables.where(code("table_name") == table_name)


def current_programs(programs: DataFrame) -> DataFrame:
    """Programme versions in force: non-blank start term, blank end term."""
    return programs.where(is_nonblank("eff_term") & is_blank("end_term"))


def award_rank_lookup(code_tables: DataFrame, programs: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct (award_type, award_rank) of active award-level entries offered by a current programme."""
    entries = code_entries(code_tables, spec.award_table).where(code("status") == spec.active_status)
    ranks = entries.select(
        slot("field_values", spec.award_type_slot).alias("award_type"),
        slot("field_values", spec.award_rank_slot).alias("rank_text"),
    ).where(F.col("award_type").isNotNull() & F.col("rank_text").isNotNull())
    offered = current_programs(programs).select(code("award_type").alias("_key"))
    return (
        ranks.join(offered, code(ranks["award_type"]) == offered["_key"], "left_semi")
        .select("award_type", int_or_zero("rank_text").alias("award_rank"))
        .distinct()
    )


def cohort_schools(institutions: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    cond = (code("sector") == spec.sector) & F.col("school_code").isNotNull()
    if spec.county_prefixes:
        cond = cond & reduce(lambda a, b: a | b, [F.col("school_code").startswith(p) for p in spec.county_prefixes])
    return institutions.where(cond).select(
        F.rtrim("inst_id").alias("inst_id"), "school_code", "school_name"
    )


def qualifying_credentials(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Cohort credentials: diploma code, month and year tests, school of the cohort."""
    cred = sources.credentials.where(
        (code("credential_cd") == spec.credential_code)
        & F.substring("grad_dt", 5, 2).isin(*spec.grad_months)
        & F.substring("grad_dt", 1, 4).isin(*spec.grad_years)
    ).select(
        "credential_isn", sid("student_id").alias("student_id"), F.rtrim("inst_id").alias("inst_id"),
        "grad_dt", "diploma_type",
    )
    # Schools are a small fixed dimension; Spark broadcasts them by size.
    return cred.join(cohort_schools(sources.institutions, spec), "inst_id")


def _student_records(students: DataFrame) -> DataFrame:
    return students.select(
        "record_id", sid("student_id").alias("student_id"), "sex", "ethnicity_flag", "races", "prev_ids",
        *APPLICATION_FIELDS,
    )


def cohort_rows(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Qualifying credentials at the picked school, one row per credential and record.

    Joining the records first also applies the rule that the student must have
    a record.  The picked school is the greatest qualifying ``inst_id`` of the
    student in text order.
    """
    qualifying = qualifying_credentials(sources, spec)
    joined = qualifying.join(_student_records(sources.students), "student_id")
    return keep_group_max(joined, ["student_id"], "inst_id")


def cohort_rows_at(sources: Sources, pick: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Cohort rows from a stored school pick (``student_id``, ``inst_id``)."""
    joined = qualifying_credentials(sources, spec).join(pick.select("student_id", "inst_id"), ["student_id", "inst_id"])
    return joined.join(_student_records(sources.students), "student_id")


def school_pick(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Greatest qualifying school per student with a student record."""
    q = qualifying_credentials(sources, spec).join(
        sources.students.select(sid("student_id").alias("student_id")), "student_id", "left_semi"
    )
    return q.groupBy("student_id").agg(F.max("inst_id").alias("inst_id"))


def cohort_school_pick(rows: DataFrame) -> DataFrame:
    return rows.groupBy("student_id").agg(F.max("inst_id").alias("inst_id"))


def cohort_detail(rows: DataFrame) -> DataFrame:
    return rows.select(
        "credential_isn", "record_id", "student_id", "school_code", "school_name", "grad_dt",
        "diploma_type", "sex", "ethnicity_flag",
    )


def race_count(races: str, race: str):
    """How many list elements equal ``race``, ignoring case and trailing spaces."""
    return F.size(F.filter(F.col(races), lambda x: F.upper(F.rtrim(x)) == race))


def ethnicity_expr(flag: str = "ethnicity_flag", races: str = "races"):
    """H for the Hispanic flag, else the one counted race entry, M for several and X for none."""
    counted = F.filter(F.transform(races, lambda x: F.upper(F.rtrim(x))), lambda x: x.isin(*RACE_CODES))
    by_race = F.when(F.size(counted) > 1, F.lit("M")).otherwise(F.coalesce(F.get(counted, F.lit(0)), F.lit("X")))
    return F.when(code(flag) == "H", F.lit("H")).otherwise(by_race)


def ethnicity_classify(rows: DataFrame) -> DataFrame:
    return rows.select("credential_isn", "record_id", "student_id", ethnicity_expr().alias("ethnicity"))


def race_counts(students: DataFrame) -> DataFrame:
    """Per record: count of each race code, and of every other element."""
    counts = {f"race_{r.lower()}": race_count("races", r) for r in (*RACE_CODES, "X")}
    cols = [c.cast("bigint").alias(name) for name, c in counts.items()]
    known = reduce(lambda a, b: a + b, counts.values())
    return students.select("record_id", *cols, (F.size("races") - known).cast("bigint").alias("race_other"))


def previous_ids_wide(rows: DataFrame, slots: int = 4) -> DataFrame:
    recs = rows.select("record_id", "student_id", "prev_ids").dropDuplicates(["record_id"])
    return recs.select(
        "record_id", "student_id", *[slot("prev_ids", i).alias(f"prev_id_{i + 1}") for i in range(slots)]
    )


def multi_school_graduates(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Graduates with qualifying credentials at two or more schools: picked vs latest."""
    q = qualifying_credentials(sources, spec).join(
        sources.students.select(sid("student_id").alias("student_id")), "student_id", "left_semi"
    )
    return (
        q.groupBy("student_id")
        .agg(
            F.count_distinct("inst_id").alias("schools"),
            F.max("inst_id").alias("picked_inst_id"),
            F.max(F.struct("grad_dt", "inst_id"))["inst_id"].alias("latest_inst_id"),
        )
        .where(F.col("schools") >= 2)
    )
