"""Developmental-education eligibility and exemption, and Pell status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import code, sid, slot, year_of
from cohortflow.operators import latest_per_key
from cohortflow.plans.cohort import code_entries
from cohortflow.spec import DEFAULT_SPEC, PRE_SB1720, CohortSpec


def term_crosswalk_entries(code_tables: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Crosswalk entries with both slots: state term (slot 0) and local term (slot 1)."""
    return (
        code_entries(code_tables, spec.crosswalk_table)
        .select("code_id", slot("field_values", 0).alias("state_term"), slot("field_values", 1).alias("term"))
        .where(F.col("state_term").isNotNull() & F.col("term").isNotNull())
    )


def state_records(state_submissions: DataFrame, batch: str) -> DataFrame:
    """State rows of one batch with normalised ID and code; exact repeats once."""
    return (
        state_submissions.where(code("batch") == batch)
        .select(
            sid("student_id").alias("student_id"), "state_term", code("dev_ed_code").alias("dev_ed_code"),
            F.col("dev_ed_code").alias("_raw_code"),
        )
        .distinct()
    )


def mapped_submissions(submitted: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Submitted rows with their local term; rows of unmapped state terms drop out."""
    xw = crosswalk.select(F.rtrim("state_term").alias("_state_key"), "term")
    return submitted.join(xw, F.rtrim(submitted["state_term"]) == xw["_state_key"]).drop("_state_key")


def latest_state_submission(state_submissions: DataFrame, code_tables: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest mapped submitted row per student, with the count of mapped rows."""
    mapped = mapped_submissions(state_records(state_submissions, spec.submitted_batch),
                                term_crosswalk_entries(code_tables, spec))
    # Both the top row and the count are cut per task before the shuffle, so
    # a student with a huge share of the rows never meets in one task.
    top = latest_per_key(mapped, ["student_id"], [F.col("term").desc(), F.col("dev_ed_code").desc_nulls_last()])
    # state_records already holds distinct rows, so a count is a distinct count.
    counts = mapped.groupBy("student_id").agg(F.count(F.lit(1)).alias("submissions"))
    return top.join(counts, "student_id").select("student_id", "term", "dev_ed_code", "submissions")


def dev_ed_eligibility(
    student_ids: DataFrame | None, submitted: DataFrame, crosswalk: DataFrame, build: DataFrame,
) -> DataFrame:
    """Eligibility code per student: latest submitted record, else the state build.

    ``submitted`` and ``build`` are state records of the two batches (see
    ``state_records``), ``crosswalk`` the term crosswalk.  With
    ``student_ids`` (unique) every listed student gets at least one row;
    with None, every student of either batch does.  A latest submitted
    record decides alone, even with a NULL code; a blank code means the record
    predates the exemption law.  Without one, every distinct build code gives
    a row, and a student with neither gets one NULL row.
    """
    if student_ids is not None:
        ids = student_ids.select("student_id")
        submitted = submitted.join(ids, "student_id", "left_semi")
        build = build.join(ids, "student_id", "left_semi")
    mapped = mapped_submissions(submitted, crosswalk)
    latest = latest_per_key(mapped, ["student_id"], [F.col("term").desc(), F.col("dev_ed_code").desc_nulls_last()])
    latest = latest.select(
        "student_id",
        F.when(F.col("dev_ed_code") == "", F.lit(PRE_SB1720)).otherwise(F.col("dev_ed_code")).alias("dev_ed_code"),
    )
    # Build codes count only for students without a latest submitted record.
    fallback = build.select("student_id", "dev_ed_code").join(latest.select("student_id"), "student_id", "left_anti")
    candidates = latest.unionByName(fallback)
    joined = candidates if student_ids is None else ids.join(candidates, "student_id", "left")
    return joined.select("student_id", "dev_ed_code").distinct()


def dev_ed_by_any_id(
    student_ids: DataFrame, students: DataFrame, state_submissions: DataFrame, code_tables: DataFrame,
    spec: CohortSpec = DEFAULT_SPEC, slots: int = 4,
) -> DataFrame:
    """Eligibility code of each of ``student_ids`` (unique), also from records under the student's previous IDs.

    The latest mapped submission under any of the student's IDs counts: their own and
    the first ``slots`` previous ones of every record.  Of equal terms the own ID wins, then
    the greatest code (NULL last), then the least ID.  Without one, the least code of the
    state build under the own ID is taken.  Blank previous IDs match nothing.
    """
    ids = student_ids.select("student_id")
    own = ids.select("student_id", F.col("student_id").alias("matched_id"))
    previous = students.select(sid("student_id").alias("student_id"), F.explode(F.slice("prev_ids", 1, slots)).alias("_id")).select(
        "student_id", sid("_id").alias("matched_id")
    ).where("matched_id != ''").join(ids, "student_id", "left_semi")
    known = own.unionByName(previous).distinct()
    # One row for each ID: the greatest term, then the greatest code, with NULL lowest.
    mapped = mapped_submissions(state_records(state_submissions, spec.submitted_batch), term_crosswalk_entries(code_tables, spec))
    latest = mapped.groupBy(F.col("student_id").alias("matched_id")).agg(F.max(F.struct("term", "dev_ed_code")).alias("_latest"))
    best = latest_per_key(
        known.join(latest, "matched_id").select("student_id", "matched_id", "_latest.*"), ["student_id"],
        [F.col("term").desc(), (F.col("matched_id") == F.col("student_id")).desc(), F.col("dev_ed_code").desc_nulls_last(),
         F.col("matched_id").asc()],
    )
    build = state_records(state_submissions, spec.build_batch).groupBy("student_id").agg(F.min("dev_ed_code").alias("_build"))
    found = F.when(F.col("dev_ed_code") == "", F.lit(PRE_SB1720)).otherwise(F.col("dev_ed_code"))
    return ids.join(best, "student_id", "left").join(build, "student_id", "left").select(
        "student_id", F.when(F.col("matched_id").isNull(), F.col("_build")).otherwise(found).alias("dev_ed_code"),
        "term", "matched_id",
    )


def eligibility_code(state_submissions: DataFrame, crosswalk: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The report's eligibility code per student, in one pass over the state rows.

    Gives the least code of ``dev_ed_eligibility``: the latest submitted
    record's code (blank meaning pre-law) when the student has one, else the
    least state-build code.  Both batches are read once and reduced by one
    partial aggregation, so no per-student window or second scan is needed.
    """
    batch = code("batch")
    rows = state_submissions.where(batch.isin(spec.submitted_batch, spec.build_batch)).select(
        sid("student_id").alias("student_id"), F.rtrim("state_term").alias("_state_key"),
        code("dev_ed_code").alias("dev_ed_code"), (batch == spec.submitted_batch).alias("_submitted"),
    )
    xw = crosswalk.select(F.rtrim("state_term").alias("_xw_key"), "term")
    j = rows.join(xw, (rows["_state_key"] == xw["_xw_key"]) & rows["_submitted"], "left")
    # Struct order is term, then code with NULL lowest: the latest record,
    # ties to the greatest code with NULL last.
    agg = j.groupBy("student_id").agg(
        F.max(F.when(F.col("_submitted") & F.col("term").isNotNull(), F.struct("term", "dev_ed_code"))).alias("_latest"),
        F.min(F.when(~F.col("_submitted"), F.col("dev_ed_code"))).alias("_build_min"),
    )
    latest = F.col("_latest")["dev_ed_code"]
    return agg.select(
        "student_id",
        F.when(F.col("_latest").isNotNull(),
               F.when(latest == "", F.lit(PRE_SB1720)).otherwise(latest))
        .otherwise(F.col("_build_min")).alias("_dev_ed_code"),
    )


def unmapped_state_terms(state_submissions: DataFrame, code_tables: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    rows = state_submissions.where(code("batch") == spec.submitted_batch).select(
        "student_id", "state_term", "dev_ed_code", "batch"
    ).distinct()
    xw = term_crosswalk_entries(code_tables, spec).select(F.rtrim("state_term").alias("_k"))
    unmapped = rows.join(xw, F.rtrim(rows["state_term"]) == xw["_k"], "left_anti")
    return unmapped.groupBy("state_term").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(sid("student_id")).alias("students")
    )


def term_crosswalk(code_tables: DataFrame, state_submissions: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Crosswalk entries with how many distinct state rows use their state term."""
    rows = state_submissions.select("student_id", "state_term", "dev_ed_code", "batch").distinct()
    per_term = rows.groupBy(F.rtrim("state_term").alias("_k")).agg(F.count(F.lit(1)).alias("records"))
    xw = term_crosswalk_entries(code_tables, spec)
    out = xw.join(per_term, F.rtrim(xw["state_term"]) == per_term["_k"], "left")
    return out.select("code_id", "state_term", "term", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def dev_ed_exempted(pairs: DataFrame, placement_tests: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (student_id, grad_dt) pair (pairs unique): Exempted if a qualifying
    placement result exists, and the aid year after graduation."""
    pairs = pairs.select("student_id", "grad_dt")
    j = pairs.join(passed_placement(placement_tests, spec), "student_id", "left")
    return j.select(
        "student_id", "grad_dt",
        exempted_label("_passed").alias("dev_ed_exempted"),
        (year_of("grad_dt") + 1).cast("int").alias("aid_year"),
    )


def passed_placement(placement_tests: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Students with a qualifying placement result, flagged ``_passed``."""
    return (
        placement_tests.where(code("area").isin(*spec.placement_areas) & code("status").isin(*spec.placement_statuses))
        .select(sid("student_id").alias("student_id"))
        .distinct()
        .withColumn("_passed", F.lit(True))
    )


def exempted_label(passed: str):
    return F.when(F.col(passed), F.lit("Exempted")).otherwise(F.lit("Not Exempted"))


def pell_status_expr(found: str, flag: str):
    return (
        F.when(F.col(found).isNull(), F.lit("No FAFSA"))
        .when(code(flag) == "Y", F.lit("Pell Eligible"))
        .when(F.col(flag).isNull(), F.lit("Not Pell Eligible"))
    )


def pell_eligibility(pairs: DataFrame, aid_applications: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Pell status per (student_id, aid_year) for the looked-up aid years; one row per distinct status."""
    pairs = pairs.select("student_id", "aid_year").distinct()
    apps = aid_applications.where(F.col("aid_year").isin(*spec.aid_years)).select(
        sid("student_id").alias("student_id"), "aid_year", "pell_flag", F.lit(True).alias("_found")
    )
    j = pairs.join(apps, ["student_id", "aid_year"], "left")
    status = F.when(F.col("aid_year").isin(*spec.aid_years), pell_status_expr("_found", "pell_flag"))
    return j.select("student_id", "aid_year", status.alias("pell_status")).distinct()


def aid_status_all_years(aid_applications: DataFrame) -> DataFrame:
    """Pell status of every (student, aid year) from its latest correction."""
    apps = aid_applications.select(
        sid("student_id").alias("student_id"), "aid_year", "transaction_no", "application_id", "pell_flag"
    )
    top = latest_per_key(apps, ["student_id", "aid_year"],
                         [F.col("transaction_no").desc(), F.col("application_id").desc()])
    counts = apps.groupBy("student_id", "aid_year").agg(F.count(F.lit(1)).alias("applications"))
    top = top.join(counts, ["student_id", "aid_year"])
    status = F.when(code("pell_flag") == "Y", F.lit("Pell Eligible")).when(
        F.col("pell_flag").isNull(), F.lit("Not Pell Eligible"))
    return top.select("student_id", "aid_year", status.alias("pell_status"),
                      F.col("applications").cast("bigint"))


def placement_pass_by_area(placement_tests: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    t = placement_tests.select(code("area").alias("area"), code("status").alias("status"),
                               sid("student_id").alias("sid"))
    per_student = t.groupBy("area", "status", "sid").agg(F.count(F.lit(1)).alias("n"))
    out = per_student.groupBy("area", "status").agg(
        F.sum("n").cast("bigint").alias("tests"), F.count("sid").alias("students")
    )
    qualifies = F.col("area").isin(*spec.placement_areas) & F.coalesce(
        F.col("status").isin(*spec.placement_statuses), F.lit(False))
    return out.withColumn("qualifies", qualifies)


def pell_by_aid_year(aid_applications: DataFrame) -> DataFrame:
    per_student = aid_applications.groupBy(sid("student_id").alias("sid"), "aid_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(code("pell_flag") == "Y", 1).otherwise(0)).alias("eligible"),
        F.min(F.when(F.col("pell_flag").isNull(), 1).otherwise(0)).alias("all_missing"),
    )
    return per_student.groupBy("aid_year").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.sum("eligible").cast("bigint").alias("pell_eligible"),
        F.sum("all_missing").cast("bigint").alias("flag_missing"),
        F.sum("n").cast("bigint").alias("applications"),
    )
