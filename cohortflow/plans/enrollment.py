"""Regular and dual enrolment, and the term span of each cohort student.

Every class row is classified in one pass: a single join against the
exemption keys (aggregated per class key first, so a class matching several
exemptions stays one row) yields both the dual flag and the regular flag.
Spans are then pre-aggregated per student, and per student and year, before
they meet the cohort, so the large class table is never joined to wide
cohort rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import code, sid, slot
from cohortflow.plans.cohort import code_entries
from cohortflow.spec import DEFAULT_SPEC, NEVER, CohortSpec

CLASS_KEY = ("student_id", "_course_key", "_term_key")


def dual_exemption_filter(spec: CohortSpec = DEFAULT_SPEC):
    """Fee exemptions that mark dual enrolment: matriculation fee and a dual code."""
    cd = code("exemption_cd")
    head2 = F.rtrim(F.substring(cd, 1, 2))
    head4 = F.substring(cd, 1, 4)
    return (code("fee_type") == spec.exemption_fee_type) & (
        head2.isin(*spec.dual_codes_2) | head4.isin(*spec.dual_codes_4)
    )


def qualifying_exemptions(fee_exemptions: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    return fee_exemptions.where(dual_exemption_filter(spec)).select(
        "*",
        sid("applied_student_id").alias("_sid"),
        code(F.substring("course_ref", 1, 10)).alias("_course_key"),
        F.rtrim("eff_term").alias("_term_key"),
    )


def exemption_keys(fee_exemptions: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per class key with a qualifying exemption.

    ``_all_have_student`` is true when every qualifying exemption of the key
    has a student_id; only then does the exemption stop the class from
    counting as regular.
    """
    return (
        qualifying_exemptions(fee_exemptions, spec)
        .groupBy(F.col("_sid").alias("student_id"), "_course_key", "_term_key")
        .agg(F.bool_and(F.col("student_id").isNotNull()).alias("_all_have_student"))
    )


def college_credit_types(code_tables: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Credit types of active CRED-TYPE entries flagged as college credit."""
    entries = code_entries(code_tables, spec.credit_table).where(code("status") == spec.active_status)
    return (
        entries.where(code(slot("field_values", spec.credit_flag_slot)) == spec.credit_flag_value)
        .select(code(slot("field_values", 0)).alias("_credit_key"))
        .where(F.col("_credit_key").isNotNull())
        .distinct()
    )


def classified_classes(
    class_enrollments: DataFrame, fee_exemptions: DataFrame, code_tables: DataFrame,
    spec: CohortSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Class rows with ``is_regular`` and ``is_dual`` flags (exact repeats kept)."""
    classes = class_enrollments.select(
        "enrollment_isn", sid("student_id").alias("student_id"), "course_id", "eff_term",
        code("txn_type").alias("_txn"), code("credit_type").alias("_credit_key"),
        code("course_id").alias("_course_key"), F.rtrim("eff_term").alias("_term_key"),
    )
    credit = college_credit_types(code_tables, spec).withColumn("_college", F.lit(True))
    j = classes.join(exemption_keys(fee_exemptions, spec), list(CLASS_KEY), "left").join(
        credit, "_credit_key", "left"
    )
    active = F.coalesce(F.col("_txn") != "D", F.lit(False))
    dual = active & F.col("_all_have_student").isNotNull()
    regular = active & F.coalesce(F.col("_college"), F.lit(False)) & ~F.coalesce(F.col("_all_have_student"), F.lit(False))
    return j.select("enrollment_isn", "student_id", "course_id", "eff_term",
                    regular.alias("is_regular"), dual.alias("is_dual"))


def regular_enrollments(classified: DataFrame) -> DataFrame:
    return (classified.where("is_regular")
            .select("enrollment_isn", "student_id", "course_id", "eff_term")
            .distinct())  # repeated rows are exact copies


def dual_enrollments(classified: DataFrame) -> DataFrame:
    return (classified.where("is_dual")
            .select("enrollment_isn", "student_id", "course_id", "eff_term")
            .distinct())  # repeated rows are exact copies


def span_facts(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregated spans: last dual term per student; first/last regular term per student and year."""
    dual_last = classified.where("is_dual").groupBy("student_id").agg(F.max("eff_term").alias("last_dual_term"))
    regular_years = (
        classified.where("is_regular")
        .groupBy("student_id", F.substring("eff_term", 1, 4).alias("_year"))
        .agg(F.min("eff_term").alias("_first"), F.max("eff_term").alias("_last"))
    )
    return dual_last, regular_years


def span_summary(classified: DataFrame) -> DataFrame:
    """Per student, in one aggregation: the last dual term and the set of regular terms.

    A student's term set holds distinct terms only, so its size is bounded by
    the calendar however many classes the student takes; the set is built
    map-side before the shuffle, so a student with a huge share of the rows
    sends few values.
    """
    return (
        classified.where(F.col("is_dual") | F.col("is_regular"))
        .groupBy("student_id")
        .agg(
            F.max(F.when(F.col("is_dual"), F.col("eff_term"))).alias("last_dual_term"),
            F.collect_set(F.when(F.col("is_regular"), F.col("eff_term"))).alias("_regular_terms"),
        )
    )


def span_columns(summary_terms: str, last_dual: str, grad_dt: str) -> dict[str, Column]:
    """The span columns of a row joined to ``span_summary``: last dual term, and
    first and last regular term whose year is at least the graduation year."""
    since = F.filter(F.col(summary_terms), lambda t: F.substring(t, 1, 4) >= F.substring(F.col(grad_dt), 1, 4))
    never = F.lit(NEVER)
    return {
        "last_dual_term": F.coalesce(F.col(last_dual), never),
        "first_term": F.coalesce(F.array_min(since), never),
        "last_term": F.coalesce(F.array_max(since), never),
    }


def enrollment_span_from_summary(pairs: DataFrame, summary: DataFrame) -> DataFrame:
    """``enrollment_span`` over a ``span_summary``: one join, no second aggregation."""
    j = pairs.select("student_id", "grad_dt").join(summary, "student_id", "left")
    cols = span_columns("_regular_terms", "last_dual_term", "grad_dt")
    return j.select("student_id", "grad_dt", *[c.alias(n) for n, c in cols.items()])


def enrollment_span(pairs: DataFrame, dual_last: DataFrame, regular_years: DataFrame) -> DataFrame:
    """Per unique (student_id, grad_dt) pair: last dual term, and first and
    last regular term from the graduation year on."""
    pairs = pairs.select("student_id", "grad_dt")
    reg = (
        pairs.join(regular_years, "student_id")
        .where(F.col("_year") >= F.substring("grad_dt", 1, 4))
        .groupBy("student_id", "grad_dt")
        .agg(F.min("_first").alias("first_term"), F.max("_last").alias("last_term"))
    )
    out = pairs.join(reg, ["student_id", "grad_dt"], "left").join(dual_last, "student_id", "left")
    never = F.lit(NEVER)
    return out.select(
        "student_id", "grad_dt",
        F.coalesce("last_dual_term", never).alias("last_dual_term"),
        F.coalesce("first_term", never).alias("first_term"),
        F.coalesce("last_term", never).alias("last_term"),
    )


def credit_type_lookup(class_enrollments: DataFrame, code_tables: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """College-credit flag per credit type seen in classes, as a scalar lookup.

    Two active entries for one type are an error, as for a scalar subquery:
    the check raises when the plan runs.
    """
    entries = code_entries(code_tables, spec.credit_table).where(code("status") == spec.active_status)
    lookup = entries.select(
        code(slot("field_values", 0)).alias("credit_type"),
        slot("field_values", spec.credit_flag_slot).alias("counts_as_credit"),
    ).where(F.col("credit_type").isNotNull())
    checked = lookup.withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("credit_type"))
    ).select(
        "credit_type",
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("several active entries for credit type "), F.col("credit_type"))))
        .otherwise(F.col("counts_as_credit")).alias("counts_as_credit"),
    )
    types = (
        class_enrollments.select("enrollment_isn", code("credit_type").alias("credit_type"))
        .groupBy("credit_type")
        .agg(F.count_distinct("enrollment_isn").alias("class_rows"))
    )
    return types.join(checked, types["credit_type"] == checked["credit_type"], "left").select(
        types["credit_type"], checked["counts_as_credit"], types["class_rows"]
    )


def exemptions_without_class(fee_exemptions: DataFrame, class_enrollments: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    q = qualifying_exemptions(fee_exemptions, spec)
    classes = class_enrollments.select(
        sid("student_id").alias("_sid"), code("course_id").alias("_course_key"), F.rtrim("eff_term").alias("_term_key")
    )
    return q.join(classes, ["_sid", "_course_key", "_term_key"], "left_anti").select(
        "exemption_isn", "applied_student_id", "course_ref", "eff_term"
    )


def term_enrollment_counts(classified: DataFrame) -> DataFrame:
    """Per term: distinct students and classes that are regular and dual."""
    # Repeats go first, so the counts need no distinct, which would copy every row;
    # then one row per (term, student), then one per term.
    facts = classified.where(F.col("is_regular") | F.col("is_dual")).select(
        "eff_term", "student_id", "enrollment_isn", "is_regular", "is_dual"
    ).distinct()
    per_student = facts.groupBy("eff_term", "student_id").agg(
        F.count_if("is_regular").alias("_reg"), F.count_if("is_dual").alias("_dual")
    )
    return per_student.groupBy("eff_term").agg(
        F.count_if(F.col("_reg") > 0).alias("regular_students"),
        F.count_if(F.col("_dual") > 0).alias("dual_students"),
        F.sum("_reg").cast("bigint").alias("regular_classes"),
        F.sum("_dual").cast("bigint").alias("dual_classes"),
    )


def dual_course_counts(dual: DataFrame) -> DataFrame:
    return dual.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("dual_classes"),
        F.count_distinct("student_id").alias("dual_students"),
        F.min("eff_term").alias("first_term"),
        F.max("eff_term").alias("last_term"),
    )
