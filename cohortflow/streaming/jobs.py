"""Streaming jobs over arriving class, term and state rows.

Each job is one Structured Streaming aggregation in update mode, whose
per-key aggregates live in Spark's checkpointed state store.  Static
inputs (code tables, fee exemptions, the cohort) are read whole and joined
to the stream (stream-static joins).  Results are read from that state, so they
are current after every micro-batch, and a run stopped and
restarted on the same state continues without losing or repeating rows.

All aggregates are chosen so that late rows of any age update their keys:
min/max of terms are order-free, and distinct counts come from
deduplication state kept for every key seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions import code, sid
from cohortflow.plans import cohort, deved, enrollment
from cohortflow.sources import SCHEMAS, Sources
from cohortflow.spec import DEFAULT_SPEC, CohortSpec
from cohortflow.streaming.state import StreamState, current, run_to_end


def read_arrivals(spark, landing_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of one table's rows arriving as Parquet files in ``landing_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _classify_stream(classes: DataFrame, sources: Sources, spec: CohortSpec) -> DataFrame:
    """Stream of (student_id, eff_term, enrollment_isn, kind) for regular and dual rows."""
    flagged = enrollment.classified_classes(classes, sources.fee_exemptions, sources.code_tables, spec)
    kinds = F.filter(
        F.array(F.when(F.col("is_regular"), F.lit("regular")), F.when(F.col("is_dual"), F.lit("dual"))),
        lambda k: k.isNotNull(),
    )
    return flagged.select("student_id", "eff_term", "enrollment_isn", F.explode(kinds).alias("kind"))


def enrollment_span_stream(
    classes: DataFrame, sources: Sources, state: StreamState, spec: CohortSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Keep per-student dual and regular term spans current; return the cohort spans.

    State holds min/max term per (student, kind, year): dual spans need the
    greatest term, regular spans the least and greatest per year, so a
    graduation year can be applied when the result is read.
    """
    facts = _classify_stream(classes, sources, spec).withColumn(
        "_year", F.when(F.col("kind") == "regular", F.substring("eff_term", 1, 4))
    )
    agg = facts.groupBy("student_id", "kind", "_year").agg(
        F.min("eff_term").alias("_first"), F.max("eff_term").alias("_last")
    )
    run_to_end(agg, state)
    return current_enrollment_span(classes.sparkSession, state, sources, spec)


def current_enrollment_span(spark: SparkSession, state: StreamState, sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    cur = current(spark, state, "student_id string, kind string, _year string", "_first string, _last string")
    dual_last = cur.where(F.col("kind") == "dual").groupBy("student_id").agg(F.max("_last").alias("last_dual_term"))
    regular_years = cur.where(F.col("kind") == "regular").select("student_id", "_year", "_first", "_last")
    pairs = cohort.cohort_rows(sources, spec).select("student_id", "grad_dt").distinct()
    return enrollment.enrollment_span(pairs, dual_last, regular_years)



def term_enrollment_counts_stream(
    classes: DataFrame, sources: Sources, state: StreamState, spec: CohortSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Running per-term regular and dual student and class counts.

    Repeated class rows are dropped by ``enrollment_isn`` and kind (state
    per class seen), then classes are counted per (term, kind, student);
    the per-term totals are sums over that small per-student table.
    """
    facts = _classify_stream(classes, sources, spec).dropDuplicates(["enrollment_isn", "kind"])
    agg = facts.groupBy("eff_term", "kind", "student_id").agg(F.count(F.lit(1)).alias("classes"))
    run_to_end(agg, state)
    return current_term_enrollment_counts(classes.sparkSession, state)


def current_term_enrollment_counts(spark: SparkSession, state: StreamState) -> DataFrame:
    cur = current(spark, state, "eff_term string, kind string, student_id string", "classes bigint")
    reg = F.col("kind") == "regular"
    dual = F.col("kind") == "dual"
    return cur.groupBy("eff_term").agg(
        F.count_if(reg).alias("regular_students"),
        F.count_if(dual).alias("dual_students"),
        F.coalesce(F.sum(F.when(reg, F.col("classes"))), F.lit(0)).cast("bigint").alias("regular_classes"),
        F.coalesce(F.sum(F.when(dual, F.col("classes"))), F.lit(0)).cast("bigint").alias("dual_classes"),
    )



def latest_gpa_stream(terms: DataFrame, state: StreamState) -> DataFrame:
    """Latest term with GPA above 0 per student, from term rows in any order.

    ``max(struct(term, gpa))`` is the greatest term, ties to the greatest
    GPA; it is order-free and unchanged by repeated rows.
    """
    agg = (
        terms.where(F.col("gpa") > 0)
        .groupBy(sid("student_id").alias("student_id"))
        .agg(F.max(F.struct("term", "gpa")).alias("_latest"))
    )
    run_to_end(agg, state)
    return current_latest_gpa(terms.sparkSession, state)


def current_latest_gpa(spark: SparkSession, state: StreamState) -> DataFrame:
    cur = current(spark, state, "student_id string", "_latest struct<term: string, gpa: double>")
    return cur.select("student_id", F.col("_latest.term").alias("term"), F.col("_latest.gpa").alias("latest_gpa"))



def latest_state_submission_stream(
    submissions: DataFrame, code_tables: DataFrame, state: StreamState, spec: CohortSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Latest mapped submitted state record per student, from rows in any order."""
    rows = submissions.where(code("batch") == spec.submitted_batch).select(
        sid("student_id").alias("student_id"), "state_term", "dev_ed_code", "batch",
    ).dropDuplicates(["student_id", "state_term", "dev_ed_code", "batch"])
    mapped = deved.mapped_submissions(
        rows.withColumn("_code", code("dev_ed_code")), deved.term_crosswalk_entries(code_tables, spec)
    )
    agg = mapped.groupBy("student_id").agg(
        F.max(F.struct("term", F.col("_code").alias("dev_ed_code"))).alias("_latest"),
        F.count(F.lit(1)).alias("submissions"),
    )
    run_to_end(agg, state)
    return current_latest_state_submission(submissions.sparkSession, state)


def current_latest_state_submission(spark: SparkSession, state: StreamState) -> DataFrame:
    cur = current(spark, state, "student_id string", "_latest struct<term: string, dev_ed_code: string>, submissions bigint")
    return cur.select(
        "student_id", F.col("_latest.term").alias("term"), F.col("_latest.dev_ed_code").alias("dev_ed_code"),
        F.col("submissions").cast("bigint"),
    )



def class_load_daily_counts(classes: DataFrame, state: StreamState, late_after_days: int = 60) -> DataFrame:
    """Class rows per load day and term, and how many of them arrived late.

    A day's rows of a term are late when the day is more than
    ``late_after_days`` after the term's first load day; the first load day
    is taken over all stored days when the result is read, so rows arriving
    in any order give the same answer.
    """
    agg = (
        classes.dropDuplicates(["enrollment_isn"])
        .groupBy(F.to_date("loaded_at").alias("load_date"), "eff_term")
        .agg(F.count(F.lit(1)).alias("class_rows"))
    )
    run_to_end(agg, state)
    return current_class_load_daily_counts(classes.sparkSession, state, late_after_days)


def current_class_load_daily_counts(spark: SparkSession, state: StreamState, late_after_days: int = 60) -> DataFrame:
    cur = current(spark, state, "load_date date, eff_term string", "class_rows bigint")
    first = cur.groupBy("eff_term").agg(F.min("load_date").alias("_first"))
    out = cur.join(first, "eff_term")
    late = F.datediff("load_date", "_first") > late_after_days
    return out.select(
        "load_date", "eff_term", "class_rows",
        F.when(late, F.col("class_rows")).otherwise(F.lit(0)).cast("bigint").alias("late_rows"),
    )
