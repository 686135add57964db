"""Forecast of course registrations for seat planning.

A course is expected to take its usual share of all registrations.  Shares come from
the course's whole past, recent terms weighing more.  The total of a term is that of the
same term a year before, changed as the last year changed against the one before it.
Every forecast uses earlier terms only, so past forecasts show how good the next one is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import code

TERMS_A_YEAR = 3
FADE = 0.95  # weight of a term against that of the term after it


def course_terms(class_enrollments: DataFrame) -> DataFrame:
    """``course_id, eff_term, n``: registrations that were not dropped, exact repeats once; ``n`` may be 0."""
    active = F.coalesce(code("txn_type") != "D", F.lit(False))
    return class_enrollments.select("enrollment_isn", "student_id", "course_id", "eff_term", active.alias("_active")).distinct().groupBy(
        "course_id", "eff_term"
    ).agg(F.count_if("_active").alias("n"))


def term_after(term: Column) -> Column:
    """The term that follows a term ``YYYYT``."""
    year, number = F.substring(term, 1, 4).cast("int"), F.substring(term, 5, 1).cast("int")
    return F.concat(
        (year + F.when(number == TERMS_A_YEAR, 1).otherwise(0)).cast("string"), (number % TERMS_A_YEAR + 1).cast("string")
    )


def expected_totals(courses: DataFrame) -> DataFrame:
    """One row per term and one for the coming term: ``index`` from 1, the total expected, and the faded sum of earlier totals.

    The windows hold one row per term of the calendar.
    """
    terms = courses.agg(F.array_sort(F.collect_set("eff_term")).alias("terms")).where(F.size("terms") > 0)
    calendar = terms.select(F.posexplode(F.concat("terms", F.array(term_after(F.element_at("terms", -1)))))).select(
        (F.col("pos") + 1).alias("index"), F.col("col").alias("eff_term")
    )
    totals = calendar.join(courses.groupBy("eff_term").agg(F.sum("n").alias("total")), "eff_term", "left")
    in_order = Window.orderBy("index")

    def year(ago: int) -> Column:
        return F.sum("total").over(in_order.rowsBetween(-TERMS_A_YEAR * ago, -TERMS_A_YEAR * (ago - 1) - 1))

    growth = F.coalesce(F.try_divide(year(1), year(2)), F.lit(1.0))
    return totals.select(
        "index", "eff_term", (F.lag("total", TERMS_A_YEAR).over(in_order) * growth).alias("expected"),
        faded("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("past_total"),
    )


def faded(count: str) -> Column:
    """Sum of counts in which later terms weigh more."""
    return F.sum(F.col(count) * F.pow(F.lit(1 / FADE), F.col("index")))


def course_demand_forecast(courses: DataFrame, first: int = 10) -> DataFrame:
    """Forecast and actual registrations of each course, from term number ``first`` to the coming term.

    ``courses`` are stored ``course_terms``.  A course is listed from the term after its
    first registration on; in the coming term ``actual`` is NULL.  No rows give an empty result.
    """
    totals = expected_totals(courses)
    taken = courses.where("n > 0").join(totals.select("index", "eff_term"), "eff_term").select("course_id", "index", "n")
    # Terms without a registration count as 0, so every course gets a row for each term since its first.
    since = taken.groupBy("course_id").agg(F.min("index").alias("_since"))
    every = since.select("course_id", "_since", F.explode(F.sequence("_since", totals.agg(F.max("index")).scalar())).alias("index"))
    before = Window.partitionBy("course_id").orderBy("index").rowsBetween(Window.unboundedPreceding, -1)
    rows = every.join(taken, ["course_id", "index"], "left").select(
        "course_id", "_since", "index", F.coalesce("n", F.lit(0)).alias("n"), faded("n").over(before).alias("_past")
    ).where((F.col("index") > F.col("_since")) & (F.col("index") >= first))
    coming = F.col("index") == totals.agg(F.max("index")).scalar()
    return rows.join(totals, "index").select(
        "course_id", "eff_term", (F.col("expected") * F.col("_past") / F.col("past_total")).alias("forecast"),
        F.when(~coming, F.col("n")).alias("actual"),
    )
