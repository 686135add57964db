"""Outcomes of everyone who enters the college, adult learners included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import case_classify, is_nonblank, sid, year_of
from cohortflow.plans.attendance import latest_gpa


def entrants(regular: DataFrame) -> DataFrame:
    """``student_id, entry_term, years``: each student's first regular term, and the years with regular terms."""
    return regular.groupBy("student_id").agg(
        F.min("eff_term").alias("entry_term"), F.collect_set(year_of("eff_term")).alias("years")
    )


def calendar_date(text: str) -> Column:
    """The date of an eight-digit ``YYYYMMDD``; NULL for other text and for days that do not exist."""
    return F.when(F.col(text).rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def birth_years(students: DataFrame, birth_dates: DataFrame) -> DataFrame:
    """The year of the earliest valid birth date over all records of a student."""
    dated = birth_dates.select("record_id", F.year(calendar_date("birth_dt")).alias("birth_year")).where("birth_year is not null")
    return students.select("record_id", sid("student_id").alias("student_id")).join(dated, "record_id").groupBy("student_id").agg(
        F.min("birth_year").alias("birth_year")
    )


def earned_terms(objectives: DataFrame) -> DataFrame:
    """``student_id, grad_terms``: the terms in which a student earned an award."""
    return objectives.where(is_nonblank("grad_term")).groupBy(sid("student_id").alias("student_id")).agg(
        F.collect_set("grad_term").alias("grad_terms")
    )


def entrant_outcomes_by_age(
    regular: DataFrame, students: DataFrame, birth_dates: DataFrame, objectives: DataFrame, student_terms: DataFrame,
) -> DataFrame:
    """Entrants by year and age band: how many came back the next year, earned an award, and their mean latest GPA."""
    entry = F.col("entry_year")
    age = entry - F.col("birth_year")  # a birth after the entry is no birth date
    band = case_classify(
        [(F.coalesce(age < 0, F.lit(True)), "unknown"), (age < 18, "under 18"), (age < 25, "18-24"), (age < 40, "25-39")], "40 and over"
    )
    rows = (
        entrants(regular).withColumn("entry_year", year_of("entry_term"))
        .join(birth_years(students, birth_dates), "student_id", "left")
        .join(earned_terms(objectives), "student_id", "left")
        .join(latest_gpa(None, student_terms), "student_id", "left")
    )
    earned = F.exists("grad_terms", lambda t: t >= F.col("entry_term"))
    return rows.groupBy("entry_year", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("entrants"),
        F.count_if(F.array_contains("years", entry + 1)).alias("returned"),
        F.count_if(earned).alias("award_earners"),
        F.avg("latest_gpa").alias("mean_gpa"),
    )


def graduation_rates(
    regular: DataFrame, objectives: DataFrame, student_terms: DataFrame, within: tuple[int, ...] = (2, 3, 4), full_time: float = 12,
) -> DataFrame:
    """Share of each entering class that earned an award within some years, full-time and part-time students apart.

    A class is left out of a time that reaches beyond the last regular term.
    """
    hours = student_terms.distinct().groupBy(sid("student_id").alias("student_id"), F.col("term").alias("entry_term")).agg(
        F.sum("credit_hours").alias("_hours")
    )
    rows = entrants(regular).drop("years").join(hours, ["student_id", "entry_term"], "left").join(
        earned_terms(objectives), "student_id", "left"
    ).withColumns({
        "full_time": F.coalesce(F.col("_hours") >= full_time, F.lit(False)),
        "years": F.explode(F.array(*map(F.lit, within))),
    })
    end = F.concat((year_of("entry_term") + F.col("years")).cast("string"), F.substring("entry_term", 5, 10))
    rows = rows.withColumn("_end", end).withColumn("_graduated", F.exists(
        "grad_terms", lambda t: (t >= F.col("entry_term")) & (t < F.col("_end"))
    ))
    classes = rows.groupBy("entry_term", "full_time", "years", "_end").agg(
        F.count(F.lit(1)).alias("entrants"), F.count_if("_graduated").alias("graduates")
    )
    last = regular.agg(F.max("eff_term"))
    return classes.where(F.col("_end") <= last.scalar()).select(
        "entry_term", "full_time", "years", "entrants", "graduates", (F.col("graduates") / F.col("entrants")).alias("graduation_rate")
    )
