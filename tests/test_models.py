"""Models beat simple baselines on data they were not trained on."""

from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans.models import no_show_features
from cohortflow.sources import load_sources


def test_no_show_model_scores_the_newest_cohort(spark, sf001):
    scored = jobs.no_show_risk_model(spark, sf001)
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.min("no_show_probability").alias("lo"), F.max("no_show_probability").alias("hi")).first()
    assert r.n > 0 and 0.0 <= r.lo < r.hi <= 1.0
    assert scored.select("grad_year").distinct().count() == 1


def test_later_rows_leave_no_show_features_unchanged(spark, sf0001):
    src = load_sources(spark, sf0001)
    known = no_show_features(src).drop("label")
    later = src.replace(
        student_terms=src.student_terms.limit(0),
        placement_tests=src.placement_tests.where("test_date < '20170101'"),
        class_enrollments=src.class_enrollments.where("eff_term < '20171'"),
        state_submissions=src.state_submissions.limit(0), objectives=src.objectives.limit(0),
    )
    got = no_show_features(later).drop("label")
    assert known.count() > 0
    assert known.exceptAll(got).count() == got.exceptAll(known).count() == 0


def test_gpa_forecast_beats_previous_term(spark, sf001):
    out = jobs.gpa_forecast_model(spark, sf001)
    r = out.agg(
        F.sqrt(F.avg((F.col("predicted_gpa") - F.col("gpa")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("naive_gpa") - F.col("gpa")) ** 2)).alias("naive"),
        F.min("predicted_gpa").alias("lo"), F.max("predicted_gpa").alias("hi"),
    ).first()
    assert r.model < r.naive
    assert 0.0 <= r.lo and r.hi <= 4.0
