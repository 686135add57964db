"""Learned models over the cohort data, trained and scored with Spark ML.

Both models are Spark ML pipelines, so feature encoding, training and
scoring run distributed on executors; only model coefficients live on the
driver.  Each returns held-out predictions so its accuracy can be measured
on students (or cohorts) it never saw.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import code, sid, year_of
from cohortflow.plans.cohort import APPLICATION_FIELDS
from cohortflow.plans.enrollment import classified_classes
from cohortflow.plans.report import assemble_report, report_parts
from cohortflow.sources import Sources
from cohortflow.spec import DEFAULT_SPEC, NEVER, CohortSpec

NO_SHOW_CATEGORIES = ("gender", "ethnicity", "county")
NO_SHOW_NUMERIC = ("was_dual", "applied", "exempted")
# First day of terms 1, 2 and 3.
TERM_STARTS = {"1": "0101", "2": "0501", "3": "0801"}


def _category(c):
    """Category label with NULL and blank as labels of their own."""
    return F.when(c.isNull(), F.lit("(none)")).when(F.trim(c) == "", F.lit("(blank)")).otherwise(c)


def no_show_features(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per cohort graduate: what is known on the graduation date, and the label.

    Tests, applications and dual classes count only if dated before it, so rows that
    arrive later never change a feature.  The label is 1 when the graduate took no
    regular class from the graduation year on (``last_term`` is Never).
    """
    parts = report_parts(sources, spec)
    classes = classified_classes(sources.class_enrollments, sources.fee_exemptions, sources.code_tables, spec)
    dual = classes.where("is_dual").groupBy("student_id").agg(F.min("eff_term").alias("_first_dual"))
    passed = first_passed_test(sources.placement_tests, spec)
    applied = reduce(lambda a, b: a | b, [
        F.coalesce((F.trim(c) != "") & (F.col(c) <= F.col("grad_dt")), F.lit(False))
        for c in APPLICATION_FIELDS if c.endswith("_dt")
    ])
    known = parts["base"].select("student_id", "grad_dt", applied.alias("_applied")).join(
        dual, "student_id", "left").join(passed, "student_id", "left")
    # Schools graduate in spring, term 1 of the year.
    before = F.col("_first_dual") <= F.concat(F.substring("grad_dt", 1, 4), F.lit("1"))
    flags = known.select(
        "student_id", F.col("_applied").cast("double").alias("applied"),
        F.coalesce(before, F.lit(False)).cast("double").alias("was_dual"),
        F.coalesce(F.col("_passed_on") <= F.col("grad_dt"), F.lit(False)).cast("double").alias("exempted"),
    )
    return assemble_report(parts, spec).join(flags, "student_id").select(
        "student_id",
        year_of("grad_dt").alias("grad_year"),
        *[_category(F.col(c)).alias(c) for c in ("gender", "ethnicity")],
        _category(F.substring("school_code", 1, 2)).alias("county"),
        *NO_SHOW_NUMERIC,
        (F.col("last_term") == NEVER).cast("double").alias("label"),
    )


def first_passed_test(placement_tests: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """``student_id, _passed_on``: date of each student's first qualifying placement test."""
    return placement_tests.where(
        code("area").isin(*spec.placement_areas) & code("status").isin(*spec.placement_statuses)
    ).groupBy(sid("student_id").alias("student_id")).agg(F.min("test_date").alias("_passed_on"))


def _no_show_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in NO_SHOW_CATEGORIES]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in NO_SHOW_CATEGORIES],
                        outputCols=[f"{c}_v" for c in NO_SHOW_CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in NO_SHOW_CATEGORIES] + list(NO_SHOW_NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


def train_no_show_model(features: DataFrame) -> PipelineModel:
    return _no_show_pipeline().fit(features)


def no_show_risk_model(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Train on earlier cohorts, score the newest cohort.

    Returns the newest cohort's graduates with the predicted probability of
    not attending, the predicted class and the actual outcome.
    """
    feats = no_show_features(sources, spec).checkpoint()
    newest = feats.agg(F.max("grad_year")).first()[0]
    model = train_no_show_model(feats.where(F.col("grad_year") < newest))
    scored = model.transform(feats.where(F.col("grad_year") == newest))
    return scored.select(
        "student_id", "grad_year",
        vector_to_array("probability")[1].alias("no_show_probability"),
        F.col("prediction").cast("int").alias("predicted_no_show"),
        F.col("label").cast("int").alias("actual_no_show"),
    )


GPA_FEATURES = ("prev_gpa", "prev2_gpa", "mean_prior_gpa", "prior_terms", "prev_credit_hours",
                "placement_passed", "classes_in_term", "prior_classes")


def gpa_examples(student_terms: DataFrame, placement_tests: DataFrame, class_enrollments: DataFrame,
                 spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One example per student term with a positive GPA that follows an earlier one.

    Features come only from what is known when the term starts: earlier
    terms' GPAs and credit hours, whether the student had passed a qualifying
    placement test, classes registered in earlier terms and in the term.
    """
    terms = (
        student_terms.dropDuplicates(["term_isn"]).where(F.col("gpa") > 0)
        .groupBy(sid("student_id").alias("student_id"), "term")
        .agg(F.max("gpa").alias("gpa"), F.sum("credit_hours").alias("credit_hours"))
    )
    classes = (
        class_enrollments.where(code("txn_type") != "D")
        .groupBy(sid("student_id").alias("student_id"), F.col("eff_term").alias("term"))
        .agg(F.count_distinct("enrollment_isn").alias("classes_in_term"))
    )
    passed = first_passed_test(placement_tests, spec)
    w = Window.partitionBy("student_id").orderBy("term")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    hist = (
        terms.join(classes, ["student_id", "term"], "left")
        .withColumn("classes_in_term", F.coalesce("classes_in_term", F.lit(0)).cast("double"))
        .select(
            "student_id", "term", "gpa", "classes_in_term",
            F.lag("gpa", 1).over(w).alias("prev_gpa"),
            F.lag("gpa", 2).over(w).alias("prev2_gpa"),
            F.avg("gpa").over(prior).alias("mean_prior_gpa"),
            F.count("gpa").over(prior).cast("double").alias("prior_terms"),
            F.lag("credit_hours", 1).over(w).alias("prev_credit_hours"),
            F.sum("classes_in_term").over(prior).alias("prior_classes"),
        )
        .where(F.col("prev_gpa").isNotNull())
    )
    starts = F.concat(F.substring("term", 1, 4), F.element_at(
        F.create_map(*[F.lit(x) for pair in TERM_STARTS.items() for x in pair]), F.substring("term", 5, 1)
    ))
    return hist.join(passed, "student_id", "left").select(
        "student_id", "term", "gpa",
        "prev_gpa", F.coalesce("prev2_gpa", F.col("prev_gpa")).alias("prev2_gpa"), "mean_prior_gpa",
        "prior_terms", F.coalesce("prev_credit_hours", F.lit(0.0)).alias("prev_credit_hours"),
        F.coalesce(F.col("_passed_on") < starts, F.lit(False)).cast("double").alias("placement_passed"),
        "classes_in_term", F.coalesce("prior_classes", F.lit(0.0)).alias("prior_classes"),
    )


def held_out(df: DataFrame, key: str, fraction_pct: int = 20, seed: int = 7):
    """Split by a seeded hash of ``key``: every row of a key lands on one side."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100))
    return df.where(bucket >= fraction_pct), df.where(bucket < fraction_pct)


def gpa_forecast_model(sources: Sources, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Train a gradient-boosted forecaster of next-term GPA; score held-out students.

    Returns, for students never seen in training, each term's actual GPA,
    the forecast, and the naive forecast (the previous term's GPA).
    """
    ex = gpa_examples(sources.student_terms, sources.placement_tests, sources.class_enrollments, spec).checkpoint()
    train, test = held_out(ex, "student_id")
    vec = VectorAssembler(inputCols=list(GPA_FEATURES), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="gpa", maxIter=30, maxDepth=4, seed=11)
    model = Pipeline(stages=[vec, gbt]).fit(train)
    return model.transform(test).select(
        "student_id", "term", "gpa",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(4.0)).alias("predicted_gpa"),
        F.col("prev_gpa").alias("naive_gpa"),
    )
