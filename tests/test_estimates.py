"""Estimates stay within their stated error bounds of exact answers."""

from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.functions import code, sid
from cohortflow.plans import approx
from cohortflow.sources import load_sources


def _registrations(spark, data_dir):
    return load_sources(spark, data_dir).class_enrollments.where(code("txn_type") != "D")


def test_distinct_students_within_five_percent(spark, sf001):
    est = {r.eff_term: r.students_est for r in jobs.approx_distinct_students_per_term(spark, sf001).collect()}
    exact = {r.eff_term: r.n for r in _registrations(spark, sf001).groupBy("eff_term")
             .agg(F.count_distinct(sid("student_id")).alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_top_courses_bounds(spark, sf001):
    top = jobs.approx_top_courses(spark, sf001).collect()
    reg = _registrations(spark, sf001)
    total = reg.count()
    exact = {r.course_id: r.n for r in reg.groupBy("course_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(top) == min(20, len(exact))
    assert top[0].course_id == "ENC1101"
    assert all(abs(r.registrations_est - exact[r.course_id]) <= 0.005 * total for r in top)
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {c for c, n in exact.items() if n > twentieth + 0.01 * total}
    assert must <= {r.course_id for r in top}


def test_gpa_quantile_ranks(spark, sf001):
    rep = jobs._report(spark, sf001).where(F.col("latest_gpa").isNotNull())
    est = {r.school_code: r for r in approx.approx_gpa_quantiles_by_school(rep).collect()}
    values = {}
    for r in rep.select("school_code", "latest_gpa").collect():
        values.setdefault(r.school_code, []).append(r.latest_gpa)
    for school, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[school].graduates == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, est[school].gpa_p50), (0.9, est[school].gpa_p90)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= tol + 1


def test_stratified_sample_sizes_and_determinism(spark, sf001):
    rep = jobs._report(spark, sf001)
    a = jobs.stratified_report_sample(spark, sf001, seed=5)
    b = jobs.stratified_report_sample(spark, sf001, seed=5)
    c = jobs.stratified_report_sample(spark, sf001, seed=6)
    sizes = {r.school_code: r.n for r in rep.groupBy("school_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.school_code: r.n for r in a.groupBy("school_code").agg(F.count_distinct("student_id").alias("n")).collect()}
    assert got == {s: min(10, n) for s, n in sizes.items()}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    cols = a.columns
    assert a.exceptAll(rep.select(*cols)).count() == 0


def test_sample_is_uniform_within_a_stratum(spark):
    # One stratum of 20 made-up keys; over many seeds each key is drawn about equally often.
    df = spark.createDataFrame([(f"k{i:02d}",) for i in range(20)], "key string")
    # One copy of the stratum per seed, so one query draws 400 independent samples.
    keyed = df.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(399))))
    sample = approx.stratified_sample(keyed, "seed", "key", 5, F.col("seed"))
    picks = sample.groupBy("key").count().collect()
    counts = [r["count"] for r in picks]
    assert len(counts) == 20 and min(counts) > 50 and max(counts) < 150
