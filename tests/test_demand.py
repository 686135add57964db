"""Course forecasts use earlier terms only and beat last year's numbers."""

from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans.demand import course_demand_forecast, course_terms, term_after
from cohortflow.sources import load_sources


def _rows(df):
    return {(r.course_id, r.eff_term): (r.forecast, r.actual) for r in df.collect()}


def test_forecast_beats_the_same_term_of_last_year(spark, sf001):
    demand = {(r.course_id, r.eff_term): r.n for r in course_terms(load_sources(spark, sf001).class_enrollments).collect()}
    terms = sorted({t for _, t in demand})
    got = _rows(jobs.course_demand_forecast(spark, sf001))
    coming = max(t for _, t in got)
    since = {}
    for (c, t), n in demand.items():
        if n:
            since[c] = min(t, since.get(c, t))
    assert set(got) == {(c, t) for c in since for t in [*terms[9:], coming] if t > since[c]}
    past = {k: v for k, v in got.items() if k[1] != coming}
    assert all(got[k][1] is None for k in set(got) - set(past)) and all(f >= 0 for f, _ in got.values())
    assert all(actual == demand.get(k, 0) for k, (_, actual) in past.items())
    naive = {k: demand.get((k[0], terms[terms.index(k[1]) - 3]), 0) for k in past}
    assert sum(abs(f - a) for f, a in past.values()) < sum(abs(naive[k] - a) for k, (_, a) in past.items())


def test_later_terms_leave_a_forecast_unchanged(spark, sf0001):
    rows = load_sources(spark, sf0001).class_enrollments
    whole = _rows(course_demand_forecast(course_terms(rows)))
    early = _rows(course_demand_forecast(course_terms(rows.where("eff_term < '20152'"))))
    assert max(t for _, t in early) == "20152"
    assert set(early) == {k for k in whole if k[1] <= "20152"}
    assert all(abs(f - whole[k][0]) < 1e-6 for k, (f, _) in early.items())


def test_coming_term_and_empty_table(spark, sf0001):
    terms = spark.createDataFrame([("20223",), ("20231",), ("20232",)], "t string").select(term_after(F.col("t"))).collect()
    assert [t for t, in terms] == ["20231", "20232", "20233"]
    empty = load_sources(spark, sf0001).class_enrollments.limit(0)
    assert course_demand_forecast(course_terms(empty)).count() == 0
