"""The incrementally refreshed report equals the report over all rows so far."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cohortflow.plans.report import graduate_outcomes_report
from cohortflow.sources import load_sources
from cohortflow.streaming.refresh import OutcomesRefresh

KEYS = {"class_enrollments": "enrollment_isn", "student_terms": "term_isn",
        "objectives": "objective_isn", "state_submissions": "student_id"}


def _upto(full, i, exact=False):
    cond = (lambda k: F.pmod(F.xxhash64(k), F.lit(3)) == i) if exact else (lambda k: F.pmod(F.xxhash64(k), F.lit(3)) <= i)
    return {t: getattr(full, t).where(cond(k)) for t, k in KEYS.items()}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _refresh(spark, full, root):
    return OutcomesRefresh(spark, full.replace(**_upto(full, 0)), root)


class Stopped(RuntimeError):
    """Stands for a job that dies half-way."""


def test_refresh_tracks_report_through_a_stop_and_repeats(spark, sf0001, monkeypatch):
    full = load_sources(spark, sf0001)
    root = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    refresh = _refresh(spark, full, root)
    before = refresh.initialise()
    assert _same(before, graduate_outcomes_report(full.replace(**_upto(full, 0))))

    def stop(*args):
        raise Stopped

    with monkeypatch.context() as m:
        m.setattr("cohortflow.streaming.refresh.graduate_outcomes_report", stop)
        with pytest.raises(Stopped):
            refresh.apply("b1", _upto(full, 1, exact=True))
    assert refresh.applied() == ["base"] and _same(refresh.current(), before)
    # A new job takes the batch up again; the rows stored before the stop are not doubled.
    again = _refresh(spark, full, root)
    out1 = again.apply("b1", _upto(full, 1, exact=True))
    assert _same(out1, graduate_outcomes_report(full.replace(**_upto(full, 1))))
    assert _same(again.apply("b1", _upto(full, 1, exact=True)), out1)
    assert _same(again.apply("b2", _upto(full, 2, exact=True)), graduate_outcomes_report(full))
    assert again.applied() == ["base", "b1", "b2"]


def test_rows_of_students_outside_the_batch_stay(spark, sf0001):
    full = load_sources(spark, sf0001)
    refresh = _refresh(spark, full, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    before = refresh.initialise()
    one = before.orderBy("student_id").first().student_id
    # A made-up term record with a grade average no one else has.
    row = spark.createDataFrame([(-1, one, "99991", 3.987, 3.0)], full.student_terms.schema)
    changed = refresh.apply("one", {"student_terms": row}).exceptAll(before).collect()
    assert [(r.student_id, r.latest_gpa) for r in changed] == [(one, 3.987)]


def test_a_batch_does_not_shuffle_all_class_rows_received(spark, sf0001, monkeypatch):
    full, seen = load_sources(spark, sf0001), []
    refresh = _refresh(spark, full, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    refresh.initialise()

    def watched(sources, spec):
        seen.append(sources)
        return graduate_outcomes_report(sources, spec)

    monkeypatch.setattr("cohortflow.streaming.refresh.graduate_outcomes_report", watched)
    refresh.apply("b1", _upto(full, 1, exact=True))
    plans = {t: getattr(seen[0], t)._jdf.queryExecution().executedPlan().toString() for t in (*KEYS, "credentials")}
    assert [t for t, plan in plans.items() if "LeftSemi" in plan] == ["credentials"]
    assert not any("Exchange" in plans[t] for t in KEYS)
