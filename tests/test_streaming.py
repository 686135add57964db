"""Streams: final results equal the batch queries, across a stop and restart."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.session import STREAM_CONF
from cohortflow.sources import load_sources
from cohortflow.streaming import jobs as stream_jobs
from cohortflow.streaming.state import StreamState, current


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _write_arrivals(df, landing, start, n, key):
    """Arrival files ``start``..``start+n-1`` of a split of ``df`` into 4 parts by ``key``."""
    keyed = df.withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(4)))
    for i in range(start, start + n):
        keyed.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(f"{landing}/arrival-{i:04d}")


def test_enrollment_span_stream_survives_restart(spark, sf0001):
    src = load_sources(spark, sf0001)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, state = os.path.join(run, "landing"), StreamState(os.path.join(run, "state"))
    _write_arrivals(src.class_enrollments, landing, 0, 2, "enrollment_isn")
    first = stream_jobs.enrollment_span_stream(
        stream_jobs.read_arrivals(spark, landing + "/*", "class_enrollments"), src, state)
    assert first.count() > 0
    # More rows arrive; a new query on the same state picks up only them.
    _write_arrivals(src.class_enrollments, landing, 2, 2, "enrollment_isn")
    final = stream_jobs.enrollment_span_stream(
        stream_jobs.read_arrivals(spark, landing + "/*", "class_enrollments"), src, state)
    assert _same(final, jobs.enrollment_span(spark, sf0001))
    # Restarting with nothing new changes nothing.
    again = stream_jobs.enrollment_span_stream(
        stream_jobs.read_arrivals(spark, landing + "/*", "class_enrollments"), src, state)
    assert _same(again, final)


def test_term_counts_stream_counts_repeats_once(spark, sf0001):
    src = load_sources(spark, sf0001)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, state = os.path.join(run, "landing"), StreamState(os.path.join(run, "state"))
    _write_arrivals(src.class_enrollments, landing, 0, 4, "enrollment_isn")
    # The same rows arrive a second time, as a late repeated extract.
    src.class_enrollments.coalesce(1).write.parquet(f"{landing}/arrival-0004")
    out = stream_jobs.term_enrollment_counts_stream(
        stream_jobs.read_arrivals(spark, landing + "/*", "class_enrollments"), src, state)
    assert _same(out, jobs.term_enrollment_counts(spark, sf0001))


def test_latest_gpa_stream_in_any_order(spark, sf0001):
    src = load_sources(spark, sf0001)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, state = os.path.join(run, "landing"), StreamState(os.path.join(run, "state"))
    _write_arrivals(src.student_terms, landing, 0, 4, "term_isn")
    out = stream_jobs.latest_gpa_stream(stream_jobs.read_arrivals(spark, landing + "/*", "student_terms"), state)
    from cohortflow.plans.attendance import latest_positive_gpa, positive_gpa_terms
    assert _same(out, latest_positive_gpa(positive_gpa_terms(src.student_terms)))


def test_nothing_has_arrived_yet(spark):
    state = StreamState(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    found = current(spark, state, "student_id string", "n bigint")
    assert found.columns == ["student_id", "n"] and found.count() == 0


def test_state_is_on_disk_in_a_session_without_settings(spark):
    plain = spark.newSession()
    for k in STREAM_CONF:
        plain.conf.unset(k)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    terms = plain.createDataFrame(
        [(1, "1", "20201", 2.0, 3.0), (2, "1", "20202", 3.5, 3.0)],
        "term_isn long, student_id string, term string, gpa double, credit_hours double")
    terms.write.parquet(f"{run}/landing/arrival-0000")
    state = StreamState(os.path.join(run, "state"))
    arrivals = plain.readStream.schema(terms.schema).parquet(f"{run}/landing/*")
    out = stream_jobs.latest_gpa_stream(arrivals, state)
    assert [tuple(r) for r in out.collect()] == [("1", "20202", 3.5)]
    assert glob.glob(f"{state.checkpoint}/state/*/*/*.changelog")
    assert all(plain.conf.get(k, None) is None for k in STREAM_CONF)
