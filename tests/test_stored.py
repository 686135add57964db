"""Stored stages, restarts, published tables and the delimited export."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans import export, report, staged
from cohortflow.sources import load_sources
from cohortflow.sources.store import Run, save_table
from tests.compare import normalized

REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class StopAt(Run):
    """A run that stops just before building one stage, as if the job died."""

    def __init__(self, spark, run_id, root, stop_at=None):
        super().__init__(spark, staged.JOB, run_id, root)
        self.stop_at, self.built = stop_at, []

    def stage(self, name, build, **options):
        def guarded():
            if name == self.stop_at:
                raise RuntimeError("stopped")
            self.built.append(name)
            return build()
        return super().stage(name, guarded, **options)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="store-", dir="/tmp")


def test_restart_resumes_from_last_complete_stage(spark, sf0001, root):
    src = load_sources(spark, sf0001)
    first = StopAt(spark, "run-1", root, stop_at="enrollment_span")
    with pytest.raises(RuntimeError):
        staged.staged_outcomes_report(src, first)
    assert "dev_ed_exempted" in first.built and "enrollment_span" not in first.built
    # A half-written attempt of the stopped stage must never be read.
    stray = f"{first.folder}/enrollment_span/0-partial"
    spark.createDataFrame([("x", "y")], "student_id string, grad_dt string").write.parquet(stray)
    os.remove(f"{stray}/_SUCCESS")
    second = StopAt(spark, "run-1", root)
    out = staged.staged_outcomes_report(src, second)
    assert not set(first.built) & set(second.built)
    assert _same(out, report.graduate_outcomes_report(src))


# What another process does that shares nothing with this one but the store folder.
READER = """
import sys
from cohortflow.plans.staged import JOB, stage_catalog
from cohortflow.session import build_session
from cohortflow.sources.store import open_tables
spark = build_session("local[2]", **{"spark.cohortflow.store.dir": sys.argv[1], "spark.sql.warehouse.dir": sys.argv[1] + "/w"})
open_tables(spark, JOB)
print("ROWS", sorted(map(tuple, stage_catalog(spark).collect())))
"""


def test_a_later_session_finds_every_stage_and_nothing_old(spark, sf0001, root):
    src = load_sources(spark, sf0001)
    staged.staged_outcomes_report(src, Run(spark, staged.JOB, root=root))
    full = {r.stage_name: r.row_count for r in staged.stage_catalog(spark).collect()}
    # The extract shrinks to one school and to no terms at all.
    less = src.replace(student_terms=src.student_terms.limit(0), institutions=src.institutions.where("inst_id > '5'"))
    out = staged.staged_outcomes_report(less, Run(spark, staged.JOB, root=root))
    here = sorted(map(tuple, staged.stage_catalog(spark).collect()))
    assert [r[0] for r in here] == sorted(staged.STAGES)
    rows = {name: n for name, n, _ in here}
    assert 0 < rows["graduate_outcomes_report"] == out.count() < full["graduate_outcomes_report"]
    found = subprocess.run([sys.executable, "-c", READER, root], capture_output=True, text=True, check=True, cwd=REPOSITORY)
    assert f"ROWS {here}" in found.stdout


def test_stages_hold_the_rows_of_the_jobs_of_that_name(spark, sf0001, root):
    staged.staged_outcomes_report(load_sources(spark, sf0001), Run(spark, staged.JOB, root=root))
    for name in staged.STAGES:
        job = getattr(jobs, name)(spark, sf0001)
        stored = spark.table(f"{staged.JOB}.{name}").select(*job.columns)
        assert normalized(stored.collect()) == normalized(job.collect()), name


def test_saving_again_replaces_the_table(spark, root):
    for x in (1, 2):
        save_table(spark.createDataFrame([(x,)], "x int"), "test_tables", "t", root)
        assert [r.x for r in spark.table("test_tables.t").collect()] == [x]


def test_bucketed_tables_join_without_a_shuffle(spark, root):
    run = Run(spark, "test_buckets", root=root)
    for name in ("a", "b"):
        run.stage(name, lambda: spark.range(1000).selectExpr("cast(id % 50 as string) k", "id"), bucket_by="k", buckets=4)
    assert run.publish() == ["test_buckets.a", "test_buckets.b"]
    a, b = (spark.table(f"test_buckets.{n}").hint("merge") for n in "ab")
    joined = a.join(b, "k")
    assert joined.count() == 20_000
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_class_rows_are_stored_once_each(spark, sf0001):
    raw = load_sources(spark, sf0001).class_enrollments
    clean = jobs.class_enrollments_dedup(spark, sf0001)
    assert _same(clean, raw.distinct()) and clean.count() == raw.select("enrollment_isn").distinct().count()


def test_export_round_trip_keeps_blanks_nulls_and_spaces(spark, root):
    # Made-up values exercising blanks, NULLs, spaces, quotes, delimiters and line breaks.
    rows = [
        ("a", None, 1, 1.5), ("", "x", None, None), (" lead", "trail  ", 2, 0.1),
        ('q"uote,comma', "line\nbreak", 3, 3.3333333333333335), ("  ", "", 4, 2.0), ('"', '""', 5, -0.0),
    ]
    df = spark.createDataFrame(rows, "s string, t string, n bigint, g double")
    back = export.export_delimited(df, root)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    files = os.listdir(export.current_export(spark, root).removeprefix("file:"))
    assert any(f.endswith(".csv") for f in files)


def test_export_of_report_reads_back_unchanged(spark, sf001, root):
    rep = report.graduate_outcomes_report(load_sources(spark, sf001))
    back = export.export_delimited(rep, root)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in rep.schema]
    assert _same(back, rep)
    assert back.where(F.col("diploma_type") == "").count() == rep.where(F.col("diploma_type") == "").count()
