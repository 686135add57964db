"""Stored results across sessions, changed tables, and exports that fail or hold odd text."""

import subprocess
import sys

import pytest

from cohortflow.plans import export
from cohortflow.sources import load_sources
from cohortflow.sources.tables import SchemaMismatch, scan_table

SESSION = """
import sys
from cohortflow.session import build_session
from cohortflow.sources.store import Run
spark = build_session("local[1]", **{"spark.checkpoint.dir": sys.argv[1], "spark.sql.shuffle.partitions": "1"})
run = Run(spark, "counting", "nightly")
def build():
    print("BUILT")
    return spark.range(3)
print("ROWS", run.stage("numbers", build).count())
"""


def test_a_second_process_resumes_a_stopped_run(tmp_path):
    said = [
        subprocess.run([sys.executable, "-c", SESSION, f"file://{tmp_path}/shared"], capture_output=True, text=True, check=True).stdout
        for _ in range(2)
    ]
    assert "BUILT" in said[0] and "ROWS 3" in said[0]
    assert "BUILT" not in said[1] and "ROWS 3" in said[1]


def test_a_table_changed_in_place_is_noticed(spark, sf0001, tmp_path):
    path = str(tmp_path / "programs")
    programs = load_sources(spark, sf0001).programs
    programs.write.parquet(path)
    assert scan_table(spark, path, "programs").count() == programs.count()
    programs.withColumnRenamed("program_name", "title").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, path, "programs")


def test_export_keeps_every_text_and_commits_only_what_was_checked(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    texts = ["\u0001", "", None, ' a "b"\n', "x"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    back = export.export_delimited(df, folder)
    assert [r.t for r in back.orderBy("i").collect()] == texts
    good = export.current_export(spark, folder)
    monkeypatch.setattr(export, "read_export", lambda spark, path, schema: df.limit(1))
    with pytest.raises(export.ExportMismatch):
        export.export_delimited(df, folder)
    assert export.current_export(spark, folder) == good
