"""Delivering the report as delimited text that reads back unchanged.

A blank value is written as a quoted empty field and NULL as an unquoted
empty field; quotes inside values are doubled; leading and
trailing spaces are kept; line breaks survive because reading parses
multi-line records.  Numbers are written in Spark's round-trip text form.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortflow.session import work_root
from cohortflow.sources.store import new_run_id, written

CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


class ExportMismatch(AssertionError):
    """The files read back differ from the exported rows."""


def read_export(spark, path: str, schema) -> DataFrame:
    # The reader gives quoted empty fields a mark, new each time so that no value equals
    # it, which becomes blank again here; an unquoted empty field stays NULL.
    mark = uuid.uuid4().hex
    raw = spark.read.options(**CSV_READ, emptyValue=mark).schema(schema).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == mark, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def current_export(spark: SparkSession, folder: str) -> str:
    """Where the newest checked export under ``folder`` lies."""
    checked = written(spark, f"{folder}/*/checked")
    if not checked:
        raise FileNotFoundError(f"no finished export under {folder}")
    return f"{checked[-1].rsplit('/', 1)[0]}/files"


def export_delimited(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as delimited text with a header, read it back, check it and make it the current export.

    Returns the rows as read back from the files.  The check compares the
    two as multisets (``exceptAll`` both ways), distributed, with no rows
    brought to the driver.  Files that fail it never replace an earlier export.
    """
    spark = df.sparkSession
    work_root(spark)
    df = df.checkpoint()  # computed once for the files and both comparisons
    run = f"{folder}/{new_run_id()}"
    df.write.options(**CSV_WRITE).csv(f"{run}/files")
    back = read_export(spark, f"{run}/files", df.schema)
    if not (df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()):
        raise ExportMismatch(f"the export at {run} does not read back unchanged")
    spark.range(0, 1, 1, 1).write.parquet(f"{run}/checked")
    return back
