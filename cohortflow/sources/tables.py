"""Reading the extract: declared schemas, validation and code normalisation.

``load_sources`` reads each table with its declared schema after checking the
stored schema against it (column names and types; order may differ), so a
changed extract fails loudly instead of silently yielding NULL columns.  The
reads are lazy: nothing is scanned until a query runs, and Catalyst prunes the
columns and pushes the filters of each query into the Parquet scans.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions import sid
from cohortflow.sources.schemas import SCHEMAS, STUDENT_KEYS, TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_location(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(name: str, stored, declared) -> None:
    want = {f.name.lower(): f.dataType for f in declared.fields}
    have = {f.name.lower(): f.dataType for f in stored.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(c for c in set(want) & set(have) if want[c] != have[c])
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"table {name}: missing {missing}, unexpected {extra}, "
            f"type differs for {[(c, have[c].simpleString(), want[c].simpleString()) for c in wrong]}"
        )


def scan_table(spark: SparkSession, location: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table, a folder or ``table:<catalog name>``, with its declared columns; fail if the stored ones differ."""
    df = spark.table(location[len("table:"):]) if location.startswith("table:") else spark.read.parquet(location)
    if validate:
        check_schema(name, df.schema, SCHEMAS[name])
    return df.select(*SCHEMAS[name].fieldNames())


class Sources:
    """The raw tables of the extract, as lazy DataFrames.

    A table is opened (and its stored schema checked) the first time a query
    asks for it, so a query reads and validates only the tables it uses.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        unknown = set(loaders) - set(SCHEMAS)
        if unknown:
            raise ValueError(f"unknown tables {sorted(unknown)}")
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def replace(self, **changes: DataFrame) -> "Sources":
        loaders = dict(self._loaders)
        for name, df in changes.items():
            loaders[name] = (lambda d: lambda: d)(df)
        return Sources(loaders)

    def of_students(self, ids: DataFrame) -> "Sources":
        """The same tables with the rows of the students ``ids(student_id)`` only; shared tables stay whole."""
        keys = ids.select(F.col("student_id").alias("_student"))
        return self.replace(**{
            t: getattr(self, t).join(keys, sid(k) == F.col("_student"), "left_semi") for t, k in STUDENT_KEYS.items()
        })

    def of_cohort(self, ids: DataFrame, most: int = 1_000_000) -> "Sources":
        """``of_students`` as a filter that every executor applies before it shuffles anything.

        The stored ``ids`` are sent to all executors while there are at most ``most`` of
        them.  More students than that are left unfiltered, as most rows would pass anyway.
        """
        return self.of_students(F.broadcast(ids)) if ids.count() <= most else self

    def as_dict(self) -> dict[str, DataFrame]:
        """The tables behind the outcomes report, by name."""
        return {name: getattr(self, name) for name in TABLES}


def load_sources(
    spark: SparkSession,
    data_dir: str | None = None,
    locations: dict[str, str | list[str]] | None = None,
    validate: bool = True,
) -> Sources:
    """Tables read from ``data_dir/<name>.parquet``.

    ``locations`` overrides the place of single tables, so one report can read tables kept
    in different folders, buckets or databases.  A location of the form ``table:<name>``
    reads a catalog table or view instead of a path; several locations are read as one table.
    """
    locations = dict(locations or {})

    def loader(name: str) -> Callable[[], DataFrame]:
        places = locations.get(name) or table_location(data_dir, name)
        places = [places] if isinstance(places, str) else places
        return lambda: reduce(DataFrame.unionByName, [scan_table(spark, p, name, validate) for p in places])

    return Sources({name: loader(name) for name in SCHEMAS})


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Build ``Sources`` from DataFrames already in hand, checking schemas."""
    out = {}
    for name, declared in SCHEMAS.items():
        df = frames[name]
        check_schema(name, df.schema, declared)
        out[name] = (lambda d: lambda: d)(df.select(*declared.fieldNames()))
    return Sources(out)
