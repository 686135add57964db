"""Results kept as Parquet tables, one folder for each run, and found again by name.

A run writes every table into a new folder and touches no other run's.  Spark marks a
folder when its write has committed, so a half-written table is never read and a
stopped run can go on with what it finished.  A run's tables take their names in the
catalog all at once, when it is published, in place of those of the run before.  Earlier
folders stay until the storage's own retention removes them.

A catalog that lasts keeps the names; in one that does not, ``open_tables`` gives
them back to a new session.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import work_root


def new_run_id() -> str:
    """An id that sorts after those of earlier runs."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever file system its address names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def written(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write has committed, in order of their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


class Run:
    """One run of ``job``, whose tables are named ``job.table`` once it is published."""

    def __init__(self, spark: SparkSession, job: str, run_id: str | None = None, root: str | None = None):
        self.spark, self.job, self.run_id = spark, job, run_id or new_run_id()
        self.folder = f"{(root or work_root(spark)).rstrip('/')}/{job}/{self.run_id}"

    def path(self, name: str) -> str | None:
        """Where the run has stored the table, None while it has not."""
        return next(iter(written(self.spark, f"{self.folder}/{name}/*")), None)

    def stage(self, name: str, build: Callable[[], DataFrame], bucket_by: str | None = None, buckets: int = 0) -> DataFrame:
        """The stored table ``name`` of this run; ``build`` is called only if it is not complete yet.

        With ``bucket_by`` the rows are dealt into files by that column, so later joins and
        groupings on it need no shuffle; Spark knows this of tables read by name only.
        """
        if self.path(name) is None:
            target, df = f"{self.folder}/{name}/{uuid.uuid4().hex[:12]}", build()
            if bucket_by and not df.isEmpty():  # bucketed writes leave no file, and so no schema, of an empty table
                target += f"-{buckets}-{bucket_by}"
                df = df.repartition(buckets, bucket_by).sortWithinPartitions(bucket_by)
                self._create(f"{name}_{uuid.uuid4().hex}", target, df)
            else:
                df.write.parquet(target)
        return self.spark.read.parquet(self.path(name))

    def _create(self, table: str, target: str, df: DataFrame) -> None:
        """Write bucketed files, which Spark does for tables only; the table's name goes, its files stay."""
        _, buckets, column = target.rsplit("/", 1)[1].split("-", 2)
        df.write.bucketBy(int(buckets), column).sortBy(column).option("path", target).saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")

    def publish(self) -> list[str]:
        """Make this run the job's current one; returns the names of its tables."""
        self.spark.range(0, 1, 1, 1).write.parquet(f"{self.folder}/published")
        return open_tables(self.spark, self.job, self.folder.rsplit("/", 2)[0])


def open_tables(spark: SparkSession, job: str, root: str | None = None) -> list[str]:
    """Name the tables of the job's newest published run in this session's catalog, and no others."""
    root = (root or work_root(spark)).rstrip("/")
    runs = written(spark, f"{root}/{job}/*/published")
    if not runs:
        raise FileNotFoundError(f"{job} has no published run under {root}")
    paths = {p.split("/")[-2]: p for p in reversed(written(spark, f"{runs[-1].rsplit('/', 1)[0]}/*/*"))}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {job} LOCATION '{root}/{job}'")
    for t in spark.catalog.listTables(job):
        if t.tableType == "EXTERNAL":  # a name only; files of earlier runs stay
            spark.sql(f"DROP TABLE {job}.{t.name}")
    for name, path in paths.items():
        parts = path.rsplit("/", 1)[1].split("-", 2)
        dealt = f"CLUSTERED BY ({parts[2]}) SORTED BY ({parts[2]}) INTO {parts[1]} BUCKETS" if len(parts) > 1 else ""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {job}.{name} ({columns}) USING parquet {dealt} LOCATION '{path}'")
    return [f"{job}.{name}" for name in sorted(paths)]


def save_table(df: DataFrame, job: str, name: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as the current table ``job.name``, which it returns."""
    run = Run(df.sparkSession, job, root=root)
    run.stage(name, lambda: df)
    run.publish()
    return df.sparkSession.table(f"{job}.{name}")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared folder; unlike of a checkpoint, Spark knows its size."""
    path = f"{work_root(df.sparkSession)}/kept/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
