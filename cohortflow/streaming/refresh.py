"""A stored outcomes report kept current as source rows arrive in batches.

Each batch is a run with a folder of its own.  Applying it:

1. stores the batch's rows;
2. finds the students they belong to;
3. recomputes the report for those students only, over all rows received so
   far (every report value of a student depends only on that student's rows
   and the small shared code tables);
4. stores the report anew, with all other students' rows as they were.  It has
   one row per graduate and is small beside the sources.

A batch counts as applied once its report has been written, so it is applied
entirely or not at all.  An applied batch is skipped, and a stopped one goes on
with the rows it has stored, so no batch is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions import sid
from cohortflow.plans.report import REPORT_COLUMNS, graduate_outcomes_report
from cohortflow.session import work_root
from cohortflow.sources import SCHEMAS, Sources
from cohortflow.sources.schemas import STUDENT_KEYS
from cohortflow.sources.store import Run, written
from cohortflow.spec import DEFAULT_SPEC, CohortSpec

BASE_BATCH = "base"



class OutcomesRefresh:
    """The report stored under ``root``, over the tables ``base`` and every batch applied to it."""

    def __init__(self, spark: SparkSession, base: Sources, root: str, name: str = "outcomes", spec: CohortSpec = DEFAULT_SPEC):
        self.spark, self.base, self.root, self.name, self.spec = spark, base, root.rstrip("/"), name, spec
        work_root(spark)  # checkpoints need the shared folder

    def _reports(self) -> list[str]:
        """Where the report of each applied batch lies, in order."""
        return written(self.spark, f"{self.root}/{self.name}/*/report/*")

    def applied(self) -> list[str]:
        """Batch ids applied so far, in order."""
        return [p.split("/")[-3].split("-", 1)[1] for p in self._reports()]

    def current(self) -> DataFrame:
        """The stored report as of the last applied batch."""
        reports = self._reports()
        if not reports:
            raise FileNotFoundError("the report has not been initialised")
        return self.spark.read.parquet(reports[-1]).select(*REPORT_COLUMNS)

    def sources(self, new: Mapping[str, DataFrame] | None = None) -> Sources:
        """Base tables with the rows of every applied batch, and of ``new``, appended."""
        changes = {}
        runs = [p.rsplit("/", 2)[0] for p in self._reports()]
        for table in STUDENT_KEYS:
            paths = [p for run in runs for p in written(self.spark, f"{run}/{table}/*")]
            extra = [self.spark.read.schema(SCHEMAS[table]).parquet(*paths)] if paths else []
            extra += [new[table]] if new and table in new else []
            if extra:
                changes[table] = reduce(DataFrame.unionByName, extra, getattr(self.base, table))
        return self.base.replace(**changes)

    def initialise(self) -> DataFrame:
        """Store the report over the base tables, unless already done."""
        if not self._reports():
            Run(self.spark, self.name, f"000000-{BASE_BATCH}", self.root).stage(
                "report", lambda: graduate_outcomes_report(self.base, self.spec)
            )
        return self.current()

    def apply(self, batch_id: str, rows: Mapping[str, DataFrame]) -> DataFrame:
        """Apply one batch of appended rows (table name to DataFrame); idempotent per id."""
        if batch_id == BASE_BATCH:
            raise ValueError(f"{BASE_BATCH} is reserved")
        unknown = set(rows) - set(STUDENT_KEYS)
        if unknown:
            raise ValueError(f"{sorted(unknown)} do not grow by batches")
        stored = self.initialise()
        applied = self.applied()
        if batch_id in applied:
            return stored
        run = Run(self.spark, self.name, f"{len(applied):06d}-{batch_id}", self.root)
        new = {t: run.stage(t, lambda df=df, t=t: df.select(*SCHEMAS[t].fieldNames())) for t, df in rows.items()}
        touched = reduce(
            DataFrame.unionByName, [df.select(sid(STUDENT_KEYS[t]).alias("student_id")) for t, df in new.items()]
        ).distinct().checkpoint()
        # The report filters large tables by its graduates as it reads them, so only who is a graduate is narrowed here.
        received = self.sources(new)
        narrowed = received.replace(credentials=received.of_students(touched).credentials)
        run.stage("report", lambda: stored.join(touched, "student_id", "left_anti").unionByName(
            graduate_outcomes_report(narrowed, self.spec)
        ))
        return self.current()
