"""Running a streaming aggregation and reading its current result.

Structured Streaming keeps the aggregates, one row per key, in its state store
and the source offsets beside them, so a restarted query resumes where the last
finished micro-batch ended.  That state is the result: it is read back as it stood
after the last finished micro-batch, and nothing else is stored.  What a read
costs therefore depends on the number of keys, not on how many updates there were.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.session import STREAM_CONF, work_root
from cohortflow.sources.store import exists


@dataclass(frozen=True)
class StreamState:
    """Where one stream keeps its checkpoint."""

    root: str

    @staticmethod
    def under(spark: SparkSession, name: str, root: str | None = None) -> "StreamState":
        return StreamState(f"{(root or work_root(spark)).rstrip('/')}/streams/{name}")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Any session's streams keep their state as recommended, unless it says otherwise itself."""
    unset = [k for k in STREAM_CONF if spark.conf.get(k, None) is None]
    for k in unset:
        spark.conf.set(k, STREAM_CONF[k])
    try:
        yield
    finally:
        for k in unset:
            spark.conf.unset(k)


def run_to_end(aggregated: DataFrame, state: StreamState) -> None:
    """Process everything that has arrived, micro-batch by micro-batch, and stop."""
    with _stream_settings(aggregated.sparkSession):  # the query keeps the settings it starts with
        q = (
            aggregated.writeStream.outputMode("update").format("noop")
            .option("checkpointLocation", state.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current(spark: SparkSession, state: StreamState, keys: str, values: str) -> DataFrame:
    """The stream's aggregates, with the grouping columns and aggregates named and typed in their order."""
    key, value = StructType.fromDDL(keys), StructType.fromDDL(values)
    if not exists(spark, f"{state.checkpoint}/state"):  # nothing has arrived yet
        return spark.createDataFrame([], StructType([*key.fields, *value.fields]))
    operators = spark.read.format("state-metadata").load(state.checkpoint)
    aggregation = operators.where("operatorName = 'stateStoreSave'").select("operatorId").first()[0]
    with _stream_settings(spark):
        rows = spark.read.format("statestore").option("operatorId", aggregation).load(state.checkpoint)
    return rows.select(F.col("key").cast(key).alias("k"), F.col("value").cast(value).alias("v")).select("k.*", "v.*")
