"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Where stored tables, stages and stream progress live; later sessions find them by it.
STORE_SETTING = "spark.cohortflow.store.dir"

# Stream state on local disk, not in executor memory, which it would outgrow.  A micro-batch
# stores its changes only, and all state of an executor shares one bounded cache.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1000",
    # Counting all keys costs one more look-up for each row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings the jobs are tuned for; applied only where a session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    **STREAM_CONF,
}


def build_session(master: str = "local[*]", app_name: str = "cohortflow", **conf: str) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, stages and stream state, the same for every session.

    It is the setting ``spark.cohortflow.store.dir``, else ``spark.checkpoint.dir``
    as configured (Spark itself adds a new random folder to that in each session).
    A local session that names neither gets a temporary folder of its own; on a
    cluster that is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    checkpoints = spark.conf.get("spark.checkpoint.dir", None)
    root = spark.conf.get(STORE_SETTING, None) or checkpoints or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
        root = tempfile.mkdtemp(prefix="cohortflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoints or root)
    return root.rstrip("/")
