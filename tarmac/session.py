"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for dates cut from timestamps,
# adaptive execution for shuffle sizing and skewed joins, short restarts of streams.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's join even where that costs a shuffle for the grouping after it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A scheduled run ends before Spark's periodic upkeep of stream state, so upkeep comes with each
    # commit.  Every second one writes the state whole, and a restart need not replay all changes so far.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings the jobs need on an existing session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "tarmac", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and table versions.

    The cluster names it in ``spark.checkpoint.dir``.  Only when that is unset,
    as in a local test run, a fresh folder is made and registered.  On a
    cluster that would be a folder of one machine, so it is an error there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not current:
        current = tempfile.mkdtemp(prefix="tarmac-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current.rstrip("/")


def new_subdir(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    base = work_dir(spark)
    stamp = f"{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return f"{base}/{name}-{stamp}"


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
