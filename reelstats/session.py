"""Spark session settings and shared scratch space.

Jobs that cut lineage or keep state (checkpoints, ledgers, versioned tables)
need a folder that every executor can reach.  On a cluster that is the
folder named by ``spark.checkpoint.dir``; it is read from the session and
never replaced by a machine-local folder.  Only a local-mode session without
that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job of the library relies on: UTC wall clock for all date
# arithmetic on epoch seconds, adaptive execution for runtime re-planning of
# joins, partition counts and skewed keys; and hash aggregation of sketches for
# more groups than Spark's default of 128 before it falls back to sorting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "20000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "reelstats", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a new temporary folder; any other
    session without one is an error, because executors on other machines
    could not see a local folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="reelstats-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/reelstats/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are cached before checkpointing, because writing an uncached
    checkpoint recomputes the whole plan a second time; the cache is
    released once the checkpoint files exist.
    """
    from pyspark import StorageLevel
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    result = cached.checkpoint(eager=True)
    cached.unpersist()
    return result
