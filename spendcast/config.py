"""Session defaults and the shared working folder used for written outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces small
# shuffle partitions at run time, and splits skewed join partitions (one item holds a
# large share of all bookings). Timestamps carry no zone, so the session zone is pinned.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Largest row count of a dimension table that jobs broadcast. Above it the join is left to
# the planner (sort-merge join, with adaptive skew splitting).
BROADCAST_MAX_ROWS_KEY = "spendcast.broadcast.maxRows"
BROADCAST_MAX_ROWS_DEFAULT = 2_000_000

# Optional root folder for job outputs; defaults to a subfolder of spark.checkpoint.dir.
OUTPUT_ROOT_KEY = "spendcast.output.root"


def build_session(app_name: str = "spendcast", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and outputs.

    Read from ``spark.checkpoint.dir``. Only a local session without that setting gets a
    fresh folder of its own; on a cluster the setting is required, because a machine-local
    folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="spendcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder of job outputs: ``spendcast.output.root`` or ``<checkpoint dir>/spendcast``."""
    configured = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    return shared_root(spark) + "/spendcast"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used, for one run of the job ``name``."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def broadcast_max_rows(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_MAX_ROWS_KEY, None)
    return int(value) if value else BROADCAST_MAX_ROWS_DEFAULT
