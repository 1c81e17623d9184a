"""Session settings and shared working folders.

Jobs read two things from the session: the time zone, which must be UTC so
that wall-clock and instant conversions are exact, and ``spark.checkpoint.dir``,
the shared folder where jobs stage rows and keep stream checkpoints. On a
cluster that folder must be on shared storage; the library never invents a
machine-local folder when the setting is present.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC (wall-clock parsing relies on it)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the context's checkpoint folder is used.
    Failing that, a local session gets a fresh local folder, registered as the
    checkpoint folder so later calls agree; on a cluster, where machines do not
    share such a folder, it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    current = spark.sparkContext.getCheckpointDir()
    if not root:
        if current:
            # The context keeps its checkpoints in a unique child of the folder it was given.
            root = current.rsplit("/", 1)[0]
        elif not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        else:
            root = tempfile.mkdtemp(prefix="civiclake-")
            spark.sparkContext.setCheckpointDir(root)
    elif not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run's files."""
    return f"{shared_root(spark)}/civiclake/{name}-{uuid.uuid4().hex[:12]}"


def build_session(
    master: str = "local[*]",
    app: str = "civiclake",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI).

    ``checkpoint_dir`` names the shared folder for staged rows and stream
    checkpoints; on a cluster, pass a folder on shared storage.
    ``shuffle_partitions`` is for small local runs; without it Spark's own
    setting holds. ``driver_memory`` sizes the driver's heap, which in local mode is also
    where every task runs; it applies only when this call starts the JVM.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
