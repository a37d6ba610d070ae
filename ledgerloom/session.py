"""Spark session settings for the close, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, AQE for runtime re-planning
# (partition coalescing, skew splitting, broadcast conversion by measured size).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerloom",
                  local_memory: str = "8g") -> SparkSession:
    """A session with the close's settings. In local mode the one JVM is driver and
    executor at once, so its heap (``local_memory``) bounds every task; on a cluster
    the deployment's own memory settings apply."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", local_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. ``fallback`` is only used when the
    setting is absent and is then recorded in the session; without one, a local session
    takes a new temporary folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None and spark.sparkContext.master.startswith("local"):
        fallback = tempfile.mkdtemp(prefix="ledgerloom-")
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set; give a shared folder")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


# Settings under which a frame is checkpointed: an action's shuffle files are removed when
# it ends, and partitions are merged up to their advised size, so that a small table
# becomes one file and not one for each core.
CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def materialize(df):
    """Compute a small intermediate once and cut its lineage.

    With ``spark.checkpoint.dir`` set (shared storage on a cluster) the frame is
    checkpointed there, so a lost executor costs a re-read, not a recomputation of the
    ledger; without it the frame is cached in executor memory. Nothing reads the shuffle
    files of a checkpointed frame again, so they are removed at once.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None):
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        before = {key: spark.conf.get(key, None) for key in CHECKPOINT_SETTINGS}
        for key, value in CHECKPOINT_SETTINGS.items():
            spark.conf.set(key, value)
        try:
            # The settings hold for frames that are made under them.
            return df.select("*").checkpoint(eager=True)
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return df.cache()
