"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps must never shift, ANSI casts must fail loudly,
# and adaptive execution re-plans joins (broadcast on measured size, skew splitting) at runtime.
# Jobs write whole tables, most of them several times; zstd stores the same rows in less space than Spark's default.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# Defaults for sessions this library creates. Streaming state (every bill id seen, open windows) lives
# in RocksDB on executor disk rather than on the JVM heap. Not imposed on a caller's session, whose
# existing stream checkpoints may use another state store.
NEW_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "clinicflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings; extra `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **NEW_SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs that must cut lineage or keep streaming progress write below it, so every executor
    (and a restarted driver) sees the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of job `name` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/clinicflow/{name}/{run_id or uuid.uuid4().hex}"
