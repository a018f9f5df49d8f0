"""Session defaults and the shared scratch location jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # About 64 MB per task after a shuffle and 128 MB per scan split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Day keys and epoch values in this library are UTC; pin the session to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder jobs write staged files, tables and checkpoints into.

    This is ``spark.checkpoint.dir`` as the cluster names it. When the session
    has none, a folder below the warehouse directory (where the session keeps
    its tables, so every executor reaches it) is used and registered as the
    checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tidemark_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: it writes below :func:`scratch_root`."""
    scratch_root(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the scratch root, unique to this call."""
    return f"{scratch_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A table name unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from those files.

    Survives executor loss (unlike a local checkpoint) and lets later steps
    overwrite the paths ``df`` was read from.
    """
    ensure_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)
