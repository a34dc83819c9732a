"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from
# measured shuffle sizes (broadcast only when the built side is small),
# splits skewed join partitions and coalesces tiny ones.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def make_session(app_name: str = "sitecover", master: str | None = None,
                 shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session: ``SparkContext.setCheckpointDir`` if called, else
    the ``spark.checkpoint.dir`` setting.  The jobs never invent a local
    folder, since executors on a cluster could not read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder all executors share")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/sitecover-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage in a single job (``Dataset.checkpoint`` computes its input
    twice unless it is cached).  The row count comes from the written files'
    footers, not from recomputing ``df``.  Returns ``(DataFrame, rows)``.  The
    folder is new for every call.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    return written, written.count()
