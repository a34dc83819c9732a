"""Intermediate tables of the multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitecover.session import materialize


def write_step(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back; first let go of earlier steps.

    Spark deletes shuffle files when the driver collects the objects that refer to them,
    which on an idle driver can take long; asking for it keeps one step's files on disk.
    """
    df.sparkSession.sparkContext._jvm.System.gc()
    written, _ = materialize(df, label)
    return written
