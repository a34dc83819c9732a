"""Seen-list jobs over a folder of tables (``personal_exports``, ``observations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecover.operators import personal
from sitecover.session import materialize
from sitecover.sources.files import read_table


def _exports(spark, data_dir):
    return read_table(spark, data_dir, "personal_exports")


def stage_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed personal export rows of countable items."""
    return personal.stage_personal(_exports(spark, data_dir))


def seen_list_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first observation of every countable item, written and read back."""
    rows = personal.seen_list_build(personal.stage_personal(_exports(spark, data_dir)))
    return materialize(rows, "seen-lists")[0]


def normalize_seen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's set of seen item names, as the upload form reads them."""
    return personal.normalize_seen_names(_exports(spark, data_dir))


def personal_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows staging drops, with the reason."""
    return personal.personal_export_rejects(_exports(spark, data_dir))


def observer_seen_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observer's first record of each countable item in the whole log."""
    return personal.observer_seen_lists(read_table(spark, data_dir, "observations"))
