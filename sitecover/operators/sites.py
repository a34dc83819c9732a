"""Site-level tables: descriptive dimension, county list, naming checks, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecover.operators.ranking import global_positions

SITE_INPUT_COLUMNS = ["locality_id", "locality", "latitude", "longitude", "county", "state"]
SITE_COLUMNS = SITE_INPUT_COLUMNS


def site_dimension(dedup: DataFrame) -> DataFrame:
    """One row per site id (NULL ids form one row).

    Coordinates are averaged as DOUBLE; name, county and state take the
    smallest non-null value, a deterministic pick when a site has several.
    """
    return (dedup.groupBy("locality_id")
            .agg(F.min("locality").alias("locality"),
                 F.avg(F.col("latitude").cast("double")).alias("latitude"),
                 F.avg(F.col("longitude").cast("double")).alias("longitude"),
                 F.min("county").alias("county"),
                 F.min("state").alias("state"))
            .select(*SITE_COLUMNS))


def list_counties(dedup: DataFrame) -> DataFrame:
    """Distinct counties (NULL included once), numbered in code-point order, NULL last."""
    counties = dedup.select("county").distinct()
    return global_positions(counties, [F.col("county").asc_nulls_last()]).orderBy("position")


def sites_with_several_names(dedup: DataFrame) -> DataFrame:
    """Sites with more than one distinct non-null locality text."""
    return (dedup.filter(F.col("locality_id").isNotNull())
            .groupBy("locality_id")
            .agg(F.count_distinct("locality").alias("name_count"))
            .filter(F.col("name_count") > 1)
            .select("locality_id", F.col("name_count").cast("bigint")))


def site_item_lookup(freq: DataFrame, locality: str, common_name: str) -> DataFrame:
    """Frequency rows of ``common_name`` at every site named ``locality`` (exact text)."""
    return freq.filter((F.col("locality") == F.lit(locality))
                       & (F.col("common_name") == F.lit(common_name)))


def busiest_site_item(dedup: DataFrame) -> DataFrame:
    """One row: the (locality, common_name) pair with the most rows (ties by text)."""
    counted = (dedup.filter(F.col("locality").isNotNull() & F.col("common_name").isNotNull())
               .groupBy("locality", "common_name").agg(F.count(F.lit(1)).alias("n")))
    best = counted.agg(F.max(F.struct(
        "n", "locality", "common_name")).alias("b"))
    return best.select(F.col("b.locality").alias("locality"),
                       F.col("b.common_name").alias("common_name"))


def best_days_per_site_item(freq: DataFrame) -> DataFrame:
    """Per (site, item) with a non-null bound: the day with the greatest bound.

    Ties go to the lowest day.  One aggregation with map-side combine.
    """
    best = (freq.filter(F.col("wilson_lower_bound").isNotNull())
            .groupBy("locality_id", "common_name")
            .agg(F.max(F.struct(F.col("wilson_lower_bound").alias("b"),
                                F.negative("day_of_year").alias("nd"))).alias("m")))
    return best.select("locality_id", "common_name",
                       F.negative("m.nd").cast("int").alias("best_day"),
                       F.col("m.b").alias("best_bound"))
