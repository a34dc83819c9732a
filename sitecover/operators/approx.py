"""Sketch-based estimates for quick coverage views.

A HyperLogLog sketch per group takes constant memory and merges before the shuffle, so
no group needs its exact distinct set.  Sketches of ``2**SKETCH_BITS`` registers are exact
in effect for small groups and within about 2 % for large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 12


def approx_daily_visit_counts(kept: DataFrame) -> DataFrame:
    """Estimated distinct checklists per (locality text, site, day of year)."""
    return (kept.groupBy("locality", "locality_id",
                         F.dayofyear("observation_date").alias("day_of_year"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sampling_id", F.lit(SKETCH_BITS))).cast("double")
                 .alias("approx_checklists")))


def approx_items_per_site(kept: DataFrame) -> DataFrame:
    """Estimated distinct non-null item names per non-null site."""
    return (kept.filter(F.col("locality_id").isNotNull())
            .groupBy("locality_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("common_name", F.lit(SKETCH_BITS))).cast("double").alias("approx_items")))
