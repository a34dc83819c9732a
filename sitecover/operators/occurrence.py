"""Forecasting which items occur at a site although nobody has reported them there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unrecorded_items(rows: DataFrame) -> DataFrame:
    """(locality_id, common_name, score) for the items of a site's state that it has no row of.

    ``rows`` has (state, locality_id, common_name, sampling_id) without null places and names.
    The score is the chance that an item missed on all n checklists of a site is reported on the next n.
    Its rate of reports varies between sites around its share q of all checklists; with an exponential
    spread the chance is nq / (1 + 2nq).  So a site that few people visited says little about what it
    lacks, and a frequent item is likelier than a rare one.

    A state's items are one list, bounded by the number of species.  Each site subtracts its own from
    it, so the many pairs are generated in place and never shuffled by pair.
    """
    own = rows.groupBy("locality_id").agg(F.count_distinct("sampling_id").alias("visits"),
                                          F.collect_set("common_name").alias("recorded"))
    by_state = rows.groupBy("state").agg(F.collect_set("common_name").alias("items"))
    around = (rows.select("locality_id", "state").distinct().join(by_state, "state")
              .groupBy("locality_id").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    total = rows.agg(F.count_distinct("sampling_id")).first()[0]
    shares = rows.groupBy("common_name").agg((F.count_distinct("sampling_id") / F.lit(max(total, 1))).alias("share"))
    expected = F.col("visits") * F.col("share")
    return (own.join(around, "locality_id")
            .select("locality_id", "visits", F.explode(F.array_except("items", "recorded")).alias("common_name"))
            .join(shares, "common_name")
            .select("locality_id", "common_name", (expected / (1 + 2 * expected)).alias("score")))
