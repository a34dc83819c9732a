"""Numbering rows in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecover.session import materialize

PLACE_BITS = 33  # of monotonically_increasing_id: the row's place in its partition


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` across the whole DataFrame.

    The sorted rows are written once with their partition and place in it.  A row's
    position is its place plus the rows of all partitions before; only these counts,
    one per partition, meet in one window.
    """
    rows, _ = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "ordered")
    rows = rows.select(*df.columns, F.shiftright("_id", PLACE_BITS).alias("_part"),
                       F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("_place"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_part").agg(F.count("*").alias("rows"))
               .select("_part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_before") + F.col("_place") + 1).cast("int").alias(name)))
