"""Finding the item that a misspelt name means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def item_names(raw: DataFrame) -> DataFrame:
    """Distinct species names (``item``) of the raw log, without names of forms."""
    return (raw.filter((F.col("category") == "species") & ~F.col("common_name").contains(" ("))
            .select(F.col("common_name").alias("item")).distinct())


def folded(name: Column) -> Column:
    """The name in lower case without outer white space."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def _part(text: Column, length: Column, part: Column, shift: Column) -> Column:
    """One of ``MOST_EDITS + 1`` even parts of a text of ``length``, read ``shift`` characters later."""
    cut = lambda i: F.floor(i * length / (MOST_EDITS + 1)).cast("int")
    return F.substring(text, cut(part) + shift + 1, cut(part + 1) - cut(part))


def _range(low: int, high: int) -> Column:
    return F.explode(F.sequence(F.lit(low), F.lit(high)))


def similar_names(names: DataFrame, items: DataFrame) -> DataFrame:
    """(name, item, distance): pairs at most ``MOST_EDITS`` edits apart, from distinct texts ``name`` and ``item``.

    Cut into one part more than there are edits, an item's folded name keeps a part whole, which
    the other name holds at most ``MOST_EDITS`` characters away.  Only pairs that share such a part
    are compared, so the names never meet all items.
    """
    whole = (items.withColumn("target", folded(F.col("item"))).withColumn("length", F.length("target"))
             .withColumn("part", _range(0, MOST_EDITS))
             .withColumn("piece", _part(F.col("target"), F.col("length"), F.col("part"), F.lit(0))))
    sent = (names.withColumn("sent", folded(F.split_part("name", F.lit(" ("), F.lit(1))))
            .withColumn("longer", _range(-MOST_EDITS, MOST_EDITS))
            .withColumn("length", F.length("sent") + F.col("longer")).filter(F.col("length") >= 0)
            .withColumn("part", _range(0, MOST_EDITS)).withColumn("shift", _range(-MOST_EDITS, MOST_EDITS)))
    start = F.floor(F.col("part") * F.col("length") / (MOST_EDITS + 1)) + F.col("shift")
    sent = (sent.filter(start >= 0)
            .withColumn("piece", _part(F.col("sent"), F.col("length"), F.col("part"), F.col("shift")))
            .select("name", "sent", "length", "part", "piece").distinct())
    return (sent.join(whole, ["length", "part", "piece"]).select("name", "sent", "item", "target").distinct()
            .withColumn("distance", F.levenshtein("sent", "target")).filter(F.col("distance") <= MOST_EDITS)
            .select("name", "item", "distance"))


def suggest_items(unknown: DataFrame, items: DataFrame) -> DataFrame:
    """(request_id, common_name, item, distance): the one item nearest to each name that is no item itself.

    ``item`` is NULL when no item is near enough or several are equally near.
    """
    asked = unknown.join(items, F.col("common_name") == F.col("item"), "left_anti")
    near = similar_names(asked.select(F.col("common_name").alias("name")).dropna().distinct(), items)
    best = (near.groupBy("name", "distance").agg(F.count("*").alias("ties"), F.min("item").alias("item"))
            .groupBy("name").agg(F.min(F.struct("distance", "ties", "item")).alias("best")).filter("best.ties = 1"))
    return (asked.join(best, F.col("common_name") == F.col("name"), "left")
            .select("request_id", "common_name", "best.item", "best.distance"))
