"""What the log holds per county: data coverage, seasons, trends, and the areas to filter by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = 12
PERIODS = 48  # four per month: days 1-7, 8-14, 15-21 and the rest
FLAT = 1e-9  # yearly changes up to this are none


def filter_options(dedup: DataFrame) -> DataFrame:
    """(kind, value, sites): every county and state of the rows, with its number of sites."""
    areas = F.array(F.struct(F.lit("county").alias("kind"), F.col("county").alias("value")),
                    F.struct(F.lit("state").alias("kind"), F.col("state").alias("value")))
    return (dedup.select("locality_id", F.inline(areas)).groupBy("kind", "value")
            .agg(F.count_distinct("locality_id").alias("sites")))


def region_coverage(dedup: DataFrame, kept: DataFrame) -> DataFrame:
    """Checklists, sites and items per county and month, all years together.

    ``dedup`` names the counties, ``kept`` holds the rows that count.  Every county has
    twelve rows; a month without data shows zeros.
    """
    counts = (kept.filter(F.col("observation_date").isNotNull())
              .groupBy(F.col("county").alias("area"), F.month("observation_date").alias("at"))
              .agg(F.count_distinct("sampling_id").alias("checklists"),
                   F.count_distinct("locality_id").alias("sites"),
                   F.count_distinct("common_name").alias("items")))
    grid = (dedup.select("county").distinct()
            .select("county", F.explode(F.sequence(F.lit(1), F.lit(MONTHS))).alias("month")))
    return (grid.join(counts, F.col("county").eqNullSafe(F.col("area")) & (F.col("month") == F.col("at")), "left")
            .select("county", "month", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                                         for c in ("checklists", "sites", "items")]))


def dated_visits(staged: DataFrame) -> DataFrame:
    """The dated rows with their ``visit``: a party's checklists are one, others one each."""
    visit = F.struct(F.col("group_id").isNull().alias("alone"), F.coalesce("group_id", "sampling_id").alias("id"))
    return staged.filter(F.col("observation_date").isNotNull() & visit["id"].isNotNull()).withColumn("visit", visit)


def county_seasons(staged: DataFrame) -> DataFrame:
    """Share of visits that report each item, per county and quarter of a month.

    ``share`` is NULL where nobody visited.
    """
    day = F.dayofmonth("observation_date")
    period = (F.month("observation_date") - 1) * 4 + F.least(F.ceil(day / 7), F.lit(4))
    rows = dated_visits(staged).select("county", "common_name", period.cast("int").alias("period"), "visit")
    visits = rows.groupBy("county", "period").agg(F.count_distinct("visit").alias("visits"))
    reports = rows.groupBy("county", "common_name", "period").agg(F.count_distinct("visit").alias("reports"))
    by_period = lambda name: F.map_from_entries(F.collect_list(F.struct("period", name))).alias(name)
    seasons = visits.groupBy(F.col("county").alias("area")).agg(by_period("visits"))
    items = reports.groupBy("county", "common_name").agg(by_period("reports"))
    count = lambda name: F.coalesce(F.try_element_at(name, F.col("period")), F.lit(0).cast("bigint")).alias(name)
    return (items.join(seasons, F.col("county").eqNullSafe(F.col("area")))
            .select("county", "common_name", "visits", "reports",
                    F.explode(F.sequence(F.lit(1), F.lit(PERIODS))).alias("period"))
            .select("county", "common_name", "period", count("visits"), count("reports"))
            .withColumn("share", F.try_divide(F.col("reports").cast("double"), F.col("visits"))))


def item_trends(staged: DataFrame) -> DataFrame:
    """Yearly change of the share of visits that report an item, per county and month of the year.

    ``yearly_change`` is the slope of the least-squares line through one point per visit: its
    year, and 1 if it reports the item, else 0.  It is NULL when all visits fall in one year.
    Visits and reports are counted per year first, so a line needs a few sums only.
    """
    rows = dated_visits(staged).select("county", F.month("observation_date").alias("month"), "common_name", "visit",
                                       F.year("observation_date").alias("year"))
    place, year = ["county", "month"], F.col("year") - 2000  # small numbers keep the sums exact
    count = F.count_distinct("visit").alias("n")
    by_year = rows.groupBy(F.col("county").alias("area"), F.col("month").alias("at"), "year").agg(count)
    visits = by_year.groupBy("area", "at").agg(
        F.sum("n").alias("visits"), F.sum(F.col("n") * year).alias("years"),
        F.sum(F.col("n") * year * year).alias("squares"), (F.min("year") < F.max("year")).alias("several"))
    reports = rows.groupBy(*place, "common_name", "year").agg(count).groupBy(*place, "common_name").agg(
        F.sum("n").alias("reports"), F.sum(F.col("n") * year).alias("reported"))
    mean = F.col("years") / F.col("visits")
    slope = (F.col("reported") - mean * F.col("reports")) / (F.col("squares") - mean * F.col("years"))
    return (reports.join(visits, F.col("county").eqNullSafe(F.col("area")) & (F.col("month") == F.col("at")))
            .withColumn("slope", F.when(F.col("several"), slope))
            .select(*place, "common_name", "visits", "reports",
                    F.when(F.abs("slope") <= FLAT, 0.0).otherwise(F.col("slope")).alias("yearly_change")))
