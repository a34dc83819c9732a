"""Per-site, per-item, per-day-of-year detection frequencies.

Steps (each is also exposed on its own):

1. ``years_per_site_item`` / ``drop_rare_items``: remove items seen at a site
   in one calendar year only (strays).
2. ``daily_visit_counts`` (denominator, per locality text) and
   ``daily_detection_counts`` (numerator, per site): distinct checklists per
   day of year, all years together.
3. ``densify_daily``: every visited site-day with every item kept at the site,
   zero-filled.
4. ``rolling_counts``: sums over a seven-day window of day positions.
5. ``rolling_frequency``: ratio and Wilson lower bound.

Scale notes.  Raw rows are only shuffled by (site, item) for the stray
filter; the day counts are aggregations with map-side combine, so the busy
site is reduced before shuffling.  The dense table (site-days x items, the
largest intermediate) is never shuffled: per site the visited days are
collected into one bounded array (at most 366 days x locality texts), per
(site, item) the detection days into a map of at most 366 entries, the two
are joined once on the site, and dense rows are generated by ``explode``
with the window sums computed from map lookups of the six neighbouring days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecover.functions.stats import rolling_ratio, wilson_lower_bound
from sitecover.session import materialize

FREQUENCY_COLUMNS = ["locality", "locality_id", "day_of_year", "common_name",
                     "rolling_detections", "rolling_checklists", "rolling_freq",
                     "wilson_lower_bound"]
DENSE_COLUMNS = ["locality", "locality_id", "day_of_year", "common_name",
                 "total_detections", "total_checklists"]
# Columns of the deduplicated log the frequency steps read.
FREQUENCY_INPUT_COLUMNS = ["locality", "locality_id", "common_name", "observation_date",
                           "sampling_id"]

WINDOW_HALF_WIDTH = 3      # days on each side of the rolling window
DAYS_IN_AXIS = 366         # day-of-year axis, leap day included


def years_per_site_item(dedup: DataFrame) -> DataFrame:
    """Distinct calendar years per (locality_id, common_name); NULL keys form groups."""
    return (dedup.groupBy("locality_id", "common_name")
            .agg(F.count_distinct(F.year("observation_date")).alias("years_observed"))
            .select("locality_id", "common_name", F.col("years_observed").cast("bigint")))


def rare_site_items(years: DataFrame) -> DataFrame:
    """Pairs seen in at most one calendar year: the strays the build removes."""
    return years.filter(F.col("years_observed") <= 1)


def kept_site_items(years: DataFrame) -> DataFrame:
    """Pairs seen in more than one year, both keys non-null."""
    return (years.filter((F.col("years_observed") > 1) & F.col("locality_id").isNotNull()
                         & F.col("common_name").isNotNull())
            .select("locality_id", "common_name"))


def drop_rare_items(dedup: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Rows whose (site, item) pair was seen in more than one calendar year.

    A semi-join against the kept pairs; adaptive execution broadcasts the
    pairs when their measured size is small and splits skewed partitions of
    a busy pair otherwise.
    """
    if years is None:
        years = years_per_site_item(dedup)
    kept = dedup.join(kept_site_items(years), ["locality_id", "common_name"], "left_semi")
    return kept.select(*dedup.columns)


def daily_visit_counts(kept: DataFrame) -> DataFrame:
    """Distinct checklists per (locality text, site, day of year): the denominator."""
    return (kept.groupBy("locality", "locality_id",
                         F.dayofyear("observation_date").alias("day_of_year"))
            .agg(F.count_distinct("sampling_id").alias("total_checklists"))
            .select("locality", "locality_id", "day_of_year",
                    F.col("total_checklists").cast("bigint")))


def daily_detection_counts(kept: DataFrame) -> DataFrame:
    """Distinct checklists per (site, day of year, item): the numerator."""
    return (kept.groupBy("locality_id", F.dayofyear("observation_date").alias("day_of_year"),
                         "common_name")
            .agg(F.count_distinct("sampling_id").alias("total_detections"))
            .select("locality_id", "day_of_year", "common_name",
                    F.col("total_detections").cast("bigint")))


# --- window positions ----------------------------------------------------------

def _position(day: Column, edge: str) -> Column:
    """Map key of a day: its window position.

    ``year_end``: days 1-3 sit at 367-369 (after day 366), every other day at
    its own number, so days 4-6 do not see the year's end.  ``circular``: the
    day itself, with neighbours taken modulo 366.
    """
    if edge == "year_end":
        return F.when(day <= WINDOW_HALF_WIDTH, day + DAYS_IN_AXIS).otherwise(day)
    if edge == "circular":
        return day
    raise ValueError(f"unknown window edge rule: {edge!r}")


def _neighbour(pos: Column, offset: int, edge: str) -> Column:
    if edge == "year_end":
        return pos + F.lit(offset)
    return F.pmod(pos - 1 + F.lit(offset), F.lit(DAYS_IN_AXIS)) + 1


def _window_sum(m: Column, pos: Column, edge: str) -> Column:
    """Sum of map values at the positions within the window around ``pos``."""
    total = F.lit(0).cast("bigint")
    for offset in range(-WINDOW_HALF_WIDTH, WINDOW_HALF_WIDTH + 1):
        total = total + F.coalesce(F.try_element_at(m, _neighbour(pos, offset, edge)),
                                   F.lit(0).cast("bigint"))
    return total


def _site_calendar(visits: DataFrame, edge: str) -> DataFrame:
    """Per site: its visited days (with texts) and day-position maps.

    ``days`` holds one entry per day of year (NULL day included) with the
    checklists of each locality text; ``checklists_at`` maps a position to the
    checklists of all texts, ``texts_at`` to the number of texts visited that
    day, and each day entry carries its window sum of checklists.
    """
    per_day = (visits.groupBy("locality_id", "day_of_year")
               .agg(F.sum("total_checklists").alias("n_all"),
                    F.count(F.lit(1)).alias("texts"),
                    F.collect_list(F.struct("locality", "total_checklists")).alias("by_text")))
    per_site = per_day.groupBy("locality_id").agg(
        F.collect_list(F.struct("day_of_year", "n_all", "texts", "by_text")).alias("days"))
    dated = F.filter("days", lambda d: d["day_of_year"].isNotNull())
    checklists_at = F.map_from_entries(F.transform(
        dated, lambda d: F.struct(_position(d["day_of_year"], edge), d["n_all"])))
    texts_at = F.map_from_entries(F.transform(
        dated, lambda d: F.struct(_position(d["day_of_year"], edge),
                                  d["texts"].cast("bigint"))))
    with_maps = per_site.select("locality_id", "days", checklists_at.alias("checklists_at"),
                                texts_at.alias("texts_at"))
    days = F.transform("days", lambda d: F.struct(
        d["day_of_year"].alias("day_of_year"), d["by_text"].alias("by_text"),
        _window_sum(F.col("checklists_at"), _position(d["day_of_year"], edge), edge)
        .alias("rolling_checklists")))
    return with_maps.select("locality_id", days.alias("days"), "texts_at")


def _item_calendar(detections: DataFrame) -> DataFrame:
    """Per (site, item): map day of year -> distinct detecting checklists."""
    return (detections.filter(F.col("day_of_year").isNotNull())
            .groupBy("locality_id", "common_name")
            .agg(F.map_from_entries(F.collect_list(
                F.struct("day_of_year", "total_detections"))).alias("detected_on")))


def dense_daily_rows(visits: DataFrame, detections: DataFrame, items: DataFrame,
                     edge: str = "year_end") -> DataFrame:
    """Dense rows with daily and rolling counts, generated per (site, item).

    Output: locality, locality_id, day_of_year, common_name, total_detections,
    total_checklists, rolling_detections, rolling_checklists.  Rows with a
    NULL day carry NULL rolling counts.
    """
    sites = _site_calendar(visits, edge)
    pairs = items.join(_item_calendar(detections), ["locality_id", "common_name"], "left")
    joined = pairs.join(sites, "locality_id")
    # Rows of all texts on a day share the site's detections, so each detection
    # day weighs in once per locality text visited that day.
    weighted = F.map_from_entries(F.transform(
        F.map_entries(F.coalesce("detected_on", F.create_map().cast("map<int,bigint>"))),
        lambda e: F.struct(_position(e["key"], edge),
                           e["value"] * F.try_element_at(F.col("texts_at"),
                                                         _position(e["key"], edge)))))
    # Expressions next to a generator are evaluated per generated row, so the
    # per-pair map is built in its own projection first.  The arrays are never
    # empty (collect_list of at least one row), so explode_outer gives the same
    # rows as explode; it avoids the inferred ``size(days) > 0`` filter, which
    # would re-evaluate the higher-order expressions that build ``days``.
    per_pair = joined.select("locality_id", "common_name", "detected_on",
                             weighted.alias("weighted"), "days")
    per_day = per_pair.select(
        "locality_id", "common_name", "detected_on", "weighted",
        F.explode_outer("days").alias("d"))
    per_text = per_day.select(
        "locality_id", "common_name", "detected_on", "weighted",
        F.col("d.day_of_year").alias("day_of_year"),
        F.col("d.rolling_checklists").alias("rolling_checklists"),
        F.explode_outer("d.by_text").alias("t"))
    day = F.col("day_of_year")
    return per_text.select(
        F.col("t.locality").alias("locality"), "locality_id", "day_of_year", "common_name",
        F.coalesce(F.try_element_at("detected_on", day), F.lit(0).cast("bigint"))
        .alias("total_detections"),
        F.col("t.total_checklists").alias("total_checklists"),
        F.when(day.isNotNull(), _window_sum(F.col("weighted"), _position(day, edge), edge))
        .alias("rolling_detections"),
        F.col("rolling_checklists"),
    )


def densify_daily(visits: DataFrame, detections: DataFrame, items: DataFrame) -> DataFrame:
    """Every visited site-day with every item kept at the site, zero-filled detections."""
    return dense_daily_rows(visits, detections, items).select(*DENSE_COLUMNS)


def rolling_counts(visits: DataFrame, detections: DataFrame, items: DataFrame,
                   edge: str = "year_end") -> DataFrame:
    """Seven-day window sums of detections and checklists per (site, item) and day.

    ``edge="year_end"`` moves days 1-3 after day 366 (the year's end is seen
    from days 1-3, not from days 4-6); ``edge="circular"`` wraps the whole
    366-day axis.
    """
    rows = dense_daily_rows(visits, detections, items, edge)
    return (rows.filter(F.col("day_of_year").isNotNull())
            .select("locality", "locality_id", "day_of_year", "common_name",
                    F.col("rolling_detections").cast("int").alias("rolling_detections"),
                    F.col("rolling_checklists").cast("int").alias("rolling_checklists")))


def rolling_frequency(rolling: DataFrame) -> DataFrame:
    """Add rolling_freq = k/n and its Wilson lower bound (z = 1.64)."""
    k, n = F.col("rolling_detections"), F.col("rolling_checklists")
    return rolling.select(
        "locality", "locality_id", "day_of_year", "common_name",
        "rolling_detections", "rolling_checklists",
        rolling_ratio(k, n).alias("rolling_freq"),
        wilson_lower_bound(k, n).alias("wilson_lower_bound"))


def frequency_steps(dedup: DataFrame, written: bool = False):
    """The intermediate tables of the build from deduplicated rows.

    Returns (years, kept rows, visits, detections, kept items).  Three tables
    are written once under the session's checkpoint folder because several
    branches read them and each branch would otherwise prune its own columns
    and recompute them: the five input columns (else the log is rescanned and
    the party shuffle redone), the kept (site, item) pairs, and the kept rows
    (else the stray semi-join runs once per count).  ``written``: ``dedup``
    is already a stored table, so its columns are read directly.
    """
    rows = dedup.select(*FREQUENCY_INPUT_COLUMNS)
    if not written:
        rows, _ = materialize(rows, "dedup-rows")
    years = years_per_site_item(rows)
    items, _ = materialize(kept_site_items(years), "kept-items")
    kept, _ = materialize(
        rows.join(items, ["locality_id", "common_name"], "left_semi").select(*rows.columns),
        "kept-rows")
    visits = daily_visit_counts(kept)
    detections = daily_detection_counts(kept)
    return years, kept, visits, detections, items


def frequencies_from_dedup(dedup: DataFrame, edge: str = "year_end",
                           written: bool = False) -> DataFrame:
    """Rolling frequency table from party-deduplicated staged rows."""
    _, _, visits, detections, items = frequency_steps(dedup, written)
    return rolling_frequency(rolling_counts(visits, detections, items, edge))
