"""Reports for analysts and travellers over a folder of tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.functions.stats import wilson_upper_bound
from sitecover.functions.text import strict_date, trailing_digits_id
from sitecover.operators import (
    advice, areas, candidates, coverage, dedup, frequency, names, occurrence, personal, sites, staging,
)
from sitecover.plans import build, trips
from sitecover.plans.tables import read_filter_options, request_limits, run_frequency_build
from sitecover.session import materialize, scratch_path
from sitecover.sources.files import read_table

BACKTEST_FROM = "2024-01-01"
FORECAST_FROM = "2022-01-01"


def region_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checklists, sites and items behind the frequencies of each county and month."""
    rows, _ = materialize(build.deduplicated(
        spark, data_dir, ["county", "locality_id", "common_name", "observation_date", "sampling_id"]), "dedup-rows")
    return areas.region_coverage(rows, frequency.drop_rare_items(rows))


def county_season_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each item occurs in each county, by quarters of a month."""
    rows, _ = materialize(build.staged(spark, data_dir).select(
        "county", "common_name", "observation_date", "group_id", "sampling_id"), "season-rows")
    return areas.county_seasons(rows)


def item_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items reported more and more, or less and less, over the years in a county and month."""
    rows, _ = materialize(build.staged(spark, data_dir).select(
        "county", "common_name", "observation_date", "group_id", "sampling_id"), "trend-rows")
    return areas.item_trends(rows)


def stored_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties and states to filter by, read from the tables of a build."""
    folder = scratch_path(spark, "build")
    run_frequency_build(spark, build.observations(spark, data_dir), folder)
    return read_filter_options(spark, folder)


def frequency_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency table with the upper Wilson bound beside the lower one."""
    return build.frequency_rows(spark, data_dir).withColumn(
        "wilson_upper_bound", wilson_upper_bound("rolling_detections", "rolling_checklists"))


def frequency_backtest(spark: SparkSession, data_dir: str, first_day: str = BACKTEST_FROM) -> DataFrame:
    """Forecasts from rows before ``first_day`` against the visits from then on."""
    log = build.observations(spark, data_dir)
    day = strict_date("observation_date")
    before = staging.stage_readable(log.filter(day < F.lit(first_day).cast("date")))
    freq = frequency.frequencies_from_dedup(dedup.party_dedup(before, frequency.FREQUENCY_INPUT_COLUMNS))
    later, _ = materialize(staging.stage_observations(log.filter(day >= F.lit(first_day).cast("date")))
                           .select("sampling_id", "locality_id", "observation_date", "common_name"), "later-rows")
    return advice.forecast_bands(freq, later)


def request_site_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items that speak for each chosen site of a request."""
    plan = trips.trip_plan(spark, data_dir)
    return advice.site_explanations(plan.chosen, plan.cells, plan.items)


def trips_within_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites chosen for each request among those near its start point."""
    freq, site_dim = (materialize(table, "build")[0] for table in build.frequency_and_sites(spark, data_dir))
    requests, seen = (read_table(spark, data_dir, name) for name in ("trip_requests", "seen_lists"))
    gains, _ = materialize(candidates.candidate_gains(freq, requests, site_dim, seen), "gains")
    near, _ = materialize(advice.sites_in_reach(gains, site_dim, read_table(spark, data_dir, "trip_starts")), "reach")
    gains, _ = materialize(gains.join(near, ["request_id", "locality_id"], "left_semi"), "gains")
    chosen = coverage.with_cumulative(coverage.select_by_bounds(
        gains, request_limits(requests), lambda places: candidates.matrix_at(freq, requests, places, seen)))
    return (chosen.join(near, ["request_id", "locality_id"])
            .select("request_id", "rank", "locality_id", "distance_km", "marginal_gain", "cumulative_expected"))


def observer_next_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each observer of the log would meet the most new items, per county they know."""
    log = build.observations(spark, data_dir)
    counties = (log.select(trailing_digits_id("observer_id").alias("observer_id"), "county")
                .dropna().distinct())
    freq, site_dim = build.frequency_and_sites(spark, data_dir)
    freq, _ = materialize(freq.select("locality_id", "common_name", "wilson_lower_bound"), "frequencies")
    return advice.observer_next_sites(counties, personal.observer_seen_lists(log), freq, site_dim)


def _kept_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (site, item) pairs of the frequency table, without building it."""
    rows = build.build_rows(spark, data_dir, ["locality_id", "common_name", "observation_date"])
    return frequency.kept_site_items(frequency.years_per_site_item(rows))


def trip_recent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was reported in the last week at the sites of each request, rare visitors included.

    Incomplete checklists count too, since one report is enough.
    """
    log = build.observations(spark, data_dir)
    reports, _ = materialize(staging.convert_observation_columns(
        log.filter(staging.public_site(log) & staging.countable_category()))
        .select("locality_id", "common_name", "observation_date", "sampling_id", "observation_count"), "reports")
    site_dim = sites.site_dimension(build.deduplicated(spark, data_dir, sites.SITE_INPUT_COLUMNS))
    return advice.recent_reports(reports, read_table(spark, data_dir, "trip_requests"), site_dim,
                                 read_table(spark, data_dir, "seen_lists"), _kept_pairs(spark, data_dir))


def seen_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item meant by each seen-list name that the frequency table doesn't know."""
    unknown = candidates.unknown_seen_names(read_table(spark, data_dir, "seen_lists"), _kept_pairs(spark, data_dir))
    items, _ = materialize(names.item_names(build.observations(spark, data_dir)), "item-names")
    return names.suggest_items(materialize(unknown, "unknown-names")[0], items)


def likely_unrecorded_items(spark: SparkSession, data_dir: str, first_day: str = FORECAST_FROM) -> DataFrame:
    """Items that likely occur at a site though nobody has reported them there.

    Forecast twice: from all rows, and (``basis`` 'past') from those before ``first_day`` only, so that
    the method can be checked against what was reported from then on.
    """
    rows, _ = materialize(build.staged(spark, data_dir).select(
        "state", "locality_id", "common_name", "observation_date", "sampling_id")
        .dropna(subset=["state", "locality_id", "common_name", "observation_date"]), "forecast-rows")
    past = rows.filter(F.col("observation_date") < F.lit(first_day).cast("date"))
    forecasts = [occurrence.unrecorded_items(part).select(F.lit(basis).alias("basis"), "*")
                 for basis, part in (("past", past), ("all", rows))]
    return forecasts[0].unionByName(forecasts[1])
