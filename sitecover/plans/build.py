"""Jobs of the frequency build, from the raw observation log.

Every function takes ``(spark, data_dir)``, reads ``observations`` from the
folder and returns a DataFrame.  The builds and the quarantine write their tables
to the session's checkpoint folder when called, and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.operators import dedup, frequency, sites, staging
from sitecover.plans.releases import recompute_sites
from sitecover.plans.tables import read_frequency_table, run_frequency_build
from sitecover.session import materialize, scratch_path
from sitecover.sources.files import read_table

log = logging.getLogger(__name__)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_observations(observations(spark, data_dir))


def deduplicated(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Staged rows without party copies; text that can't be read is null."""
    return dedup.party_dedup(staged(spark, data_dir), columns)


def build_rows(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Deduplicated rows of a stored build, which leaves unreadable raw rows to the quarantine."""
    return dedup.party_dedup(staging.stage_readable(observations(spark, data_dir)), columns)


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed complete checklists at public sites with countable item categories."""
    return staged(spark, data_dir)


def observation_ingest_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read from the raw log."""
    return staging.observation_ingest_count(observations(spark, data_dir))


def staging_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each staging rule, and the rows kept."""
    return staging.staging_drop_counts(observations(spark, data_dir))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows (one per failing column) whose numeric or flag text cannot be read."""
    return materialize(staging.validation_failures(observations(spark, data_dir)), "quarantine")[0]


def duplicate_observation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids occurring more than once, with copies, versions and latest edit."""
    return staging.duplicate_observation_records(observations(spark, data_dir))


def party_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows without the copies of an item made by other party members."""
    return dedup.party_dedup(staged(spark, data_dir))


def years_per_site_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar years in which each item was recorded at each site."""
    return frequency.years_per_site_item(
        deduplicated(spark, data_dir, ["locality_id", "common_name", "observation_date"]))


def rare_site_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(site, item) pairs recorded in at most one calendar year."""
    return frequency.rare_site_items(years_per_site_item(spark, data_dir))


def drop_rare_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows of pairs recorded in more than one year."""
    return frequency.drop_rare_items(deduplicated(spark, data_dir))


def _steps(spark: SparkSession, data_dir: str):
    return frequency.frequency_steps(
        deduplicated(spark, data_dir, frequency.FREQUENCY_INPUT_COLUMNS))


def daily_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct checklists per locality text, site and day of year."""
    return _steps(spark, data_dir)[2]


def daily_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct checklists reporting each item per site and day of year."""
    return _steps(spark, data_dir)[3]


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visited site-day with every kept item of the site, zero-filled."""
    _, _, visits, detections, items = _steps(spark, data_dir)
    return frequency.densify_daily(visits, detections, items)


def rolling_counts(spark: SparkSession, data_dir: str, edge: str = "year_end") -> DataFrame:
    """Seven-day window sums per site, item and day."""
    _, _, visits, detections, items = _steps(spark, data_dir)
    return frequency.rolling_counts(visits, detections, items, edge)


def rolling_counts_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day window sums with the day axis wrapped as a full circle."""
    return rolling_counts(spark, data_dir, "circular")


def frequency_rows(spark: SparkSession, data_dir: str, edge: str = "year_end") -> DataFrame:
    """The rows of the frequency table, computed without writing it."""
    return frequency.frequencies_from_dedup(
        build_rows(spark, data_dir, frequency.FREQUENCY_INPUT_COLUMNS), edge)


def frequency_build(spark: SparkSession, data_dir: str, edge: str = "year_end") -> DataFrame:
    """Rolling detection frequency and Wilson lower bound per site, item and day.

    Writes every table of the build, reports the rows read, and reads the frequency table back.
    """
    result = run_frequency_build(spark, observations(spark, data_dir),
                                 scratch_path(spark, "build"), edge)
    log.info("%d rows read, %d quarantined, tables in %s",
             result.rows_read, result.quarantined, result.folder)
    return read_frequency_table(spark, f"{result.folder}/rolling_frequency")


def frequency_build_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency table with the window wrapping fully around the year."""
    return frequency_build(spark, data_dir, "circular")


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per site: name, mean coordinates, county, state."""
    return sites.site_dimension(deduplicated(spark, data_dir, sites.SITE_INPUT_COLUMNS))


def list_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties available for filtering, numbered in sorted order."""
    return sites.list_counties(deduplicated(spark, data_dir, ["county"]))


def sites_with_several_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites recorded under more than one locality text."""
    return sites.sites_with_several_names(
        deduplicated(spark, data_dir, ["locality_id", "locality"]))


def site_item_lookup(spark: SparkSession, data_dir: str, locality: str | None = None,
                     common_name: str | None = None) -> DataFrame:
    """Frequency rows of one item at one named site.

    Only the sites of that name are computed, from their rows and those of the parties seen there.
    Without arguments it looks up the most recorded item at the busiest
    locality of the log, as a quick check of a fresh build.
    """
    if locality is None or common_name is None:
        locality, common_name = sites.busiest_site_item(
            deduplicated(spark, data_dir, ["locality", "common_name"])).first()
    rows = staging.stage_readable(observations(spark, data_dir))
    named = rows.filter((F.col("locality") == F.lit(locality)) & F.col("locality_id").isNotNull())
    places, _ = materialize(named.select("locality_id").distinct(), "named-sites")
    return sites.site_item_lookup(recompute_sites(rows, places), locality, common_name)


def best_days_per_site_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of year with the highest Wilson bound per site and item."""
    return sites.best_days_per_site_item(frequency_rows(spark, data_dir))


def approx_daily_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of the daily checklist counts."""
    from sitecover.operators import approx
    _, kept, _, _, _ = _steps(spark, data_dir)
    return approx.approx_daily_visit_counts(kept)


def approx_items_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct kept items per site."""
    from sitecover.operators import approx
    _, kept, _, _, _ = _steps(spark, data_dir)
    return approx.approx_items_per_site(kept)


LEARNED_INPUT_COLUMNS = frequency.FREQUENCY_INPUT_COLUMNS + ["duration_minutes", "observation_type"]


def learned_detection_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-based detection probability per site, item and visited day at a standard effort."""
    from sitecover.operators import learned
    dedup_rows = deduplicated(spark, data_dir, LEARNED_INPUT_COLUMNS)
    years = frequency.years_per_site_item(dedup_rows.select(*frequency.FREQUENCY_INPUT_COLUMNS))
    kept = frequency.drop_rare_items(dedup_rows, years)
    return learned.learned_detection_probability(
        kept, frequency.kept_site_items(years), frequency.daily_visit_counts(kept))


TRIP_INPUT_COLUMNS = list(dict.fromkeys(frequency.FREQUENCY_INPUT_COLUMNS
                                        + sites.SITE_INPUT_COLUMNS))


def frequency_and_sites(spark: SparkSession, data_dir: str, edge: str = "year_end"):
    """The frequency table and site dimension from one pass of staging and party dedup.

    The deduplicated rows (only the columns both need) are written once and
    both tables derive from them.
    """
    rows, _ = materialize(build_rows(spark, data_dir, TRIP_INPUT_COLUMNS), "dedup-trip-rows")
    freq = frequency.frequencies_from_dedup(rows, edge, written=True)
    return freq, sites.site_dimension(rows.select(*sites.SITE_INPUT_COLUMNS))
