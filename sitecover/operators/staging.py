"""Staging of the raw observation log: rename, convert, filter, monitor.

The raw log arrives as text.  Staging keeps complete checklists ('all species
reported') at public sites ('H') whose item category counts, and converts the
columns to typed values.  Conversions are tolerant: text that does not convert
becomes NULL.  The companion reports count what each rule removes, quarantine
rows whose numeric text cannot be read, and list record ids that repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecover.functions.text import (
    decimal_text_to_double, decimal_text_to_int, flag_to_boolean, hms_to_seconds,
    strict_date, trailing_digits_id,
)
from sitecover.schemas import COUNTABLE_CATEGORIES, RAW_OBSERVATION_NAMES


def public_site(raw: DataFrame):
    return F.col("locality_type") == "H"


def countable_category():
    return F.col("category").isin(*COUNTABLE_CATEGORIES)


def complete_checklist():
    return flag_to_boolean("all_species_reported").eqNullSafe(True)


def convert_observation_columns(raw: DataFrame) -> DataFrame:
    """Typed projection of raw log rows (no filtering)."""
    return raw.select(
        trailing_digits_id("global_unique_identifier").alias("global_id"),
        F.col("last_edited_date").try_cast("timestamp").cast("date").alias("last_edited_date"),
        decimal_text_to_double("taxonomic_order").alias("taxonomic_order"),
        F.col("category").alias("species_category"),
        F.col("common_name"),
        F.col("scientific_name"),
        decimal_text_to_int("observation_count").alias("observation_count"),
        "country", "country_code", "state", "state_code", "county", "county_code", "locality",
        trailing_digits_id("locality_id").alias("locality_id"),
        F.col("locality_type"),
        decimal_text_to_double("latitude").cast("float").alias("latitude"),
        decimal_text_to_double("longitude").cast("float").alias("longitude"),
        strict_date("observation_date").alias("observation_date"),
        hms_to_seconds("time_observations_started").alias("time_observations_started"),
        trailing_digits_id("observer_id").alias("observer_id"),
        trailing_digits_id("sampling_event_identifier").alias("sampling_id"),
        F.col("observation_type"),
        decimal_text_to_int("duration_minutes").alias("duration_minutes"),
        decimal_text_to_double("effort_distance_km").cast("float").alias("effort_distance_km"),
        decimal_text_to_int("number_observers").alias("number_observers"),
        flag_to_boolean("all_species_reported").alias("all_species_reported"),
        trailing_digits_id("group_identifier").alias("group_id"),
    )


def stage_observations(raw: DataFrame) -> DataFrame:
    """Complete checklists at public sites with countable categories, typed.

    The filters run on the raw text columns first, so Parquet sources prune
    row groups on ``locality_type`` and ``category`` before any conversion.
    """
    kept = raw.filter(public_site(raw) & countable_category() & complete_checklist())
    return convert_observation_columns(kept)


def observation_ingest_count(raw: DataFrame) -> DataFrame:
    """Number of rows read from the raw log (one row, ``rows_read``)."""
    return raw.agg(F.count(F.lit(1)).alias("rows_read"))


def staging_drop_counts(raw: DataFrame) -> DataFrame:
    """Rows removed by each staging rule, and the rows kept.

    One pass with conditional counts (map-side partial aggregation), then a
    four-row unpivot.
    """
    site_ok = F.coalesce(public_site(raw), F.lit(False))
    cat_ok = F.coalesce(countable_category(), F.lit(False))
    flag_ok = complete_checklist()
    counts = raw.agg(
        F.count_if(~site_ok).alias("locality_type"),
        F.count_if(~cat_ok).alias("category"),
        F.count_if(~flag_ok).alias("incomplete"),
        F.count_if(site_ok & cat_ok & flag_ok).alias("kept"),
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("rows"))
        for rule in ("locality_type", "category", "incomplete", "kept")
    ])))


# Raw columns checked before a build, and the check that their text converts.
def _number_ok(c):
    return F.col(c).isNull() | F.col(c).rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _flag_ok(c):
    return F.col(c).isNull() | F.lower(F.trim(F.col(c))).isin("true", "false", "t", "f", "1", "0")


VALIDATED_COLUMNS = [
    ("latitude", _number_ok),
    ("longitude", _number_ok),
    ("effort_distance_km", _number_ok),
    ("duration_minutes", _number_ok),
    ("number_observers", _number_ok),
    ("all_species_reported", _flag_ok),
]


def validation_failures(raw: DataFrame) -> DataFrame:
    """One row per raw row and failing column: (global_unique_identifier, column, value)."""
    failures = F.filter(
        F.array(*[
            F.when(~ok(name), F.struct(F.lit(name).alias("column"), F.col(name).alias("value")))
            for name, ok in VALIDATED_COLUMNS
        ]),
        lambda x: x.isNotNull(),
    )
    return (raw.select("global_unique_identifier", F.explode(failures).alias("f"))
            .select("global_unique_identifier", "f.column", "f.value"))


def rows_passing_validation(raw: DataFrame) -> DataFrame:
    """Raw rows whose checked columns all convert (the build continues on these)."""
    cond = F.lit(True)
    for name, ok in VALIDATED_COLUMNS:
        cond = cond & ok(name)
    return raw.filter(cond)


def duplicate_observation_records(raw: DataFrame) -> DataFrame:
    """Record ids occurring in more than one row: copies, distinct versions, latest edit.

    Only (id, row fingerprint, edit time) is shuffled, never the wide rows
    with their free-text comments: the fingerprint is SHA-256 of the row as
    JSON (NULL fields are left out, so NULL and '' differ), which tells rows
    apart exactly for any practical purpose.  The distinct count runs as two
    aggregation levels with map-side combine, so a hot id is reduced before
    it is shuffled.
    """
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_OBSERVATION_NAMES])), 256)
    return (raw.select("global_unique_identifier", fingerprint.alias("fp"),
                       F.col("last_edited_date").try_cast("timestamp").alias("edited"))
            .groupBy("global_unique_identifier")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("fp").alias("versions"),
                 F.max("edited").alias("latest_edit"))
            .filter(F.col("copies") > 1)
            .select("global_unique_identifier", F.col("copies").cast("bigint"),
                    F.col("versions").cast("bigint"), "latest_edit"))


def stage_readable(log: DataFrame) -> DataFrame:
    """Staged rows of a build: raw rows with unreadable text are left to the quarantine."""
    return stage_observations(rows_passing_validation(log))
