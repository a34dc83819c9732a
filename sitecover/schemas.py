"""Declared schemas of the raw inputs.

The raw log and personal exports are read as text under these schemas and
converted in the staging projections; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw observation log, in export order: (header text, column name).
OBSERVATION_LOG_COLUMNS = [
    ("GLOBAL UNIQUE IDENTIFIER", "global_unique_identifier"),
    ("LAST EDITED DATE", "last_edited_date"),
    ("TAXONOMIC ORDER", "taxonomic_order"),
    ("CATEGORY", "category"),
    ("COMMON NAME", "common_name"),
    ("SCIENTIFIC NAME", "scientific_name"),
    ("OBSERVATION COUNT", "observation_count"),
    ("COUNTRY", "country"),
    ("COUNTRY CODE", "country_code"),
    ("STATE", "state"),
    ("STATE CODE", "state_code"),
    ("COUNTY", "county"),
    ("COUNTY CODE", "county_code"),
    ("LOCALITY", "locality"),
    ("LOCALITY ID", "locality_id"),
    ("LOCALITY TYPE", "locality_type"),
    ("LATITUDE", "latitude"),
    ("LONGITUDE", "longitude"),
    ("OBSERVATION DATE", "observation_date"),
    ("TIME OBSERVATIONS STARTED", "time_observations_started"),
    ("OBSERVER ID", "observer_id"),
    ("SAMPLING EVENT IDENTIFIER", "sampling_event_identifier"),
    ("OBSERVATION TYPE", "observation_type"),
    ("DURATION MINUTES", "duration_minutes"),
    ("EFFORT DISTANCE KM", "effort_distance_km"),
    ("NUMBER OBSERVERS", "number_observers"),
    ("ALL SPECIES REPORTED", "all_species_reported"),
    ("GROUP IDENTIFIER", "group_identifier"),
    ("TRIP COMMENTS", "trip_comments"),
]

RAW_OBSERVATION_NAMES = [name for _, name in OBSERVATION_LOG_COLUMNS]

OBSERVATION_LOG_SCHEMA = T.StructType(
    [T.StructField(header, T.StringType(), True) for header, _ in OBSERVATION_LOG_COLUMNS])

RAW_OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_OBSERVATION_NAMES])

# Columns of a personal export file, in file order: (header text, column name).
PERSONAL_EXPORT_COLUMNS = [
    ("Submission ID", "submission_id"),
    ("Common Name", "common_name"),
    ("Scientific Name", "scientific_name"),
    ("Taxonomic Order", "taxonomic_order"),
    ("Count", "count"),
    ("State/Province", "state_province"),
    ("County", "county"),
    ("Location ID", "location_id"),
    ("Location", "location"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Date", "date"),
    ("Time", "time"),
    ("Protocol", "protocol"),
    ("Duration (Min)", "duration_min"),
    ("All Obs Reported", "all_obs_reported"),
    ("Distance Traveled (km)", "distance_traveled_km"),
    ("Number of Observers", "number_of_observers"),
]

PERSONAL_EXPORT_SCHEMA = T.StructType(
    [T.StructField(header, T.StringType(), True) for header, _ in PERSONAL_EXPORT_COLUMNS])

STAGED_OBSERVATION_TYPES = [
    ("global_id", "bigint"), ("last_edited_date", "date"), ("taxonomic_order", "double"),
    ("species_category", "string"), ("common_name", "string"), ("scientific_name", "string"),
    ("observation_count", "int"), ("country", "string"), ("country_code", "string"),
    ("state", "string"), ("state_code", "string"), ("county", "string"),
    ("county_code", "string"), ("locality", "string"), ("locality_id", "bigint"),
    ("locality_type", "string"), ("latitude", "float"), ("longitude", "float"),
    ("observation_date", "date"), ("time_observations_started", "int"),
    ("observer_id", "bigint"), ("sampling_id", "bigint"), ("observation_type", "string"),
    ("duration_minutes", "int"), ("effort_distance_km", "float"), ("number_observers", "int"),
    ("all_species_reported", "boolean"), ("group_id", "bigint"),
]

STAGED_OBSERVATION_NAMES = [name for name, _ in STAGED_OBSERVATION_TYPES]

FREQUENCY_TYPES = [
    ("locality", "string"), ("locality_id", "bigint"), ("day_of_year", "int"), ("common_name", "string"),
    ("rolling_detections", "int"), ("rolling_checklists", "int"), ("rolling_freq", "double"),
    ("wilson_lower_bound", "double"),
]

SITE_TYPES = [
    ("locality_id", "bigint"), ("locality", "string"), ("latitude", "double"), ("longitude", "double"),
    ("county", "string"), ("state", "string"),
]


def ddl(*columns: tuple[str, str]) -> str:
    """A schema text of (name, type) pairs."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)

# Item categories that count towards frequencies; slashes, groups ("spuh")
# and hybrids are left out.
COUNTABLE_CATEGORIES = ["species", "issf", "form", "domestic"]
