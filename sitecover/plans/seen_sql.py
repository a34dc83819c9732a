"""DuckDB SQL stating what the seen-list jobs return (views: personal_exports,
observations)."""

from sitecover.plans.build_sql import CONVERTED_OBSERVATIONS_SQL, _dbl, _flag, _id, _int

_TIME12 = "try_strptime(time, '%I:%M %p')"

STAGE_PERSONAL_SQL = f"""
WITH p AS (SELECT *, split_part(common_name, ' (', 1) AS cname FROM personal_exports)
SELECT user_id, {_dbl('taxonomic_order')} AS taxonomic_order, cname AS common_name,
       scientific_name, {_int('count')} AS observation_count, state_province AS state, county,
       location AS locality, {_id('location_id')} AS locality_id,
       CAST({_dbl('latitude')} AS FLOAT) AS latitude, CAST({_dbl('longitude')} AS FLOAT) AS longitude,
       CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(date AS DATE) END
         AS observation_date,
       CAST(hour({_TIME12}) * 3600 + minute({_TIME12}) * 60 + second({_TIME12}) AS INTEGER)
         AS time_observations_started,
       {_id('submission_id')} AS sampling_id, protocol AS observation_type,
       {_int('duration_min')} AS duration_minutes,
       CAST({_dbl('distance_traveled_km')} AS FLOAT) AS effort_distance_km,
       {_int('number_of_observers')} AS number_observers,
       {_flag('all_obs_reported')} AS all_species_reported
FROM p
WHERE cname IS NOT NULL AND scientific_name IS NOT NULL
  AND NOT (contains(cname, '/') OR contains(cname, ' sp.') OR contains(scientific_name, ' x '))
"""

SEEN_LIST_BUILD_SQL = f"""
WITH staged AS ({STAGE_PERSONAL_SQL})
SELECT user_id, taxonomic_order, common_name, scientific_name, observation_date, locality FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, common_name
    ORDER BY observation_date ASC NULLS LAST, taxonomic_order ASC NULLS FIRST,
             scientific_name ASC NULLS FIRST, locality ASC NULLS FIRST) AS rn
  FROM staged) WHERE rn = 1
"""

NORMALIZE_SEEN_NAMES_SQL = """
SELECT DISTINCT user_id, n AS common_name FROM (
  SELECT user_id, split_part(trim(COALESCE(common_name, '')), ' (', 1) AS n,
         trim(COALESCE(scientific_name, '')) AS s
  FROM personal_exports)
WHERE n <> '' AND NOT (contains(n, '/') OR contains(n, ' sp.') OR contains(s, ' x '))
"""

PERSONAL_EXPORT_REJECTS_SQL = """
SELECT user_id, submission_id, common_name, scientific_name, reason FROM (
  SELECT *, CASE
    WHEN common_name IS NULL THEN 'no_name'
    WHEN contains(split_part(common_name, ' (', 1), '/') THEN 'slash'
    WHEN contains(split_part(common_name, ' (', 1), ' sp.') THEN 'spuh'
    WHEN COALESCE(contains(scientific_name, ' x '), false) THEN 'hybrid'
    WHEN scientific_name IS NULL THEN 'no_scientific_name' END AS reason
  FROM personal_exports) WHERE reason IS NOT NULL
"""

OBSERVER_SEEN_LISTS_SQL = f"""
WITH c AS (
  SELECT observer_id, split_part(common_name, ' (', 1) AS common_name, scientific_name,
         observation_date, locality
  FROM ({CONVERTED_OBSERVATIONS_SQL})
  WHERE species_category IS NULL OR species_category NOT IN ('slash', 'spuh', 'hybrid'))
SELECT observer_id, common_name, scientific_name, observation_date, locality FROM (
  SELECT *, row_number() OVER (
    PARTITION BY observer_id, common_name
    ORDER BY observation_date ASC NULLS LAST, scientific_name ASC NULLS FIRST,
             locality ASC NULLS FIRST) AS rn
  FROM c WHERE observer_id IS NOT NULL AND common_name IS NOT NULL) WHERE rn = 1
"""
