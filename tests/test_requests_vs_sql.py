"""Request-side and seen-list jobs against their DuckDB statements."""

import pytest

from sitecover.plans import seen, seen_sql, trips, trips_sql
from tests.helpers import assert_same_rows

CASES = [
    ("expand_request_days", trips.expand_request_days, trips_sql.EXPAND_REQUEST_DAYS_SQL),
    ("request_geo_sites", trips.request_geo_sites, trips_sql.REQUEST_GEO_SITES_SQL),
    ("stage_personal", seen.stage_personal, seen_sql.STAGE_PERSONAL_SQL),
    ("seen_list_build", seen.seen_list_build, seen_sql.SEEN_LIST_BUILD_SQL),
    ("normalize_seen_names", seen.normalize_seen_names, seen_sql.NORMALIZE_SEEN_NAMES_SQL),
    ("personal_export_rejects", seen.personal_export_rejects, seen_sql.PERSONAL_EXPORT_REJECTS_SQL),
    ("observer_seen_lists", seen.observer_seen_lists, seen_sql.OBSERVER_SEEN_LISTS_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, statement):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), statement, path)
