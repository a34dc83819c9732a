"""Every step from the log to the answers on one small made-up log, with values worked out by hand.

Site 1 (Pond) has visits on day 121 in two years, on day 124 and on day 130; site 2 (Hill)
on day 152 in two years.
"""

import datetime as dt
import math

import pytest

from sitecover.plans import build, reports, trips
from sitecover.session import scratch_path
from tests.helpers import observation, observation_log


def _bound(k, n):
    """Lower end of the Wilson interval for k of n at z = 1.64."""
    p, z = k / n, 1.64
    return (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


A, B = _bound(2, 3), _bound(2, 4)


@pytest.fixture(scope="module")
def data(spark):
    pond = {"locality": "Pond", "county": "K", "state": "S", "latitude": "44.5", "longitude": "-70"}
    hill = {"locality": "Hill", "county": "M", "state": "S", "latitude": "45", "longitude": "-71"}
    seen = lambda visit, site, day, name, party=None, **more: observation(
        visit, site, day, party, common_name=name, scientific_name="Genus", **(pond if site == 1 else hill), **more)
    log = [
        seen(1, 1, "2019-05-01", "Wren"), seen(1, 1, "2019-05-01", "Robin"), seen(1, 1, "2019-05-01", "Robin"),
        seen(2, 1, "2020-04-30", "Wren"), seen(3, 1, "2020-05-03", "Robin"), seen(4, 1, "2021-05-10", "Wren"),
        seen(5, 1, "2021-05-11", "Hawk"),  # a stray; nothing is left of its checklist
        seen(7, 1, "2021-05-10", "Robin", "G1"), seen(6, 1, "2021-05-10", "Robin", "G1"),  # one party
        seen(8, 2, "2019-06-01", "Wren"), seen(9, 2, "2020-05-31", "Wren"), seen(10, 2, "2020-05-31", "Owl"),
        seen(11, 2, "2021-06-01", "Owl"),
        seen(12, 2, "2021-06-01", "Crow", all_species_reported="0"),
        seen(13, 3, "2021-06-01", "Crow", effort_distance_km="far"),  # can't be read, so no build counts it
        seen(14, 3, "2022-06-01", "Crow", effort_distance_km="far"),
    ]
    folder = scratch_path(spark, "small-log")
    days = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    tables = {
        "observations": observation_log(spark, log),
        "trip_requests": spark.createDataFrame(
            [(1, None, *days, 2, None, None), (2, 5, *days, 1, "", "S")],
            "request_id long, user_id long, start_date date, end_date date, k int, county string, state string"),
        "seen_lists": spark.createDataFrame([(2, "Wren"), (2, "wren"), (2, "Dodo"), (2, "Dodo")],
                                            "request_id long, common_name string"),
        "personal_exports": spark.createDataFrame([(5, "Robin (Old)", "Genus"), (6, "Owl", "Genus")],
                                                  "user_id long, common_name string, scientific_name string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


def _near(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_daily_counts(spark, data):
    assert _rows(build.daily_visit_counts(spark, data), "locality", "locality_id", "day_of_year", "total_checklists") == [
        ("Hill", 2, 152, 4), ("Hill", 3, 152, 2), ("Pond", 1, 121, 2), ("Pond", 1, 124, 1), ("Pond", 1, 130, 2)]
    assert _rows(build.daily_detection_counts(spark, data), "locality_id", "day_of_year", "common_name",
                 "total_detections") == [
        (1, 121, "Robin", 1), (1, 121, "Wren", 2), (1, 124, "Robin", 1), (1, 130, "Robin", 1), (1, 130, "Wren", 1),
        (2, 152, "Owl", 2), (2, 152, "Wren", 2), (3, 152, "Crow", 2)]


def test_dense_daily_rows(spark, data):
    got = _rows(build.densify_daily(spark, data).filter("locality_id = 1"), "locality", "day_of_year", "common_name",
                "total_detections", "total_checklists")
    assert got == [("Pond", 121, "Robin", 1, 2), ("Pond", 121, "Wren", 2, 2), ("Pond", 124, "Robin", 1, 1),
                   ("Pond", 124, "Wren", 0, 1), ("Pond", 130, "Robin", 1, 2), ("Pond", 130, "Wren", 1, 2)]


def test_frequencies(spark, data):
    wren = [(121, 2, 3, 2 / 3, A), (124, 2, 3, 2 / 3, A), (130, 1, 2, 0.5, _bound(1, 2))]
    columns = ["day_of_year", "rolling_detections", "rolling_checklists", "rolling_freq", "wilson_lower_bound"]
    assert _rows(build.site_item_lookup(spark, data, "Pond", "Wren"), *columns) == _near(wren)
    assert build.site_item_lookup(spark, data, "pond", "Wren").count() == 0
    stored = build.frequency_build(spark, data)
    assert _rows(stored.filter("locality = 'Pond' and common_name = 'Wren'"), *columns) == _near(wren)
    assert {r.locality_id for r in stored.collect()} == {1, 2}
    assert _rows(build.best_days_per_site_item(spark, data), "locality_id", "common_name", "best_day", "best_bound") == \
        _near([(1, "Robin", 121, A), (1, "Wren", 121, A), (2, "Owl", 152, B), (2, "Wren", 152, B)])


def test_unreadable_text_counts_as_null_in_the_reports_on_the_log(spark, data):
    assert _rows(build.years_per_site_item(spark, data).filter("locality_id = 3"), "common_name", "years_observed") == [
        ("Crow", 2)]
    assert {r.locality_id for r in build.site_dimension(spark, data).collect()} == {1, 2, 3}


def test_gains_and_targets(spark, data):
    assert _rows(trips.first_pick_gains(spark, data), "request_id", "locality_id", "gain") == _near(
        [(1, 1, 2 * A), (1, 2, 2 * B), (2, 1, A), (2, 2, B)])
    assert _rows(trips.second_pick_gains(spark, data), "request_id", "locality_id", "gain") == _near(
        [(1, 2, B + B * (1 - A)), (2, 2, B)])
    assert _rows(trips.target_items(spark, data), "request_id", "rank", "common_name", "probability") == _near(
        [(1, 1, "Robin", A), (1, 1, "Wren", A), (1, 2, "Owl", B), (1, 2, "Wren", B), (2, 1, "Robin", A)])


def test_seen_names(spark, data):
    assert _rows(trips.unknown_seen_names(spark, data), "request_id", "common_name") == [(2, "Dodo"), (2, "wren")]
    # The traveller of request 2 has also uploaded Robin, so only Owl is new to them.
    assert _rows(trips.optimize_with_export_seen(spark, data), "request_id", "total_expected_lifers",
                 "num_candidate_hotspots", "num_potential_lifers", "geographic_filter") == _near(
        [(1, 2 * A + B + B * (1 - A), 2, 3, "All areas"), (2, B, 1, 1, "S")])


def test_log_without_countable_rows(spark, data):
    folder = scratch_path(spark, "nothing-to-count")
    rows = [observation(1, 1, "2019-05-01", locality_type="P"), observation(2, 1, "2020-05-01", latitude="north")]
    observation_log(spark, rows).write.parquet(f"{folder}/observations.parquet")
    for name in ("trip_requests", "seen_lists"):
        spark.read.parquet(f"{data}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert build.frequency_build(spark, folder).count() == build.frequency_build_circular(spark, folder).count() == 0
    assert trips.trip_optimize(spark, folder).count() == 0 and reports.stored_filter_options(spark, folder).count() == 0
    assert [r.expected_new for r in trips.best_trip_weeks(spark, folder).collect()] == [0.0] * 104
