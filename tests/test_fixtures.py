"""Hand-made edge cases: readers, conversions, dedup, window edges, bounds, dates.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitecover.functions.stats import wilson_lower_bound
from sitecover.operators import candidates, dedup, frequency, ranking, staging
from sitecover.schemas import OBSERVATION_LOG_COLUMNS, RAW_OBSERVATION_NAMES, RAW_OBSERVATION_SCHEMA
from sitecover.sources.files import read_observation_log, read_personal_exports

BASE = {
    "global_unique_identifier": "URN:X:OBS1", "last_edited_date": "2024-05-02 10:11:12",
    "taxonomic_order": "1234", "category": "species", "common_name": "Item A",
    "scientific_name": "Genus a", "observation_count": "3", "country": "C", "country_code": "CC",
    "state": "S1", "state_code": "CC-S1", "county": "K1", "county_code": "CC-S1-001",
    "locality": "Site One", "locality_id": "L11", "locality_type": "H", "latitude": "44.5",
    "longitude": "-73.25", "observation_date": "2024-01-05", "time_observations_started": "07:15:00",
    "observer_id": "obsr77", "sampling_event_identifier": "S9001", "observation_type": "Traveling",
    "duration_minutes": "45", "effort_distance_km": "1.2", "number_observers": "2",
    "all_species_reported": "1", "group_identifier": None, "trip_comments": None,
}


def raw_rows(spark, *changes):
    rows = [tuple({**BASE, **c}[n] for n in RAW_OBSERVATION_NAMES) for c in changes]
    return spark.createDataFrame(rows, RAW_OBSERVATION_SCHEMA)


def test_staging_conversions_and_filters(spark):
    raw = raw_rows(
        spark,
        {"locality_id": "none", "observation_count": "X"},
        {"observation_count": "3.5", "global_unique_identifier": "URN:X:OBS2"},
        {"observation_count": "2.5"}, {"observation_count": "1e2"},
        {"category": "hybrid"}, {"category": "spuh"}, {"category": "slash"},
        {"all_species_reported": "0"}, {"all_species_reported": None},
        {"locality_type": "P"},
        {"observation_date": "2019-02-30", "time_observations_started": "25:00:00"},
    )
    staged = staging.stage_observations(raw).collect()
    assert len(staged) == 5
    assert staged[0].locality_id is None and staged[0].observation_count is None
    assert [r.observation_count for r in staged[1:4]] == [4, 3, 100]
    assert staged[1].global_id == 2 and staged[0].sampling_id == 9001
    assert staged[0].time_observations_started == 7 * 3600 + 15 * 60
    assert staged[4].observation_date is None and staged[4].time_observations_started is None
    counts = {r.rule: r.rows for r in staging.staging_drop_counts(raw).collect()}
    assert counts == {"locality_type": 1, "category": 3, "incomplete": 2, "kept": 5}


def test_validation_quarantines_unreadable_text(spark):
    raw = raw_rows(spark, {"latitude": "north"}, {"duration_minutes": " 12.5 ",
                                                   "all_species_reported": "TRUE"},
                   {"all_species_reported": "maybe", "number_observers": "two"})
    bad = sorted((r.column, r.value) for r in staging.validation_failures(raw).collect())
    assert bad == [("all_species_reported", "maybe"), ("latitude", "north"),
                   ("number_observers", "two")]
    assert staging.rows_passing_validation(raw).count() == 1


def test_party_dedup_rules(spark):
    raw = raw_rows(
        spark,
        {"group_identifier": "G5", "sampling_event_identifier": "S2"},
        {"group_identifier": "G5", "sampling_event_identifier": "S1"},
        {"group_identifier": "G5", "sampling_event_identifier": "S2", "common_name": "Item B"},
        {"group_identifier": "G5", "sampling_event_identifier": None, "common_name": "Item C"},
        {"group_identifier": None}, {"group_identifier": None},
    )
    kept = dedup.party_dedup(staging.stage_observations(raw)).collect()
    by_name = sorted(((r.common_name, r.group_id, r.sampling_id) for r in kept),
                     key=lambda t: (t[0], t[1] or 0, t[2] or 0))
    assert by_name == [("Item A", None, 9001), ("Item A", None, 9001), ("Item A", 5, 1),
                       ("Item B", 5, 2), ("Item C", 5, None)]


def _daily(spark, days, locality="Site One", site=11, item="Item A", detections=1):
    visits = spark.createDataFrame([(locality, site, d, 1) for d in days],
                                   "locality string, locality_id long, day_of_year int, "
                                   "total_checklists long")
    det = spark.createDataFrame([(site, d, item, detections) for d in days],
                                "locality_id long, day_of_year int, common_name string, "
                                "total_detections long")
    items = spark.createDataFrame([(site, item)], "locality_id long, common_name string")
    return visits, det, items


@pytest.mark.parametrize("edge,expected", [("year_end", [6, 5, 4, 4, 5, 6, 7]),
                                           ("circular", [7] * 7)])
def test_window_edges(spark, edge, expected):
    visits, det, items = _daily(spark, range(1, 367))
    rows = frequency.rolling_counts(visits, det, items, edge).orderBy("day_of_year").collect()
    assert [r.rolling_checklists for r in rows[:7]] == expected
    assert rows[365].rolling_checklists == (7 if edge == "circular" else 7)


def test_window_is_by_value_not_rows(spark):
    visits, det, items = _daily(spark, [100, 110])
    rows = frequency.rolling_counts(visits, det, items).collect()
    assert all(r.rolling_checklists == 1 and r.rolling_detections == 1 for r in rows)


def test_site_with_two_names_on_one_day(spark):
    # two locality texts, one visit each on day 50, in two years: 4 checklists on day 50
    visits = spark.createDataFrame([("A", 11, 50, 2), ("B", 11, 50, 2)],
                                   "locality string, locality_id long, day_of_year int, "
                                   "total_checklists long")
    det = spark.createDataFrame([(11, 50, "Item A", 4)],
                                "locality_id long, day_of_year int, common_name string, "
                                "total_detections long")
    items = spark.createDataFrame([(11, "Item A")], "locality_id long, common_name string")
    out = frequency.rolling_frequency(frequency.rolling_counts(visits, det, items)).collect()
    assert sorted((r.locality, r.rolling_detections, r.rolling_checklists) for r in out) == [
        ("A", 8, 4), ("B", 8, 4)]
    assert all(r.wilson_lower_bound is None for r in out)


def test_wilson_rules(spark):
    rows = [(0, n) for n in range(1, 21)] + [(1, 1), (3, 2), (0, 0)]
    df = spark.createDataFrame(rows, "k int, n int").select(
        "k", "n", wilson_lower_bound("k", "n").alias("w"))
    got = {(r.k, r.n): r.w for r in df.collect()}
    assert all(got[(0, n)] == 0.0 for n in range(1, 21))
    assert got[(1, 1)] == pytest.approx(1 / (1 + 2.6896), abs=1e-6)
    assert got[(3, 2)] is None and got[(0, 0)] is None


def test_request_days_wrap_and_leap(spark):
    reqs = spark.createDataFrame(
        [(1, dt.date(2026, 12, 28), dt.date(2026, 1, 3)),
         (2, dt.date(2024, 3, 5), dt.date(2024, 2, 29)),
         (3, dt.date(2024, 3, 5), None),
         (4, dt.date(2020, 1, 1), dt.date(2031, 1, 1))],
        "request_id long, start_date date, end_date date")
    days = candidates.expand_request_days(reqs)
    got = {}
    for r in days.collect():
        got.setdefault(r.request_id, set()).add(r.day_of_year)
    assert got[1] == {362, 363, 364, 365, 1, 2, 3}
    # Mar 5 2024 (day 65) .. Dec 31 (366), then Jan 1 .. Feb 28 2025 (59)
    assert got[2] == set(range(65, 367)) | set(range(1, 60))
    assert 3 not in got and got[4] == set(range(1, 367))


def test_geo_filter_county_wins_and_quotes(spark):
    sites = spark.createDataFrame(
        [(1, "O'Breck", "S1"), (2, "Other", "S1"), (3, "O'Breck", "S2")],
        "locality_id long, county string, state string")
    reqs = spark.createDataFrame([(1, "O'Breck", "S1"), (2, "", "S1"), (3, None, None)],
                                 "request_id long, county string, state string")
    got = sorted(tuple(r) for r in candidates.request_geo_sites(reqs, sites).collect())
    assert got == [(1, 1), (1, 3), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)]


def test_observation_log_reader(spark, tmp_path):
    # one more column in front, which the reader ignores
    header = "\t".join(["EXTRA", *(h for h, _ in OBSERVATION_LOG_COLUMNS)])
    values = ["x", *(BASE[n] or "" for _, n in OBSERVATION_LOG_COLUMNS)]
    values[-1] = 'a "quoted remark'  # a stray quote in free text stays literal
    path = tmp_path / "log.txt"
    path.write_text(header + "\n" + "\t".join(values) + "\n")
    raw = read_observation_log(spark, str(path))
    assert raw.columns == RAW_OBSERVATION_NAMES
    row = raw.first()
    assert row.trip_comments == 'a "quoted remark' and row.locality_id == "L11"
    assert staging.stage_observations(raw).count() == 1


def test_logs_with_different_headers(spark, tmp_path):
    headers, names = zip(*OBSERVATION_LOG_COLUMNS)
    remark = ' a "quoted"\ttab,\r\nand a line \u00e4 '
    one = [BASE[n] or "" for n in names[:-1]] + ['"' + remark.replace('"', '""') + '"']
    (tmp_path / "a.txt").write_text("\t".join(headers) + "\n" + "\t".join(one) + "\n", newline="")
    (tmp_path / "b.txt").write_text("\t".join(["EXTRA", *headers[::-1]]) + "\n" + "\t".join(["x", *one[::-1]]) + "\n",
                                    newline="")
    rows = read_observation_log(spark, str(tmp_path), quoted=True).collect()
    assert rows == [tuple({**BASE, "trip_comments": remark}[n] for n in names)] * 2
    (tmp_path / "c.txt").write_text("\t".join(headers[1:]) + "\n")
    with pytest.raises(ValueError, match=f"c.txt lacks: {headers[0]}"):
        read_observation_log(spark, str(tmp_path), quoted=True)


def test_exports_with_different_headers(spark, tmp_path):
    (tmp_path / "user_id=7" / "more").mkdir(parents=True)
    (tmp_path / "user_id=7" / "part-00.txt").write_text(
        'Extra,Common Name,Submission ID,Count\n\nx,"Item, A\r\n""B""",S1\n,,S2,4,beyond\n', newline="")
    (tmp_path / "8.csv").write_text("\ufeffSubmission ID\nS3\n")
    (tmp_path / "9.csv").write_text("")
    got = {r.submission_id: (r.user_id, r.common_name, r["count"], r.date)
           for r in read_personal_exports(spark, str(tmp_path)).collect()}
    assert got == {"S1": (7, 'Item, A\r\n"B"', None, None), "S2": (7, None, "4", None), "S3": (8, None, None, None)}


def test_twelve_hour_times(spark):
    from sitecover.functions.text import twelve_hour_to_seconds
    df = spark.createDataFrame([("07:15 PM",), ("7:15 PM",), ("12:10 AM",), ("19:15",)], "t string")
    got = [r.s for r in df.select(twelve_hour_to_seconds("t").alias("s")).collect()]
    assert got == [69300, 69300, 600, None]




def test_request_matrix_by_area_day_and_seen_list(spark):
    freq = spark.createDataFrame(
        [(site, item, day, bound) for site in (1, 2, 3) for item, day, bound in
         (("a", 10, 0.2), ("a", 11, 0.5), ("a", 40, 0.9), ("b", 10, 0.1), ("c", 10, -0.1), ("c", 11, None))],
        "locality_id long, common_name string, day_of_year int, wilson_lower_bound double")
    sites = spark.createDataFrame([(1, "K", "S"), (2, "M", "S"), (3, None, "T")],
                                  "locality_id long, county string, state string")
    start, end = dt.date(2024, 1, 10), dt.date(2024, 1, 11)
    requests = spark.createDataFrame(
        [(1, start, end, "K", "T"), (2, start, end, "", "S"), (3, start, end, None, None),
         (4, start, end, None, None), (5, start, None, None, None), (6, start, end, "nowhere", None)],
        "request_id long, start_date date, end_date date, county string, state string")
    seen = spark.createDataFrame([(3, "a"), (3, "a"), (2, "b")], "request_id long, common_name string")
    got = {tuple(r) for r in candidates.request_matrix(freq, requests, sites, seen).collect()}
    assert got == {(1, 1, "a", 0.5), (1, 1, "b", 0.1), (2, 1, "a", 0.5), (2, 2, "a", 0.5),
                   *((3, s, "b", 0.1) for s in (1, 2, 3)), *((4, s, "b", 0.1) for s in (1, 2, 3)),
                   *((4, s, "a", 0.5) for s in (1, 2, 3))}


def test_global_positions_over_partitions(spark):
    numbers = spark.range(1000).selectExpr("999 - id as n").repartition(7)
    got = ranking.global_positions(numbers, [F.col("n")]).collect()
    assert len(got) == 1000 and all(r.position == r.n + 1 for r in got)
