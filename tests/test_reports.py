"""Area reports and trip advice on small made-up rows."""

import datetime as dt
import math

import pytest

from sitecover.functions.stats import wilson_upper_bound
from sitecover.operators import areas

ROWS = "county string, state string, locality_id long, common_name string, observation_date date, " \
       "group_id long, sampling_id long"


def _day(text):
    return text and dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def rows(spark):
    found = [("K", "S", 1, "a", "2020-01-07", None, 10), ("K", "S", 1, "a", "2020-01-07", None, 10),
             ("K", "S", 1, "b", "2021-01-08", None, 11), ("K", "T", 2, "a", "2021-03-31", 10, 12),
             ("K", "T", 2, "b", "2021-03-29", 10, 13), ("K", "T", 2, "b", None, None, 14),
             (None, "T", None, "a", "2021-03-01", None, None), (None, "T", 3, "a", "2021-12-31", None, 15)]
    return spark.createDataFrame([(*r[:4], _day(r[4]), *r[5:]) for r in found], ROWS)


def test_filter_options(rows):
    got = {(r.kind, r.value): r.sites for r in areas.filter_options(rows).collect()}
    assert got == {("county", "K"): 2, ("county", None): 1, ("state", "S"): 1, ("state", "T"): 2}


def test_region_coverage_has_every_month(rows):
    got = {(r.county, r.month): tuple(r)[2:] for r in areas.region_coverage(rows, rows).collect()}
    assert len(got) == 24
    assert {k: v for k, v in got.items() if any(v)} == {
        ("K", 1): (2, 1, 2), ("K", 3): (2, 1, 2), (None, 3): (0, 0, 1), (None, 12): (1, 1, 1)}


def test_county_seasons_count_a_party_once(rows):
    got = {(r.county, r.common_name, r.period): tuple(r)[3:] for r in areas.county_seasons(rows).collect()}
    assert len(got) == 3 * 48
    assert got["K", "a", 1] == (1, 1, 1.0) and got["K", "b", 1] == (1, 0, 0.0)
    assert got["K", "b", 2] == (1, 1, 1.0)
    assert got["K", "a", 12] == (1, 1, 1.0)  # both checklists belong to one party
    assert got[None, "a", 48] == (1, 1, 1.0) and got[None, "a", 9] == (0, 0, None)


def test_upper_bound(spark):
    counts = spark.createDataFrame([(0, 4), (4, 4), (1, 3), (0, 0), (9, 2)], "k int, n int")
    got = [r[0] for r in counts.select(wilson_upper_bound("k", "n")).collect()]
    z2 = 1.64 ** 2
    middle = (1 / 3 + z2 / 6 + 1.64 * math.sqrt(2 / 27 + z2 / 36)) / (1 + z2 / 3)
    assert got[:3] == pytest.approx([z2 / (4 + z2), 1.0, middle]) and got[3:] == [None, None]


FREQ = "locality string, locality_id long, day_of_year int, common_name string, wilson_lower_bound double"
