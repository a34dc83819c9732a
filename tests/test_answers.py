"""Stored answers after releases, and the best weeks, on made-up logs."""

import datetime as dt

import numpy as np

from sitecover.operators import candidates, coverage, travel_weeks
from sitecover.plans import trips
from sitecover.plans.tables import request_limits
from tests.helpers import observation
from tests.test_greedy import brute_greedy

REQUESTS = ("request_id long, start_date date, end_date date, k int, county string, state string")


def _seen_twice(record, site, item, county, day="05-01"):
    """An item at a site in two years, so that it isn't a stray."""
    return [observation(record + i, site, f"{2019 + i}-{day}", common_name=item, county=county, state="S")
            for i in range(2)]


def _requests(spark, *rows):
    day = dt.date(2023, 5, 1)
    return spark.createDataFrame([(i, day, day + dt.timedelta(days), k, county, None) for i, days, k, county in rows],
                                 REQUESTS)


def _rounded(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_weeks_of_shared_areas(spark, sf001):
    freq, requests, site_dim, seen = trips._inputs(spark, sf001)
    limits, groups = request_limits(requests), ["request_id", "week"]
    matrix = candidates.weekly_matrix(freq, requests, site_dim, seen)
    want = coverage.expected_totals(matrix, limits.join(matrix.select(*groups).distinct(), "request_id"), groups)
    key = lambda rows: {(r.request_id, r.week): round(r.expected, 9) for r in rows.collect() if r.expected > 0}
    assert key(travel_weeks.weekly_totals(freq, requests, limits, site_dim, seen)) == key(want) != {}


def test_totals_from_the_nearest_sites():
    rng = np.random.default_rng(8)
    for near_sites in (1, 3, 50):
        p = np.round(rng.uniform(0, 0.7, size=(20, 9)) * (rng.uniform(size=(20, 9)) > 0.6), 1)
        p[:, 0] = 0.1  # every site has an item
        site, item = np.nonzero(p)
        chances = travel_weeks.Chances(item, p[site, item], np.searchsorted(site, range(20)), 9)
        new = np.array([1, 0, 1, 1, 1, 1, 0, 1, 1])
        for k in (0, 1, 5, 19, 20, 30):
            assert np.isclose(chances.greedy_total(new, k, near_sites), sum(brute_greedy(p * new, list(range(20)), k)[1]))
