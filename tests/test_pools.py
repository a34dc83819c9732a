"""Site choice among the best candidates first: the same sites as a choice among all."""

import numpy as np

from sitecover.operators import candidates, coverage
from sitecover.plans import trips


def test_small_pools_choose_the_same_sites(spark, monkeypatch):
    rng = np.random.default_rng(5)
    p = rng.uniform(0, 0.7, size=(2, 12, 9)) * (rng.uniform(size=(2, 12, 9)) > 0.6)
    rows = [(r, s, f"i{i}", float(p[r, s, i])) for r, s, i in zip(*np.nonzero(p))]
    matrix = spark.createDataFrame([tuple(map(lambda v: v.item() if hasattr(v, "item") else v, row)) for row in rows],
                                   "request_id long, locality_id long, common_name string, p double").persist()
    limits = spark.createDataFrame([(0, 4), (1, 20)], "request_id long, k int")
    want = sorted((r.request_id, r.rank, r.locality_id) for r in coverage.greedy_select(matrix, limits).collect())
    cells_at = lambda places: matrix.join(places.select("request_id", "locality_id"), ["request_id", "locality_id"])
    monkeypatch.setattr(coverage, "POOL_SITES", 3)
    monkeypatch.setattr(coverage, "POOL_MOST", 1)
    monkeypatch.setattr(coverage, "POOL_GROWTH", 2)
    for rounds in (1, 5):  # the last sites come from a choice among all, or from a large pool
        monkeypatch.setattr(coverage, "POOL_ROUNDS", rounds)
        got = coverage.select_by_bounds(coverage.first_pick_gains(matrix), limits, cells_at).collect()
        assert sorted((r.request_id, r.rank, r.locality_id) for r in got) == want
    matrix.unpersist()


def test_gains_are_summed_where_the_sites_lie(spark, sf001):
    freq, requests, site_dim, seen = trips._inputs(spark, sf001)
    gains = candidates.candidate_gains(freq, requests, site_dim, seen)
    want = coverage.first_pick_gains(candidates.request_matrix(freq, requests, site_dim, seen))
    key = lambda rows: {(r.request_id, r.locality_id): round(r.gain, 9) for r in rows.collect()}
    assert key(gains) == key(want) != {}
