"""Greedy coverage: the worked example, laws, and a brute-force comparison."""

import itertools

import numpy as np

from sitecover.operators import coverage
from sitecover.plans import trips


def _matrix(spark, cells):
    return spark.createDataFrame(
        [(r, s, i, p) for (r, s, i), p in cells.items() if p > 0],
        "request_id long, locality_id long, common_name string, p double")


def _limits(spark, ks):
    return spark.createDataFrame(list(ks.items()), "request_id long, k int")


def brute_greedy(p: np.ndarray, ids: list[int], k: int):
    """Plain NumPy greedy with the same tie rule (9 decimals, lowest id)."""
    miss = np.ones(p.shape[1])
    chosen, gains = [], []
    for _ in range(max(k, 0)):
        best = None
        for row, site in enumerate(ids):
            if site in chosen:
                continue
            g = float(p[row] @ miss)
            key = (round(g, 9), -site)
            if best is None or key > best[0]:
                best = (key, site, g, row)
        if best is None or best[2] <= 0:
            break
        chosen.append(best[1])
        gains.append(best[2])
        miss = miss * (1.0 - p[best[3]])
    return chosen, gains, miss


def test_worked_example(spark):
    cells = {(1, 1, "a"): 0.5, (1, 1, "b"): 0.4, (1, 2, "a"): 0.6, (1, 2, "b"): 0.1,
             (1, 3, "b"): 0.5}
    m = _matrix(spark, cells)
    chosen = coverage.greedy_select(m, _limits(spark, {1: 3})).orderBy("rank").collect()
    assert [r.locality_id for r in chosen] == [1, 2, 3]
    assert np.allclose([r.marginal_gain for r in chosen], [0.9, 0.36, 0.27])
    miss = {r.common_name: r.miss for r in coverage.miss_probabilities(m, coverage.greedy_select(
        m, _limits(spark, {1: 3}))).collect()}
    assert np.isclose(1 - miss["a"], 0.80) and np.isclose(1 - miss["b"], 0.73)


def test_k_zero_and_k_above_sites(spark):
    cells = {(1, 1, "a"): 0.5, (1, 2, "a"): 0.5, (2, 1, "a"): 0.5, (2, 2, "b"): 0.2}
    m = _matrix(spark, cells)
    rows = coverage.greedy_select(m, _limits(spark, {1: 0, 2: 50})).collect()
    assert {r.request_id for r in rows} == {2}
    assert sorted(r.locality_id for r in rows) == [1, 2]


def test_tie_goes_to_lowest_site(spark):
    cells = {(1, 7, "a"): 0.3, (1, 5, "b"): 0.3, (1, 9, "c"): 0.3}
    rows = coverage.greedy_select(_matrix(spark, cells), _limits(spark, {1: 1})).collect()
    assert [r.locality_id for r in rows] == [5]


def test_certain_item_stops_counting(spark):
    cells = {(1, 1, "a"): 1.0, (1, 2, "a"): 0.9}
    m = _matrix(spark, cells)
    rows = coverage.greedy_select(m, _limits(spark, {1: 5})).collect()
    assert [r.locality_id for r in rows] == [1]  # site 2 adds 0 afterwards, so selection stops
    combined = coverage.combined_probabilities(coverage.miss_probabilities(
        m, coverage.greedy_select(m, _limits(spark, {1: 5})))).collect()
    assert [(r.common_name, r.probability) for r in combined] == [("a", 1.0)]


def test_greedy_matches_brute_force_on_tables(spark, sf001):
    plan = trips.trip_plan(spark, sf001)
    matrix = plan.matrix.toPandas()
    chosen = coverage.greedy_select(
        plan.matrix, trips.request_limits(trips._requests(spark, sf001))).toPandas()
    ks = {r.request_id: (5 if r.k is None else r.k)
          for r in trips._requests(spark, sf001).collect()}
    for req, k in ks.items():
        sub = matrix[matrix.request_id == req]
        ids = sorted(sub.locality_id.unique().tolist())
        items = sorted(sub.common_name.unique().tolist())
        p = np.zeros((len(ids), len(items)))
        for row in sub.itertuples():
            p[ids.index(row.locality_id), items.index(row.common_name)] = row.p
        want, gains, _ = brute_greedy(p, ids, k) if ids else ([], [], None)
        got = chosen[chosen.request_id == req].sort_values("rank")
        assert got.locality_id.tolist() == want
        assert np.allclose(got.marginal_gain.tolist(), gains)
        # gains never rise with rank
        assert all(a >= b - 1e-12 for a, b in zip(gains, gains[1:]))


def test_greedy_within_bound_of_optimum(spark):
    rng = np.random.default_rng(7)
    p = rng.uniform(0, 0.6, size=(7, 5)) * (rng.uniform(size=(7, 5)) > 0.4)
    cells = {(1, s + 1, f"i{j}"): float(p[s, j]) for s in range(7) for j in range(5)}
    rows = coverage.greedy_select(_matrix(spark, cells), _limits(spark, {1: 3})).collect()
    greedy_total = sum(r.marginal_gain for r in rows)
    best = max(float(np.sum(1 - np.prod(1 - p[list(c)], axis=0)))
               for c in itertools.combinations(range(7), 3))
    assert greedy_total >= (1 - 1 / np.e) * best - 1e-9


def test_two_round_greedy(spark):
    rng = np.random.default_rng(3)
    p = rng.uniform(0, 0.5, size=(12, 6)) * (rng.uniform(size=(12, 6)) > 0.5)
    cells = {(1, s + 1, f"i{j}"): float(p[s, j]) for s in range(12) for j in range(6)}
    m, limits = _matrix(spark, cells), _limits(spark, {1: 4})
    plain = [(r.locality_id, r.marginal_gain) for r in
             coverage.greedy_select(m, limits).orderBy("rank").collect()]
    one_split = [(r.locality_id, r.marginal_gain) for r in
                 coverage.two_round_greedy(m, limits, splits=1).orderBy("rank").collect()]
    assert [s for s, _ in one_split] == [s for s, _ in plain]
    four = coverage.two_round_greedy(m, limits, splits=4).orderBy("rank").collect()
    gains = [r.marginal_gain for r in four]
    assert 0 < len(four) <= 4 and len({r.locality_id for r in four}) == len(four)
    assert all(a >= b - 1e-12 for a, b in zip(gains, gains[1:]))


def test_pivot_matrix_cells(spark):
    from sitecover.operators import candidates
    cells = {(1, 1, "a"): 0.5, (1, 2, "b"): 0.25, (2, 1, "b"): 0.1}
    wide = {(r.request_id, r.locality_id): (r.a, r.b)
            for r in candidates.pivot_matrix(_matrix(spark, cells)).collect()}
    assert wide == {(1, 1): (0.5, 0.0), (1, 2): (0.0, 0.25), (2, 1): (0.0, 0.1)}


def test_ties_are_judged_on_nine_decimals(spark):
    rows = [(1, 1, "a", 0.1234567880), (1, 2, "b", 0.1234567885),  # 9 decimals: site 2 is larger
            (2, 7, "a", 0.12345678801), (2, 4, "b", 0.12345678799)]  # equal: the lowest id
    matrix = spark.createDataFrame(rows, "request_id long, locality_id long, common_name string, p double")
    limits = spark.createDataFrame([(1, 1), (2, 1)], "request_id long, k int")
    picks = {r.request_id: r.locality_id for r in coverage.greedy_select(matrix, limits).collect()}
    assert picks == {1: 2, 2: 4}


def test_steps_do_not_shuffle_the_matrix(spark):
    matrix = coverage.dealt_by_site(
        _matrix(spark, {(1, 1, "a"): 0.5, (1, 2, "a"): 0.4, (2, 1, "b"): 0.3}), ["request_id"])
    matrix.count()  # as the greedy loop does first: planning then knows how the kept rows lie
    plan = coverage.site_gains(matrix, None, ["request_id"])._jdf.queryExecution().executedPlan()
    assert "ENSURE_REQUIREMENTS" not in plan.toString()
    matrix.unpersist()


def test_daily_tables_of_hand_made_rows(spark):
    import datetime

    from sitecover.operators import approx

    day = datetime.date(2020, 2, 1)
    kept = spark.createDataFrame([("A", 1, day, 10, "x"), ("A", 1, day, 10, "y"), ("A", 1, day, 11, "x")],
                                 "locality string, locality_id long, observation_date date, "
                                 "sampling_id long, common_name string")
    assert [r.approx_checklists for r in approx.approx_daily_visit_counts(kept).collect()] == [2.0]
    assert [r.approx_items for r in approx.approx_items_per_site(kept).collect()] == [2.0]
