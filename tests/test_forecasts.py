"""Trends, recent reports, name suggestions and forecasts of unrecorded items."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from sitecover.operators import names, occurrence
from sitecover.plans import build, reports, reports_sql
from tests.helpers import assert_same_rows, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_trends(spark, folder):
    assert_same_rows(reports.item_trends(spark, sf_dir(folder)), reports_sql.ITEM_TRENDS_SQL, sf_dir(folder), 8)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_match_brute_force(spark):
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abé"), rng.integers(0, 9)))
    items, sent = sorted({word() for _ in range(150)}), sorted({word() for _ in range(150)})
    got = names.similar_names(spark.createDataFrame([(x,) for x in sent], "name string"),
                              spark.createDataFrame([(x,) for x in items], "item string")).collect()
    assert len(got) == len({(r.name, r.item) for r in got})
    assert {tuple(r) for r in got} == {(a, b, _edits(a, b)) for a in sent for b in items if _edits(a, b) <= 2}


def test_suggested_items(spark):
    items = spark.createDataFrame([("House Wren",), ("Marsh Wren",), ("Marsh Hren",), ("Owl",)], "item string")
    sent = [" house wren (Northern)", "Huose Wren", "Marsh Vren", "Owl", "Heron", None]
    unknown = spark.createDataFrame(list(enumerate(sent)), "request_id long, common_name string")
    got = {r.request_id: (r.item, r.distance) for r in names.suggest_items(unknown, items).collect()}
    assert got == {0: ("House Wren", 0), 1: ("House Wren", 2), 2: (None, None), 4: (None, None), 5: (None, None)}


def test_unrecorded_items(spark):
    rows = [("S", 1, "a", 1), ("S", 1, "a", 2), ("S", 2, "b", 3), ("S", 2, "a", 3), ("T", 2, "c", 3), ("T", 3, "c", None)]
    got = {tuple(r)[:2]: r.score for r in occurrence.unrecorded_items(spark.createDataFrame(
        rows, "state string, locality_id long, common_name string, sampling_id long")).collect()}
    assert got == pytest.approx({(1, "b"): (2 / 3) / (1 + 4 / 3)})


def _order_share(score, found):
    """Share of (found, unfound) pairs in which the found one scores higher; ties count half."""
    ranks = pd.Series(score).rank().to_numpy()[found]
    return (ranks.sum() - len(ranks) * (len(ranks) + 1) / 2) / (len(ranks) * (~found).sum())


def test_forecasts_beat_the_number_of_sites(spark, sf001):
    rows = build.staged(spark, sf001).select("locality_id", "common_name", "observation_date").dropna().toPandas()
    before = rows["observation_date"] < dt.date(2022, 1, 1)
    later = set(zip(rows["locality_id"][~before], rows["common_name"][~before]))
    sites = rows[before].groupby("common_name")["locality_id"].nunique()
    got = reports.likely_unrecorded_items(spark, sf001).where("basis = 'past'").toPandas()
    found = np.array([pair in later for pair in zip(got["locality_id"], got["common_name"])])
    assert found.sum() > 100
    assert _order_share(got["score"], found) > _order_share(got["common_name"].map(sites), found) + 0.02
