"""Expected new items of trip requests in every week of the year.

Requests of one area share its chances.  Each week of an area is a group that holds the chances at its
sites once, as arrays, beside the requests, so requests times sites times items are never rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecover.operators.candidates import WEEKS, request_geo_keys, site_geo_keys, week_of_year
from sitecover.operators.coverage import TIE_DIGITS
from sitecover.session import materialize

NEAR_SITES = 64
# Requests of an area that share a task; an area with more has several groups per week.
REQUESTS_TOGETHER = 256
TOTALS = "request_id long, week int, expected double"


class Chances:
    """Chances above 0 at the sites of an area, in order of site id; ``start`` is each site's first place."""

    def __init__(self, item: np.ndarray, p: np.ndarray, start: np.ndarray, items: int):
        self.item, self.p, self.start, self.end = item, p, start, np.append(start[1:], len(item))
        self.found = np.ones(items)  # the chance of finding each item when every site is visited
        np.multiply.at(self.found, item, 1.0 - p)
        self.found = 1.0 - self.found

    def rows(self, sites: np.ndarray) -> np.ndarray:
        table = np.zeros((len(sites), len(self.found)))
        for row, a, b in zip(table, self.start[sites].tolist(), self.end[sites].tolist()):
            row[self.item[a:b]] = self.p[a:b]
        return table

    def greedy_total(self, new: np.ndarray, k: int, near_sites: int = NEAR_SITES) -> float:
        """Expected new items over the k sites of a greedy choice; ``new`` is 0 for items seen before, else 1.

        Gains only fall as sites are chosen.  So a pick among the best sites stands while its gain is above
        all gains that the other sites had at first; then all gains are summed anew.
        """
        if k >= len(self.start):
            return float(new @ self.found)
        miss, free, total = new.astype(float), np.ones(len(self.start), bool), 0.0
        while k > 0:
            gains = np.where(free, np.add.reduceat(self.p * miss[self.item], self.start), 0.0)
            near = np.argpartition(-gains, min(near_sites, len(gains) - 1))[:near_sites]
            near = np.union1d(near, np.argmax(np.round(gains, TIE_DIGITS)))  # of equal ones the lowest id
            table, bar = self.rows(near) * free[near, None], 0.0
            gains[near] = 0.0
            rest = gains.max() + 2 * 10.0 ** -TIE_DIGITS
            while k > 0:
                now = table @ miss
                best = int(np.argmax(np.round(now, TIE_DIGITS)))
                if now[best] <= bar:
                    break
                total, k, bar = total + now[best], k - 1, rest
                miss *= 1.0 - table[best]
                table[best], free[near[best]] = 0.0, False
            if bar == 0.0:  # no site adds anything
                break
        return float(total)


def _group_totals(cells: pa.Table, asked: pa.Table) -> pa.Table:
    requests, totals = asked.column("request_id"), []
    if cells.num_rows and asked.num_rows:
        cells = cells.sort_by("locality_id").combine_chunks()
        item, p = (cells.column(c).combine_chunks() for c in ("item", "p"))
        seen = asked.column("seen").to_pylist()
        size = item.value_lengths().to_numpy()
        item, p = item.flatten().to_numpy(), p.flatten().to_numpy()
        chances = Chances(item, p, np.cumsum(size) - size, 1 + max(item.max(), *(max(own, default=0) for own in seen)))
        for own, k in zip(seen, asked.column("k").to_pylist()):
            new = np.ones(len(chances.found))
            new[own] = 0.0
            totals.append(chances.greedy_total(new, k))
    else:
        requests = requests.slice(0, 0)
    week = asked.column("week").slice(0, len(requests))
    return pa.table({"request_id": requests, "week": week, "expected": pa.array(totals, pa.float64())})


def weekly_totals(freq: DataFrame, requests: DataFrame, limits: DataFrame, site_dim: DataFrame,
                  seen: DataFrame) -> DataFrame:
    """(request_id, week, expected): expected new items over the sites a greedy choice gives for the week.

    An item's chance at a site is its best over the days of the week.  ``limits``: (request_id, k).
    Weeks without candidates have no row or the total 0.
    """
    best, _ = materialize(
        freq.filter((F.col("wilson_lower_bound") > 0) & F.col("locality_id").isNotNull())
        .groupBy("locality_id", "common_name", week_of_year(F.col("day_of_year")).alias("week"))
        .agg(F.max("wilson_lower_bound").alias("p")), "weeks")
    items, _ = materialize(best.select("common_name").distinct().select(
        "common_name", (F.row_number().over(Window.orderBy("common_name")) - 1).alias("item")), "items")
    items = F.broadcast(items)

    known = (seen.join(items, "common_name").groupBy("request_id").agg(F.collect_set("item").alias("seen")))
    asked = request_geo_keys(requests).join(limits.filter(F.col("k") > 0), "request_id")
    areas = asked.groupBy("kind", "value").agg(F.ceil(F.count("*") / REQUESTS_TOGETHER).cast("int").alias("blocks"))
    asked = (asked.join(areas, ["kind", "value"]).join(known, "request_id", "left")
             .select("kind", "value", F.pmod(F.xxhash64("request_id"), F.col("blocks")).cast("int").alias("block"),
                     F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week"), "request_id",
                     F.col("k").cast("int").alias("k"), F.coalesce("seen", F.array().cast("array<int>")).alias("seen")))
    cells = (best.join(items, "common_name").groupBy("locality_id", "week")
             .agg(F.collect_list(F.struct("item", "p")).alias("found"))
             .select("locality_id", "week", F.col("found.item").alias("item"), F.col("found.p").alias("p"))
             .join(site_geo_keys(site_dim), "locality_id").join(areas, ["kind", "value"])
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    group = ["kind", "value", "week", "block"]
    return cells.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(_group_totals, TOTALS)
