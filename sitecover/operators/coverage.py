"""Greedy maximum expected coverage over each request's probability matrix.

For a request with matrix p[site, item], choosing sites S leaves each item
missed with probability miss[item] = prod over s in S of (1 - p[s, item]);
the expected number of new items is sum over items of (1 - miss).  Greedy
selection adds, one at a time, the site with the largest marginal gain
sum_item p[site, item] * miss[item] (ties: gains equal to 9 decimals, lowest
locality_id wins) until k sites are chosen or no site adds anything.  The
objective is submodular, so greedy is within 1 - 1/e of the optimum.

All requests of a batch advance together, one Spark aggregation per step:

* the matrix is kept dealt by (request, site) while the steps run, so summing
  the gains of a step needs no shuffle of it;
* miss per (request, item) is recomputed from the chosen sites, never chained
  from the last step, so the plan has the same size at every step; it is
  broadcast when the number of (request, item) pairs, counted once, is small;
* the best site per request is a ``max(struct)`` aggregate (combined before the
  shuffle);
* a request that has its k sites, or gains nothing more, leaves the later steps;
* the chosen set is written after each step, which cuts the lineage and
  survives executor loss.

The Spark driver only learns how many rows these small tables hold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecover.session import materialize

TIE_DIGITS = 9
BROADCAST_MISS_ROWS = 2_000_000
BROADCAST_CHOSEN_ROWS = 2_000_000
# Sites among which a request chooses at first, the k up to which they grow with k, and their growth per try.
POOL_SITES = 48
POOL_MOST = 1000
POOL_GROWTH = 6
POOL_ROUNDS = 3
PICKS = "request_id long, rank int, locality_id long, marginal_gain double"


def _maybe_broadcast(df: DataFrame, rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def site_gains(matrix: DataFrame, miss: DataFrame | None, groups: Sequence[str]) -> DataFrame:
    """Sum over items of p * miss per (group, site); miss 1 for items absent from ``miss``."""
    groups = list(groups)
    if miss is None:
        weighted = matrix.select(*groups, "locality_id", F.col("p").alias("w"))
    else:
        weighted = (matrix.join(miss, [*groups, "common_name"], "left")
                    .select(*groups, "locality_id",
                            (F.col("p") * F.coalesce("miss", F.lit(1.0))).alias("w")))
    return weighted.groupBy(*groups, "locality_id").agg(F.sum("w").alias("gain"))


def best_site(gains: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group, the site with the largest gain (to 9 decimals), lowest id on ties."""
    groups = list(groups)
    pick = F.max(F.struct(F.round("gain", TIE_DIGITS).alias("g"),
                          F.negative("locality_id").alias("neg_id"),
                          F.col("gain").alias("gain"))).alias("best")
    return (gains.groupBy(*groups).agg(pick)
            .select(*groups, F.negative("best.neg_id").alias("locality_id"),
                    F.col("best.gain").alias("gain")))


def miss_from_chosen(matrix: DataFrame, chosen: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups, common_name, miss) over the items present at chosen sites."""
    groups = list(groups)
    hit = matrix.join(chosen.select(*groups, "locality_id"), [*groups, "locality_id"], "left_semi")
    return (hit.groupBy(*groups, "common_name")
            .agg(F.product(F.lit(1.0) - F.col("p")).alias("miss")))


def dealt_by_site(matrix: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The matrix persisted with the rows of each (group, site) together, for repeated sums."""
    return (matrix.select(*groups, "locality_id", "common_name", "p")
            .repartition(*groups, "locality_id").persist())


def greedy_select(matrix: DataFrame, limits: DataFrame,
                  groups: Sequence[str] = ("request_id",)) -> DataFrame:
    """Greedy choice per group; returns (groups, rank, locality_id, marginal_gain).

    ``matrix``: groups + (locality_id, common_name, p).  ``limits``: groups + k
    (sites to choose; 0 or less chooses nothing).  Needs a checkpoint folder
    (``spark.checkpoint.dir``) shared by all executors.  Give a written matrix:
    what a lost executor held is then read again, not computed again.
    """
    groups = list(groups)
    m = dealt_by_site(matrix, groups)
    n_items = m.select(*groups, "common_name").distinct().count()
    unfinished, n_unfinished = materialize(
        limits.select(*groups, F.col("k").cast("int").alias("k")).filter(F.col("k") > 0), "limits")
    chosen = matrix.sparkSession.createDataFrame(
        [], m.select(*groups).schema.add("k", T.IntegerType()).add("rank", T.IntegerType())
        .add("locality_id", T.LongType()).add("marginal_gain", T.DoubleType()))
    n_chosen, step = 0, 0
    while n_unfinished:
        step += 1
        unfinished = _maybe_broadcast(unfinished, n_unfinished, BROADCAST_CHOSEN_ROWS)
        cells = m.join(unfinished, groups, "left_semi")
        if n_chosen:
            chosen_ids = _maybe_broadcast(chosen.select(*groups, "locality_id"), n_chosen,
                                          BROADCAST_CHOSEN_ROWS)
            miss = _maybe_broadcast(miss_from_chosen(cells, chosen_ids, groups), n_items,
                                    BROADCAST_MISS_ROWS)
            gains = (site_gains(cells, miss, groups)
                     .join(chosen_ids, [*groups, "locality_id"], "left_anti"))
        else:
            gains = site_gains(cells, None, groups)
        picks = (best_site(gains, groups).join(unfinished, groups).filter(F.col("gain") > 0)
                 .select(*groups, "k", F.lit(step).alias("rank"), "locality_id",
                         F.col("gain").alias("marginal_gain")))
        chosen, n_chosen = materialize(chosen.unionByName(picks), "chosen")
        unfinished = (chosen.filter((F.col("rank") == step) & (F.col("k") > step))
                      .select(*groups, "k"))
        n_unfinished = unfinished.count()
    m.unpersist()
    return chosen.drop("k")


def select_in_pool(cells: pd.DataFrame) -> pd.DataFrame:
    """Greedy choice within the pool of one request.

    ``rest`` is the largest first gain outside the pool.  Gains only fall as sites are chosen, so
    a pick above it is the best of all sites.  Otherwise the only row returned has rank 0.
    """
    request, k, rest = cells["request_id"].iloc[0], int(cells["k"].iloc[0]), cells["rest"].iloc[0]
    ids, site = np.unique(cells["locality_id"].to_numpy(), return_inverse=True)
    item, names = pd.factorize(cells["common_name"])
    p, miss, free, rows = cells["p"].to_numpy(), np.ones(len(names)), np.ones(len(ids), bool), []
    for rank in range(1, min(k, len(ids) + 1) + 1):
        gains = np.where(free, np.bincount(site, p * miss[item], len(ids)), 0.0)
        best = int(np.argmax(np.round(gains, TIE_DIGITS)))  # the first of equal ones has the lowest id
        if not np.isnan(rest) and gains[best] <= rest + 2 * 10.0 ** -TIE_DIGITS:
            rows = [(request, 0, 0, 0.0)]
            break
        if gains[best] <= 0:
            break
        rows.append((request, rank, int(ids[best]), float(gains[best])))
        free[best] = False
        here = site == best
        miss[item[here]] *= 1.0 - p[here]
    return pd.DataFrame(rows, columns=["request_id", "rank", "locality_id", "marginal_gain"])


def select_by_bounds(gains: DataFrame, limits: DataFrame,
                     cells_at: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The choice of ``greedy_select`` for requests with very many candidate sites.

    ``gains``: (request_id, locality_id, gain) of each site alone, written.  ``cells_at`` gives the
    matrix rows of (request_id, locality_id) pairs.  A request first chooses among its sites of
    largest gain.  If a site outside could have been better, it chooses again among more of them, and
    in the end among all.
    """
    open_requests, n_open = materialize(
        limits.select("request_id", F.col("k").cast("int").alias("k")).filter(F.col("k") > 0)
        .withColumn("size", F.greatest(F.lit(POOL_SITES), F.least(F.col("k"), F.lit(POOL_MOST)) * 4)), "limits")
    best_first = Window.partitionBy("request_id").orderBy(F.col("gain").desc(), "locality_id")
    found = []
    for _ in range(POOL_ROUNDS):
        if not n_open:
            break
        near, _ = materialize(
            gains.join(_maybe_broadcast(open_requests, n_open, BROADCAST_CHOSEN_ROWS), "request_id")
            .withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= F.col("size") + 1), "pool")
        rest = near.filter(F.col("place") > F.col("size")).select("request_id", F.col("gain").alias("rest"))
        cells = (cells_at(near.filter(F.col("place") <= F.col("size")))
                 .join(open_requests.join(rest, "request_id", "left"), "request_id"))
        picks, _ = materialize(cells.groupBy("request_id").applyInPandas(select_in_pool, PICKS), "picks")
        found.append(picks.filter(F.col("rank") > 0))
        open_requests, n_open = materialize(
            open_requests.join(picks.filter(F.col("rank") == 0), "request_id", "left_semi")
            .withColumn("size", F.col("size") * POOL_GROWTH), "limits")
    if n_open:
        places = gains.join(open_requests, "request_id", "left_semi")
        found.append(greedy_select(materialize(cells_at(places), "matrix")[0], open_requests))
    return reduce(DataFrame.unionByName, found) if found else gains.sparkSession.createDataFrame([], PICKS)


def with_cumulative(chosen: DataFrame, groups: Sequence[str] = ("request_id",)) -> DataFrame:
    """Add cumulative_expected: the running sum of gains by rank (at most k rows per group)."""
    w = (Window.partitionBy(*groups).orderBy("rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return chosen.withColumn("cumulative_expected", F.sum("marginal_gain").over(w))


def expected_totals(matrix: DataFrame, limits: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups, expected): expected new items over the sites greedy selection would choose.

    A group that may choose all its sites needs no selection: its total follows from the
    chance of missing each item everywhere.  Groups without candidates have no row.
    """
    groups = list(groups)
    sites = matrix.groupBy(*groups).agg(F.count_distinct("locality_id").alias("sites"))
    limits, _ = materialize(limits.join(sites, groups), "limits")
    every = limits.filter(F.col("k") >= F.col("sites"))
    whole = (matrix.join(every, groups, "left_semi").groupBy(*groups, "common_name")
             .agg((F.lit(1.0) - F.product(F.lit(1.0) - F.col("p"))).alias("found"))
             .groupBy(*groups).agg(F.sum("found").alias("expected")))
    some = limits.filter((F.col("k") < F.col("sites")) & (F.col("k") > 0))
    chosen = greedy_select(matrix.join(some, groups, "left_semi"), some, groups)
    return whole.unionByName(chosen.groupBy(*groups).agg(F.sum("marginal_gain").alias("expected")))


def first_pick_gains(matrix: DataFrame) -> DataFrame:
    """Gain of each candidate site alone: the sum of its p."""
    return (site_gains(matrix, None, ["request_id"])
            .select("request_id", "locality_id", "gain"))


def second_pick_gains(matrix: DataFrame) -> DataFrame:
    """Marginal gain of every other candidate once the best first site is chosen."""
    first = best_site(site_gains(matrix, None, ["request_id"]), ["request_id"])
    first_ids = first.select("request_id", "locality_id")
    miss = miss_from_chosen(matrix, first_ids, ["request_id"])
    gains = site_gains(matrix, miss, ["request_id"])
    return (gains.join(first_ids, ["request_id", "locality_id"], "left_anti")
            .select("request_id", "locality_id", "gain"))


def miss_probabilities(matrix: DataFrame, chosen: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """(request_id, common_name, miss) for every item of the request's matrix.

    With ``items``, the distinct (request_id, common_name) of the whole matrix, the rows at the chosen sites do.
    """
    if items is None:
        items = matrix.select("request_id", "common_name").distinct()
    miss = miss_from_chosen(matrix, chosen, ["request_id"])
    return (items.join(miss, ["request_id", "common_name"], "left")
            .select("request_id", "common_name",
                    F.coalesce("miss", F.lit(1.0)).alias("miss")))


def combined_probabilities(miss: DataFrame) -> DataFrame:
    """Chance of finding each item at one or more chosen sites (rows above 0)."""
    return (miss.select("request_id", "common_name", (F.lit(1.0) - F.col("miss"))
                        .alias("probability"))
            .filter(F.col("probability") > 0))


def target_items(chosen: DataFrame, matrix: DataFrame) -> DataFrame:
    """(request_id, rank, common_name, probability): items of the matrix at each chosen site."""
    return (matrix.join(chosen.select("request_id", "rank", "locality_id"),
                        ["request_id", "locality_id"])
            .select("request_id", "rank", "common_name", F.col("p").alias("probability")))


def two_round_greedy(matrix: DataFrame, limits: DataFrame, splits: int = 4) -> DataFrame:
    """Greedy for very large candidate sets, in two rounds.

    Round one runs greedy independently within ``splits`` hash splits of each
    request's candidate sites (k per split); round two runs greedy over the
    union of the winners.  Each round's groups are smaller, so more of the
    work runs in parallel; the result can differ from plain greedy (Mirzasoleiman
    et al., distributed submodular maximisation).
    """
    split = F.pmod(F.xxhash64("locality_id"), F.lit(splits)).cast("int")
    split_matrix = matrix.withColumn("split", split)
    split_limits = limits.select("request_id", "k",
                                 F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split"))
    first = greedy_select(split_matrix, split_limits, ["request_id", "split"])
    winners = first.select("request_id", "locality_id")
    reduced = matrix.join(winners, ["request_id", "locality_id"], "left_semi")
    return greedy_select(reduced, limits, ["request_id"])
