"""Trip-planning jobs over a folder of tables.

Each function takes ``(spark, data_dir)``: the frequency table and site
dimension are built from ``observations``, requests come from
``trip_requests`` and seen lists from ``seen_lists``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.operators import candidates, coverage, day_plan, personal, report, travel_weeks
from sitecover.plans import build
from sitecover.plans.tables import (
    TripPlan, build_matrix, describe_sites, plan_trips, request_limits, run_frequency_build, run_trip_optimize,
)
from sitecover.session import materialize, scratch_path
from sitecover.sources.files import read_table


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "trip_requests")


def _seen(spark, data_dir):
    return read_table(spark, data_dir, "seen_lists")


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    freq, site_dim = build.frequency_and_sites(spark, data_dir)
    return build_matrix(freq, site_dim, _requests(spark, data_dir), _seen(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Written detection chances, requests, the written site dimension and seen lists.

    Chances are sums over neighbouring days.  A filter on rows that aren't written would work them out
    again for each place where it names them.
    """
    freq, site_dim = build.frequency_and_sites(spark, data_dir)
    freq, _ = materialize(freq.select("locality_id", "common_name", "day_of_year", "wilson_lower_bound"), "frequencies")
    site_dim, _ = materialize(site_dim, "sites")
    return freq, _requests(spark, data_dir), site_dim, _seen(spark, data_dir)


def trip_plan(spark: SparkSession, data_dir: str, seen: DataFrame | None = None) -> TripPlan:
    """The answers to all requests of the folder; ``seen`` replaces its seen lists."""
    freq, site_dim = build.frequency_and_sites(spark, data_dir)
    return plan_trips(freq, site_dim, _requests(spark, data_dir),
                      seen if seen is not None else _seen(spark, data_dir))


def expand_request_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-of-year numbers covered by each request's date range."""
    return candidates.expand_request_days(_requests(spark, data_dir))


def request_geo_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites each request may visit (county, else state, else all)."""
    return candidates.request_geo_sites(_requests(spark, data_dir),
                                        build.site_dimension(spark, data_dir))


def best_day_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best detection probability per request, site and item over the request's days."""
    return candidates.best_day_probability(build.frequency_rows(spark, data_dir),
                                           expand_request_days(spark, data_dir))


def request_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen items at allowed sites with positive best-day probability, per request."""
    return _matrix(spark, data_dir)


def pivot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's matrix as a wide table, one column per item."""
    return candidates.pivot_matrix(materialize(_matrix(spark, data_dir), "matrix")[0])


def first_pick_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected new items of each candidate site alone."""
    return candidates.candidate_gains(*_inputs(spark, data_dir))


def second_pick_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marginal gains of the other sites after the best first pick."""
    freq, requests, site_dim, seen = _inputs(spark, data_dir)
    first, _ = materialize(coverage.best_site(
        candidates.candidate_gains(freq, requests, site_dim, seen), ["request_id"]), "first-picks")
    cells = candidates.matrix_at(freq, requests, first, seen)
    miss, _ = materialize(coverage.miss_from_chosen(cells, first, ["request_id"]), "miss")
    return (candidates.candidate_gains(freq, requests, site_dim, seen, miss)
            .join(first, ["request_id", "locality_id"], "left_anti"))


def greedy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to k sites per request, chosen greedily for expected new items."""
    return trip_plan(spark, data_dir).sites


def miss_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of missing each unseen item at every chosen site."""
    return trip_plan(spark, data_dir).miss


def combined_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of finding each unseen item at one or more chosen sites."""
    return trip_plan(spark, data_dir).combined


def target_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen items at each chosen site with their own probability there."""
    return trip_plan(spark, data_dir).targets


def top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 25 rounded target items per chosen site."""
    return report.top_targets(trip_plan(spark, data_dir).targets)


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: expected new items, candidate counts, dates, filter text."""
    return trip_plan(spark, data_dir).summary


def trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the full answer as one JSON document, written and read back."""
    return materialize(trip_plan(spark, data_dir).report, "trip-reports")[0]


def trip_optimize(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build the stored tables, answer all requests in one job, write the answer tables.

    Returns the chosen sites read back from the written ``trip_sites`` table.
    ``work_dir`` defaults to a new folder under the session's checkpoint folder.
    """
    work_dir = work_dir or scratch_path(spark, "trips")
    run_frequency_build(spark, build.observations(spark, data_dir), f"{work_dir}/build")
    run_trip_optimize(spark, f"{work_dir}/build", _requests(spark, data_dir),
                      _seen(spark, data_dir), f"{work_dir}/answers")
    return spark.read.parquet(f"{work_dir}/answers/trip_sites")


def best_trip_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When to travel: expected new items of each request in every week of the year, whatever its own dates."""
    freq, requests, site_dim, seen = _inputs(spark, data_dir)
    totals, _ = materialize(travel_weeks.weekly_totals(freq, requests, request_limits(requests), site_dim, seen),
                            "week-totals")
    return report.ranked_weeks(requests, totals)


def trip_day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which site to visit on which date of each trip, for the most expected new items."""
    freq, site_dim = build.frequency_and_sites(spark, data_dir)
    requests = _requests(spark, data_dir)
    matrix, _ = materialize(candidates.request_matrix(freq, requests, site_dim, _seen(spark, data_dir), by_day=True),
                            "daily-matrix")
    return day_plan.plan_visits(matrix, candidates.request_dates(requests), request_limits(requests))


def export_seen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, common_name): seen_lists names plus the requesting user's export names."""
    requests = _requests(spark, data_dir)
    names = personal.normalize_seen_names(read_table(spark, data_dir, "personal_exports"))
    from_exports = (requests.filter(F.col("user_id").isNotNull())
                    .select("request_id", "user_id")
                    .join(names, "user_id").select("request_id", "common_name"))
    return _seen(spark, data_dir).select("request_id", "common_name").unionByName(from_exports)


def optimize_with_export_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip summaries with seen lists extended by the user's uploaded export."""
    return trip_plan(spark, data_dir, seen=export_seen_names(spark, data_dir)).summary


def unknown_seen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seen-list names that match no item of the frequency table."""
    return candidates.unknown_seen_names(_seen(spark, data_dir),
                                         build.frequency_rows(spark, data_dir))


def two_round_greedy_sites(spark: SparkSession, data_dir: str, splits: int = 4) -> DataFrame:
    """Greedy within hash splits of the candidates, then greedy over the winners."""
    freq, site_dim = build.frequency_and_sites(spark, data_dir)
    matrix, _ = materialize(build_matrix(freq, site_dim, _requests(spark, data_dir),
                                         _seen(spark, data_dir)), "matrix")
    chosen = coverage.two_round_greedy(matrix, request_limits(_requests(spark, data_dir)), splits)
    return describe_sites(chosen, site_dim)
