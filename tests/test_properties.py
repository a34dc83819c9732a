"""Laws of the frequency table and the trip answers."""

from pyspark.sql import functions as F

from sitecover.plans import build, trips


def test_bounds_ordered_for_single_name_sites(spark, sf001):
    freq = build.frequency_build(spark, sf001)
    several = build.sites_with_several_names(spark, sf001).select("locality_id")
    single = freq.join(several, "locality_id", "left_anti")
    bad = single.filter(~((F.col("wilson_lower_bound") >= 0)
                          & (F.col("wilson_lower_bound") <= F.col("rolling_freq") + 1e-12)
                          & (F.col("rolling_freq") <= 1)))
    assert bad.count() == 0


def test_independent_of_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in build.frequency_build(spark, sf001).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = [tuple(r) for r in build.frequency_build(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=str) == sorted(b, key=str)


def test_trip_laws(spark, sf001):
    plan = trips.trip_plan(spark, sf001)
    sites = plan.sites.orderBy("request_id", "rank").collect()
    by_request = {}
    for r in sites:
        by_request.setdefault(r.request_id, []).append(r)
    for rows in by_request.values():
        gains = [r.marginal_gain for r in rows]
        assert all(a >= b - 1e-12 for a, b in zip(gains, gains[1:]))
        assert len({r.locality_id for r in rows}) == len(rows)
        assert abs(rows[-1].cumulative_expected - sum(gains)) < 1e-9
    totals = {r.request_id: r.total for r in plan.miss.groupBy("request_id").agg(
        F.sum(1 - F.col("miss")).alias("total")).collect()}
    for req, rows in by_request.items():
        assert abs(totals[req] - rows[-1].cumulative_expected) < 1e-9


def test_estimates_within_ten_percent(spark, sf001):
    exact = build.daily_visit_counts(spark, sf001)
    approx = build.approx_daily_visit_counts(spark, sf001)
    keys = ["locality", "locality_id", "day_of_year"]
    joined = exact.join(approx, keys, "full_outer")
    assert joined.filter(F.col("total_checklists").isNull() | F.col("approx_checklists").isNull()
                         ).count() == 0
    off = joined.filter(F.abs(F.col("approx_checklists") - F.col("total_checklists"))
                        > 0.1 * F.col("total_checklists"))
    assert off.count() == 0
    _, kept, _, _, _ = build._steps(spark, sf001)
    items = (kept.filter(F.col("locality_id").isNotNull()).groupBy("locality_id")
             .agg(F.count_distinct("common_name").alias("n")))
    est = build.approx_items_per_site(spark, sf001).join(items, "locality_id")
    assert est.filter(F.abs(F.col("approx_items") - F.col("n")) > 0.1 * F.col("n")).count() == 0
