"""Table-writing jobs: build and optimise folders, reruns, JSON reports."""

import json

from pyspark.sql import functions as F

from sitecover.plans import build, trips
from sitecover.plans.tables import read_frequency_table, run_frequency_build, run_trip_optimize
from sitecover.session import scratch_path


def _rounded(df):
    # averages and sums of doubles may differ in the last bits with the order of addition
    return df.select(*[F.round(f.name, 9).alias(f.name) if f.dataType.typeName() == "double"
                       else F.col(f.name) for f in df.schema.fields])


def _same(a, b):
    a, b = _rounded(a), _rounded(b)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_then_optimize_and_rerun(spark, sf001):
    work = scratch_path(spark, "jobs-test")
    log = build.observations(spark, sf001)
    result = run_frequency_build(spark, log, f"{work}/build")
    assert result.rows_read == log.count() and result.quarantined == 0
    freq = read_frequency_table(spark, f"{work}/build/rolling_frequency")
    _same(freq, build.frequency_build(spark, sf001))
    requests, seen = trips._requests(spark, sf001), trips._seen(spark, sf001)
    run_trip_optimize(spark, f"{work}/build", requests, seen, f"{work}/answers")
    first = spark.read.parquet(f"{work}/answers/trip_sites").collect()
    _same(spark.read.parquet(f"{work}/answers/trip_sites"), trips.greedy_sites(spark, sf001))
    _same(spark.read.parquet(f"{work}/answers/trip_summary"), trips.trip_summary(spark, sf001))
    reports = [json.loads(r.report) for r in spark.read.parquet(f"{work}/answers/trip_reports").collect()]
    assert len(reports) == requests.count()
    assert "request_id" in spark.read.parquet(f"{work}/answers/trip_reports").columns
    assert all(set(r) >= {"hotspots", "species_combined_probs", "date_range"} for r in reports)
    # a second run replaces every table with the same content
    run_frequency_build(spark, log, f"{work}/build")
    run_trip_optimize(spark, f"{work}/build", requests, seen, f"{work}/answers")
    assert sorted(spark.read.parquet(f"{work}/answers/trip_sites").collect()) == sorted(first)


def test_lookup_equals_the_whole_table(spark, sf001):
    got = build.site_item_lookup(spark, sf001)
    pick = got.select("locality", "common_name").distinct().collect()
    assert len(pick) == 1
    whole = build.frequency_rows(spark, sf001).filter(
        (F.col("locality") == pick[0].locality) & (F.col("common_name") == pick[0].common_name))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))
