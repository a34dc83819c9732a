"""From trip requests to each request's probability matrix.

A request names a date range, an optional county or state and a seen list.
Its matrix holds, for every allowed site and every unseen item, the best
Wilson lower bound over the request's days (a maximum, not a union: staying
longer does not add chances), kept when above 0.

Scale notes.  Requests with the same dates and area are answered together.  They
meet the frequency rows on day and area at once, so a county's request never
touches rows of other counties, and areas that nobody asks for drop out before
that.  The day table is broadcast when its measured row count is small; otherwise
both sides are salted (frequency rows by a hash of site and item, request days
replicated per salt), since days and areas have few values.  Listing the sites a
request may visit joins on the area with the same salting, so the "all areas"
key, shared by every site, does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecover.operators import site_gains
from sitecover.session import materialize

# Request-day rows up to which the request-day table is broadcast.
BROADCAST_REQUEST_DAYS = 2_000_000
# Requests times items that a task holds at a time.
REQUEST_ITEMS = 16_000_000
# Salt buckets for joins on low-cardinality keys.
SALT_BUCKETS = 32
# A range this long surely covers every day number 1..366 (two leap years).
FULL_CYCLE_DAYS = 366 * 8
DEFAULT_K = 5
WEEKS = 52


def effective_end(start, end):
    """End date, moved one year later (Feb 29 -> Feb 28) when before the start."""
    return F.when(end < start, F.add_months(end, 12)).otherwise(end)


def request_dates(requests: DataFrame) -> DataFrame:
    """(request_id, visit_date, day_of_year) for every date behind ``expand_request_days``."""
    start, end = F.col("start_date"), effective_end(F.col("start_date"), F.col("end_date"))
    return (requests.filter(start <= end)
            .select("request_id", F.explode(F.sequence(start, end)).alias("visit_date")).distinct()
            .withColumn("day_of_year", F.dayofyear("visit_date")))


def request_day_numbers() -> Column:
    """The distinct day numbers that a request's range covers.

    Ranges wrapping New Year move the end one year later; a range still
    ending before its start, or with a NULL date, covers nothing.  Ranges of
    eight years or more cover all 366 numbers without listing their dates.
    """
    start, end = F.col("start_date"), effective_end(F.col("start_date"), F.col("end_date"))
    span = F.datediff(end, start)
    days = (F.when(start.isNull() | end.isNull() | (span < 0), F.array().cast("array<int>"))
            .when(span >= FULL_CYCLE_DAYS, F.sequence(F.lit(1), F.lit(366)))
            .otherwise(F.transform(F.sequence(start, end), lambda d: F.dayofyear(d))))
    return F.array_distinct(days)


def expand_request_days(requests: DataFrame) -> DataFrame:
    """(request_id, day_of_year) for every distinct day number a request's range covers."""
    return (requests.select("request_id", F.explode(request_day_numbers()).alias("day_of_year"))
            .select("request_id", F.col("day_of_year").cast("int")))


def _given(c):
    return F.col(c).isNotNull() & (F.col(c) != "")


def _area() -> tuple[Column, Column]:
    """Kind and value of the one site attribute a request filters on."""
    kind = (F.when(_given("county"), F.lit("county"))
            .when(_given("state"), F.lit("state")).otherwise(F.lit("all")))
    value = (F.when(_given("county"), F.col("county"))
             .when(_given("state"), F.col("state")).otherwise(F.lit("")))
    return kind.alias("kind"), value.alias("value")


def request_geo_keys(requests: DataFrame) -> DataFrame:
    """(request_id, kind, value): the one site attribute a request filters on."""
    return requests.select("request_id", *_area())


def site_geo_keys(site_dim: DataFrame, *keep: str) -> DataFrame:
    """(locality_id, kind, value) for each way a request can select the site; ``keep`` names more columns."""
    keys = F.array(
        F.struct(F.lit("county").alias("kind"), F.col("county").alias("value")),
        F.struct(F.lit("state").alias("kind"), F.col("state").alias("value")),
        F.struct(F.lit("all").alias("kind"), F.lit("").alias("value")))
    return (site_dim.filter(F.col("locality_id").isNotNull())
            .select("locality_id", *keep, F.inline(keys))
            .filter(F.col("value").isNotNull()))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], salt_from: list[str],
                buckets: int = SALT_BUCKETS) -> DataFrame:
    """Inner equi-join on ``keys`` that spreads each key over ``buckets`` tasks.

    ``big`` rows get a salt from a hash of ``salt_from``; ``small`` rows are
    replicated once per salt value.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"]).drop("_salt")


def request_geo_sites(requests: DataFrame, site_dim: DataFrame) -> DataFrame:
    """(request_id, locality_id) for the sites each request may visit."""
    joined = salted_join(site_geo_keys(site_dim), request_geo_keys(requests),
                         ["kind", "value"], ["locality_id"])
    return joined.select("request_id", "locality_id")


def _with_request_days(freq: DataFrame, request_days: DataFrame,
                       keys: tuple[str, ...] = ("day_of_year",)) -> DataFrame:
    """Frequency rows paired with every request that covers their day and equals them in ``keys``.

    The distinct requested days (at most 366 numbers) become an ``IN`` filter
    that reaches the Parquet scan of a stored table, whose files are sorted
    by day, so row groups of other days are skipped.
    """
    wanted = sorted(r[0] for r in request_days.select("day_of_year").distinct().collect())
    freq = freq.filter(F.col("day_of_year").isin(wanted))
    if request_days.count() <= BROADCAST_REQUEST_DAYS:
        return freq.join(F.broadcast(request_days), list(keys))
    return salted_join(freq, request_days, list(keys), ["locality_id", "common_name"])


def _best_p(rows: DataFrame, *request: str) -> DataFrame:
    bound = F.col("wilson_lower_bound")
    return (rows.groupBy(*request, "locality_id", "common_name")
            .agg(F.max(F.when(bound.isNotNull(), F.greatest(bound, F.lit(0.0)))).alias("best_p")))


def best_day_probability(freq: DataFrame, request_days: DataFrame) -> DataFrame:
    """Best Wilson bound (negatives raised to 0) per request, site and item over its days."""
    rows = _with_request_days(
        freq.select("locality_id", "common_name", "day_of_year", "wilson_lower_bound"),
        request_days)
    return _best_p(rows, "request_id")


def distinct_trips(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trips that requests have in common, named by their dates and area.

    Returns (request_id, trip) and, per trip, (trip, kind, value, day_of_year) for its days.
    """
    asked = requests.select("request_id", F.struct("start_date", "end_date", *_area()).alias("trip"))
    trips = asked.select("trip").distinct()
    days = (expand_request_days(trips.select(F.col("trip").alias("request_id"), "trip.start_date", "trip.end_date"))
            .select(F.col("request_id").alias("trip"), "request_id.kind", "request_id.value", "day_of_year"))
    return asked, days


def requests_on(requests: DataFrame, site_days: DataFrame) -> DataFrame:
    """Distinct ids of the requests that may visit a site on one of its listed days.

    ``site_days``: (locality_id, day_of_year, county, state).  Sites meet requests by area
    and day, of which there are few, so no request is paired with single sites.
    """
    asked, days = distinct_trips(requests)
    listed = site_geo_keys(site_days, "day_of_year").select("kind", "value", "day_of_year").distinct()
    trips = days.join(listed, ["kind", "value", "day_of_year"], "left_semi").select("trip").distinct()
    return asked.join(trips, "trip", "left_semi").select("request_id").distinct()


def request_matrix(freq: DataFrame, requests: DataFrame, site_dim: DataFrame,
                   seen: DataFrame, by_day: bool = False) -> DataFrame:
    """(request_id, locality_id, common_name, p): unseen items at allowed sites, p > 0.

    The best day is found once per distinct trip (dates and area).  Only then are the
    requests attached and the items that each traveller has seen removed.  ``by_day`` gives a
    ``p`` per ``day_of_year`` instead.
    """
    day = ["day_of_year"] if by_day else []
    asked, days = distinct_trips(requests)
    areas = site_geo_keys(site_dim).join(asked.select("trip.kind", "trip.value").distinct(),
                                         ["kind", "value"], "left_semi")
    located = (freq.select("locality_id", "common_name", "day_of_year", "wilson_lower_bound")
               .join(areas, "locality_id"))
    best = _best_p(_with_request_days(located, days, ("day_of_year", "kind", "value")), "trip", *day)
    return (best.filter(F.col("best_p") > 0).join(asked, "trip")
            .join(seen.select("request_id", "common_name"), ["request_id", "common_name"], "left_anti")
            .select("request_id", *day, "locality_id", "common_name", F.col("best_p").alias("p")))


def candidate_gains(freq: DataFrame, requests: DataFrame, site_dim: DataFrame, seen: DataFrame,
                    miss: DataFrame | None = None) -> DataFrame:
    """(request_id, locality_id, gain): expected new items of each candidate site.

    The sum of ``p`` over the rows of ``request_matrix``, which are never listed: they number requests
    times sites times items.  Each site's frequency rows are moved once, and requests with the numbers of
    their seen items come to every group of sites.  ``miss``: (request_id, common_name, miss), the chance
    that sites chosen before leave an item unseen, 1 where it has no row.
    """
    items, n_items = materialize(freq.select("common_name").distinct().select(
        "common_name", F.row_number().over(Window.orderBy("common_name")).alias("item")), "items")
    items = F.broadcast(items)
    listed = seen.select("request_id", "common_name", F.lit(0.0).alias("weight"))
    if miss is not None:
        listed = listed.unionByName(miss.select("request_id", "common_name", F.col("miss").alias("weight")))
    listed = (listed.join(items, "common_name").groupBy("request_id", "item").agg(F.min("weight").alias("weight"))
              .groupBy("request_id").agg(F.collect_list(F.struct("item", "weight")).alias("listed")))
    none = F.array().cast(listed.schema["listed"].dataType)
    asked, n_asked = materialize(
        requests.select("request_id", F.xxhash64(*_area()).alias("area"), request_day_numbers().alias("days"))
        .filter(F.size("days") > 0).join(listed, "request_id", "left")
        .withColumn("listed", F.coalesce("listed", none))
        .mapInArrow(site_gains.pack_requests, site_gains.PACKED), "asked")

    tasks = int(freq.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-n_asked * (n_items + 1) // REQUEST_ITEMS) or 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    group = F.pmod(F.xxhash64("locality_id"), F.lit(tasks)) * blocks
    empty = F.lit(None).cast(asked.select(F.struct(*asked.columns)).schema[0].dataType).alias("request")
    cells = _positive(freq).filter(F.col("locality_id").isNotNull()).join(items, "common_name").select(
        "locality_id", "item", F.col("day_of_year").alias("day"), F.lit(0).cast("long").alias("area"),
        F.col("wilson_lower_bound").alias("p"))
    areas = site_geo_keys(site_dim).select(
        "locality_id", F.lit(site_gains.AREA).alias("item"), F.lit(0).alias("day"),
        F.xxhash64("kind", "value").alias("area"), F.lit(0.0).alias("p"))
    sites = (cells.unionByName(areas).withColumn("block", each(blocks))
             .select((group + F.col("block")).alias("bucket"), "*", empty).drop("block"))
    groups = (asked.select(F.pmod(F.xxhash64("request_id"), F.lit(blocks)).alias("block"),
                           F.struct(*asked.columns).alias("request"))
              .withColumn("group", each(tasks))
              .select((F.col("group") * blocks + F.col("block")).alias("bucket"), "request"))
    return (sites.unionByName(groups, allowMissingColumns=True).select(*site_gains.ROWS)
            .repartition(tasks * blocks, "bucket").sortWithinPartitions("bucket", "locality_id")
            .mapInArrow(site_gains.sum_gains(n_items + 1), site_gains.GAINS))


def matrix_at(freq: DataFrame, requests: DataFrame, places: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows of ``request_matrix`` at some of the allowed sites, ``places``: (request_id, locality_id)."""
    wanted = places.select("request_id", "locality_id").join(expand_request_days(requests), "request_id")
    return (_positive(freq).join(wanted, ["locality_id", "day_of_year"])
            .groupBy("request_id", "locality_id", "common_name").agg(F.max("wilson_lower_bound").alias("p"))
            .join(seen.select("request_id", "common_name"), ["request_id", "common_name"], "left_anti")
            .select("request_id", "locality_id", "common_name", "p"))


def request_items(freq: DataFrame, requests: DataFrame, site_dim: DataFrame, seen: DataFrame) -> DataFrame:
    """(request_id, common_name, p): the items of each request's matrix, with their greatest ``p`` there.

    The best site is found once per area and day, so requests never meet single sites.
    """
    asked, days = distinct_trips(requests)
    areas = site_geo_keys(site_dim).join(days.select("kind", "value").distinct(), ["kind", "value"], "left_semi")
    best = (_positive(freq).join(areas, "locality_id").groupBy("kind", "value", "day_of_year", "common_name")
            .agg(F.max("wilson_lower_bound").alias("p")))
    return (days.join(best, ["kind", "value", "day_of_year"]).groupBy("trip", "common_name").agg(F.max("p").alias("p"))
            .join(asked, "trip").join(seen.select("request_id", "common_name"), ["request_id", "common_name"], "left_anti")
            .select("request_id", "common_name", "p"))


def _positive(freq: DataFrame) -> DataFrame:
    return (freq.filter(F.col("wilson_lower_bound") > 0)
            .select("locality_id", "common_name", "day_of_year", "wilson_lower_bound"))


def week_of_year(day: Column) -> Column:
    """Weeks 1 to 52 of seven days each; the last one also holds days 365 and 366."""
    return F.least(F.ceil(day / 7), F.lit(WEEKS)).cast("int")


def weekly_matrix(freq: DataFrame, requests: DataFrame, site_dim: DataFrame, seen: DataFrame) -> DataFrame:
    """(request_id, week, locality_id, common_name, p): the matrix of each request for every week of the year.

    The best day of a week is found once per site and item; all requests share it.
    """
    asked = request_geo_keys(requests)
    areas = site_geo_keys(site_dim).join(asked.select("kind", "value").distinct(), ["kind", "value"], "left_semi")
    best = (freq.filter(F.col("wilson_lower_bound") > 0)
            .groupBy("locality_id", "common_name", week_of_year(F.col("day_of_year")).alias("week"))
            .agg(F.max("wilson_lower_bound").alias("p")))
    return (salted_join(best.join(areas, "locality_id"), asked, ["kind", "value"], ["locality_id", "common_name"])
            .join(seen.select("request_id", "common_name"), ["request_id", "common_name"], "left_anti")
            .select("request_id", "week", "locality_id", "common_name", "p"))


def unknown_seen_names(seen: DataFrame, freq: DataFrame) -> DataFrame:
    """Distinct (request_id, common_name) of seen lists naming no item of the table."""
    items = freq.select("common_name").distinct()
    return (seen.select("request_id", "common_name").distinct()
            .join(items, "common_name", "left_anti")
            .select("request_id", "common_name"))


def pivot_matrix(matrix: DataFrame, items: list[str] | None = None) -> DataFrame:
    """Wide export: one row per (request, site), one column per item, absent cells 0.

    ``items`` fixes the columns (and the schema); by default the distinct
    item names of the matrix, sorted.
    """
    if items is None:
        items = [r[0] for r in matrix.select("common_name").distinct()
                 .orderBy("common_name").collect()]
    wide = (matrix.groupBy("request_id", "locality_id").pivot("common_name", items)
            .agg(F.first("p")))
    return wide.fillna(0.0, subset=items) if items else wide
