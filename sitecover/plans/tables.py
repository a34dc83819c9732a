"""Batch jobs that write tables: the frequency build and the trip optimiser.

Layout of a build folder (all Parquet, each replaced as a whole on rerun):

``staged``             typed, filtered log rows, partitioned by release and site bucket
``deduplicated``       staged rows without party copies
``quarantine``         raw rows whose numeric or flag text cannot be read
``rolling_frequency``  the frequency table, partitioned by ``site_bucket``
                       (hash of the site) so a refresh can swap the rows of
                       some sites; sorted by day inside each file so day
                       filters skip row groups
``sites``              the site dimension, partitioned by ``site_bucket``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.operators import areas, candidates, coverage, dedup, frequency, sites, staging
from sitecover.schemas import FREQUENCY_TYPES, SITE_TYPES, STAGED_OBSERVATION_NAMES, STAGED_OBSERVATION_TYPES, ddl
from sitecover.session import materialize
from sitecover.sources.files import read_stored, write_table

SITE_BUCKETS = 64
BUCKET = ("site_bucket", "int")


def site_bucket(col: str = "locality_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(SITE_BUCKETS)).cast("int")


def write_frequency_table(freq: DataFrame, path: str, only_partitions: bool = False) -> None:
    write_table(freq.withColumn("site_bucket", site_bucket()), path,
                partition_by=["site_bucket"], sort_within=["day_of_year"],
                only_partitions=only_partitions)


def write_sites_table(site_dim: DataFrame, path: str, only_partitions: bool = False) -> None:
    """The site dimension, partitioned by site bucket like the frequency table."""
    write_table(site_dim.withColumn("site_bucket", site_bucket()), path,
                partition_by=["site_bucket"], only_partitions=only_partitions)


def read_sites_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored site dimension, without the empty rows that a refresh leaves per bucket."""
    return read_stored(spark, path, ddl(*SITE_TYPES, BUCKET)).select(*sites.SITE_COLUMNS).dropna("all")


def write_first_release(staged: DataFrame, path: str, release_id: str) -> None:
    """Replace the whole staged table, with all its releases, by one release."""
    write_table(staged.withColumn("release", F.lit(release_id)).withColumn("site_bucket", site_bucket()),
                path, partition_by=["release", "site_bucket"])


def write_staged(staged: DataFrame, path: str) -> None:
    """Staged rows of one release, partitioned by site bucket for refreshes."""
    write_table(staged.withColumn("site_bucket", site_bucket()), path,
                partition_by=["site_bucket"])


def read_staged(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The staged rows of a build folder (every release), of some site buckets or all."""
    rows = read_stored(spark, path, ddl(*STAGED_OBSERVATION_TYPES, BUCKET))
    if buckets is not None:
        rows = rows.filter(F.col("site_bucket").isin(buckets))
    return rows.select(*STAGED_OBSERVATION_NAMES)


def read_frequency_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored frequency table, without the empty rows that a refresh leaves per bucket."""
    return (read_stored(spark, path, ddl(*FREQUENCY_TYPES, BUCKET)).filter(F.col("locality_id").isNotNull())
            .select(*frequency.FREQUENCY_COLUMNS))


def read_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated rows of a build folder."""
    return read_stored(spark, f"{folder}/deduplicated", ddl(*STAGED_OBSERVATION_TYPES))


def read_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """The counties and states of a build folder, with the number of sites in each."""
    return areas.filter_options(read_deduplicated(spark, folder))


@dataclass
class BuildResult:
    rows_read: int
    quarantined: int
    folder: str


def run_frequency_build(spark: SparkSession, log: DataFrame, folder: str,
                        edge: str = "year_end", release_id: str = "base") -> BuildResult:
    """Build every table of the frequency build from raw log rows into ``folder``.

    Rows whose checked text cannot be converted go to ``quarantine`` and the
    build continues on the others.  Each stage is read back from its written
    table, so later stages do not recompute earlier ones.  The rows read are
    counted with a separate ``count()`` (footer metadata for Parquet input, a
    line scan for text input; Spark's ``observe`` metrics would leave the
    session unable to run Spark ML afterwards).  Rerunning replaces every
    table.
    """
    rows_read = log.count()
    write_table(staging.validation_failures(log), f"{folder}/quarantine")
    write_first_release(staging.stage_readable(log), f"{folder}/staged", release_id)
    staged = read_staged(spark, f"{folder}/staged")
    write_table(dedup.party_dedup(staged), f"{folder}/deduplicated")
    deduped = read_deduplicated(spark, folder)
    write_sites_table(sites.site_dimension(deduped.select(*sites.SITE_INPUT_COLUMNS)),
                      f"{folder}/sites")
    write_frequency_table(frequency.frequencies_from_dedup(deduped, edge, written=True),
                          f"{folder}/rolling_frequency")
    quarantined = spark.read.parquet(f"{folder}/quarantine").count()
    return BuildResult(rows_read, quarantined, folder)


def describe_sites(chosen: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Chosen sites with descriptive columns and cumulative gains."""
    return (coverage.with_cumulative(chosen).join(site_dim, "locality_id", "left")
            .select("request_id", F.col("rank").cast("int"), "locality_id", "locality", "latitude", "longitude",
                    "county", "marginal_gain", "cumulative_expected"))


@dataclass
class TripPlan:
    """A batch of requests answered together; every frame is lazy or written.

    ``gains`` holds the expected new items of each request's candidate sites alone, ``cells`` the rows
    of its matrix at the chosen sites.
    """
    requests: DataFrame
    freq: DataFrame
    site_dim: DataFrame
    seen: DataFrame
    gains: DataFrame
    chosen: DataFrame
    cells: DataFrame

    @property
    def matrix(self) -> DataFrame:
        """The whole matrix, computed when read; it grows with requests times sites."""
        return build_matrix(self.freq, self.site_dim, self.requests, self.seen)

    @property
    def items(self) -> DataFrame:
        """The items of each request's matrix with their greatest probability at any candidate site."""
        return candidates.request_items(self.freq, self.requests, self.site_dim, self.seen)

    @property
    def sites(self) -> DataFrame:
        """Chosen sites with descriptive columns and cumulative gains."""
        return describe_sites(self.chosen, self.site_dim)

    @property
    def miss(self) -> DataFrame:
        return coverage.miss_probabilities(self.cells, self.chosen, self.items.select("request_id", "common_name"))

    @property
    def combined(self) -> DataFrame:
        return coverage.combined_probabilities(self.miss)

    @property
    def targets(self) -> DataFrame:
        return coverage.target_items(self.chosen, self.cells)

    @property
    def summary(self) -> DataFrame:
        return report.trip_summary(self.requests, self.gains, self.items, self.chosen)

    @property
    def report(self) -> DataFrame:
        return report.trip_report(self.summary, self.sites, self.targets, self.combined)


def request_limits(requests: DataFrame) -> DataFrame:
    """(request_id, k) with the default k applied where it is not given."""
    return requests.select("request_id", F.coalesce(F.col("k"), F.lit(candidates.DEFAULT_K))
                           .alias("k"))


def build_matrix(freq: DataFrame, site_dim: DataFrame, requests: DataFrame,
                 seen: DataFrame) -> DataFrame:
    return candidates.request_matrix(freq, requests, site_dim, seen)


def plan_trips(freq: DataFrame, site_dim: DataFrame, requests: DataFrame,
               seen: DataFrame, stored: bool = False) -> TripPlan:
    """Each site's own gain per request, then the greedy choice, without listing the whole matrix.

    ``stored``: ``freq`` and ``site_dim`` are read from stored tables already.
    """
    if not stored:
        site_dim, _ = materialize(site_dim, "sites")
        freq, _ = materialize(freq.select("locality_id", "common_name", "day_of_year", "wilson_lower_bound"),
                              "frequencies")
    gains, _ = materialize(candidates.candidate_gains(freq, requests, site_dim, seen), "gains")
    cells_at = lambda places: candidates.matrix_at(freq, requests, places, seen)
    chosen = coverage.select_by_bounds(gains, request_limits(requests), cells_at)
    cells, _ = materialize(cells_at(chosen), "chosen-cells")
    return TripPlan(requests, freq, site_dim, seen, gains, chosen, cells)


def run_trip_optimize(spark: SparkSession, build_folder: str, requests: DataFrame,
                      seen: DataFrame, out_folder: str) -> TripPlan:
    """Answer a batch of requests from a stored build; write the answer tables.

    Writes ``trip_sites``, ``trip_targets``, ``trip_combined``,
    ``trip_summary`` and ``trip_reports`` (``request_id`` and its JSON document)
    under ``out_folder``, each replaced as a whole, so a rerun after a stop
    yields the same tables.
    """
    freq = read_frequency_table(spark, f"{build_folder}/rolling_frequency")
    site_dim = read_sites_table(spark, f"{build_folder}/sites")
    plan = plan_trips(freq, site_dim, requests, seen, stored=True)
    write_table(plan.sites, f"{out_folder}/trip_sites")
    write_table(plan.targets, f"{out_folder}/trip_targets")
    write_table(plan.combined, f"{out_folder}/trip_combined")
    write_table(plan.summary, f"{out_folder}/trip_summary")
    write_table(plan.report, f"{out_folder}/trip_reports")
    return plan
