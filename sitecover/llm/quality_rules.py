"""Keep documents that read like trusted ones and pass plain quality rules.

Two multinomials over hashed word n-grams are counted: one over trusted documents, one
over the whole raw corpus.  A document's score is the mean log-likelihood ratio of its
n-grams under the two, and every document is judged by one fixed threshold.  Everything
is expressed with DataFrame functions, row by row; only the counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14  # hash buckets of the n-grams, which bound the size of both multinomials
TRUSTED_DOCUMENTS = 20_000  # bound of the labelled sample that counts as trusted
LEAST_RATIO = -0.12  # mean log-likelihood ratio (natural log) below which a document goes
WINDOW = 8  # words of a repeated window

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"


def _with_hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``joined`` (its words without space) and the hashes of single words and pairs."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select(*docs.columns, F.array_remove(F.split(text, SPACES), "").alias("words"))
    hashed = words.select(*docs.columns, F.array_join("words", "").alias("joined"),
                          F.transform("words", lambda w: F.xxhash64(w)).alias("one"))
    return hashed.select("*", _joined_hashes("one", 1).alias("two"))


def _joined_hashes(name: str, apart: int) -> Column:
    """Hashes of each entry with the one ``apart`` places on: twice as many words in each."""
    count = F.greatest(F.size(name) - apart, F.lit(0))
    return F.zip_with(F.slice(name, F.lit(1), count), F.slice(name, F.lit(1 + apart), count),
                      lambda a, b: F.xxhash64(a, b))


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def trusted_ids(labels: DataFrame, most_rows: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of at most ``most_rows`` documents labelled as good, chosen by hash."""
    return (labels.where("quality = 1 and doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("_trusted")).distinct()
            .orderBy(F.xxhash64("_trusted"), "_trusted").limit(most_rows))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row holding the log ratio of every n-gram bucket: trusted over raw corpus.

    Counts cover all documents.  Without trusted documents every ratio is 0.
    """
    rows = (_with_hashes(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
            .join(F.broadcast(trusted), F.col("doc_id") == F.col("_trusted"), "left")
            .select(F.col("_trusted").isNotNull().cast("long").alias("good"),
                    F.concat("one", "two").alias("grams")))
    counts = (rows.select("good", F.explode("grams").alias("gram"))
              .select("good", _bucket(F.col("gram")).alias("bucket"))
              .groupBy("bucket").agg(F.sum("good").alias("good"), F.count("*").alias("raw")))
    every = docs.sparkSession.range(BUCKETS).select(
        F.col("id").cast("int").alias("bucket"), F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("raw"))
    listed = counts.unionByName(every).groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("raw").alias("raw"))
    table = listed.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "good", "raw"))).alias("t"),
        F.sum("good").alias("all_good"), F.sum("raw").alias("all_raw"))
    share = lambda n, total: (n + 1) / (total + BUCKETS)
    ratio = F.transform("t", lambda x: F.log(share(x.good, F.col("all_good")) / share(x.raw, F.col("all_raw"))))
    none = F.transform("t", lambda x: F.lit(0.0))
    return table.select(F.when(F.col("all_good") > 0, ratio).otherwise(none).alias("ratios"))


def _constant_array(values: list[float]) -> Column:
    """A numeric array that Spark folds to one constant of the plan."""
    return F.split(F.lit(",".join(f"{v:.6f}" for v in values)), ",").cast("array<double>")


def measure(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``docs`` with the measures that the rules use, among them ``likelihood_ratio``.

    A null text has no words; texts without words have a ratio of 0.
    """
    names = docs.columns
    table = _constant_array(ratios.first()["ratios"])  # BUCKETS numbers
    out = _with_hashes(docs).select("*", _joined_hashes("two", 2).alias("four"))
    out = out.select("*", _joined_hashes("four", 4).alias("windows")).drop("four")
    total = sum(F.aggregate(name, F.lit(0.0), lambda s, g: s + F.get(table, _bucket(g))) for name in ("one", "two"))
    lines = F.filter(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n"),
                     lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Only texts with a window found twice need their windows in order of content.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    out = out.select(
        *names, F.size("one").cast("long").alias("n_words"), F.length("joined").cast("long").alias("word_chars"),
        (F.octet_length("joined") - F.octet_length(F.regexp_replace("joined", SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.size("one") > 0, total / (2 * F.size("one") - 1)).otherwise(F.lit(0.0)).alias("likelihood_ratio"),
        F.when(repeats, F.sort_array(F.transform(
            "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    ordered = F.col("ordered")
    again = F.filter(ordered, lambda x, k: (F.get(ordered, k + 1)["h"] == x.h)
                     | ((k > 0) & (F.get(ordered, F.greatest(k - 1, F.lit(0)))["h"] == x.h)))
    out = out.select(
        *names, "n_words", "word_chars", "n_symbols", "likelihood_ratio",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.transform(F.coalesce(again, F.array().cast("array<struct<h:bigint,i:int>>")),
                                 lambda x: x.i)).alias("places"))
    places = F.col("places")
    covered = F.aggregate(
        F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda s, n: s + n)
    return out.select(*names, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                      covered.alias("n_repeat_words"), "likelihood_ratio")


def judge(docs: DataFrame, labels: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with all measures, ``base_failed`` and ``kept``.

    The base rules drop texts of fewer than 20 words and texts of which more than 30 % of
    the words lie in repeated windows; the others are kept if their likelihood ratio
    reaches ``least_ratio``.
    """
    measured = measure(docs, likelihood_ratios(docs, trusted_ids(labels)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= least_ratio)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns."""
    # All own columns ride in one struct, so that none clashes with a measure.
    judged = judge(docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc")), labels)
    # A condition on a row number can't move below it; else the optimiser would copy the
    # nested measures into the filter, where they double at every level.
    numbered = judged.withColumn("row", F.monotonically_increasing_id())
    return numbered.where("kept and row >= 0").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text")
