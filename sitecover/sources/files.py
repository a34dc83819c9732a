"""Reading raw exports and stored tables, writing built tables.

Raw exports are read as text, with columns found by header name (only the header line
is read ahead, never the whole log).  Built tables are Parquet,
written with ``mode("overwrite")`` so a rerun replaces the earlier version as
a whole.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecover.schemas import OBSERVATION_LOG_COLUMNS, PERSONAL_EXPORT_COLUMNS, RAW_OBSERVATION_SCHEMA, ddl


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as its own kind of object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A stored table under a declared schema, so that one without rows or not written yet reads as empty.

    The schema names the partition columns as well.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _options(reader, quoted: bool):
    """Tab-separated text with a header; with ``quoted``, values may stand in quotes and hold tabs and line breaks."""
    quote = '"' if quoted else ""
    return reader.options(sep="\t", header=True, quote=quote, escape=quote, mode="PERMISSIVE", lineSep="\n",
                          enforceSchema=False)


def files_by_header(spark: SparkSession, path: str, quoted: bool = False) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path``, grouped by the column names of their first lines."""
    files = spark.read.text(path).inputFiles()
    header = lambda file: tuple(_options(spark.read, quoted).csv(file).columns)
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(header, files)):
            groups.setdefault(names, []).append(file)
    return groups


def read_observation_log(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """The raw log's tab-separated files as text columns with snake_case names; empty text is NULL.

    Columns are found by the header of each file, so files may order them differently and
    hold others, which are ignored.  A file without a needed column stops the job.

    By default quotes are ordinary characters, as free-text comments hold stray ones, and
    large files are read by many tasks.  ``quoted`` reads files whose values are quoted where
    they hold tabs, quotes or line breaks; a line may then end inside a value, so each file is read
    by one task.  Split such logs into files of moderate size.
    """
    parts = []
    for header, files in files_by_header(spark, path, quoted).items():
        missing = [name for name, _ in OBSERVATION_LOG_COLUMNS if name not in header]
        if missing:
            raise ValueError(f"the header of {files[0]} lacks: {', '.join(missing)}")
        # The schema holds names by position, which differ from the header if that repeats one.
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        raw = (_options(spark.read.schema(schema), quoted).option("multiLine", quoted)
               .option("enforceSchema", True).csv(files))
        parts.append(raw.select(*[F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`")).alias(column)
                                  for name, column in OBSERVATION_LOG_COLUMNS]))
    if not parts:
        return spark.createDataFrame([], RAW_OBSERVATION_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def export_rows(text: str) -> Iterator[list[str | None]]:
    """The rows of one personal export file, as values in the order of ``PERSONAL_EXPORT_COLUMNS``.

    Values are found by the file's own header.  Lines may be short: what is missing is None,
    as is empty text.  A column that the file lacks is None in every row.
    """
    csv.field_size_limit(sys.maxsize)
    lines = csv.reader(io.StringIO(text, newline=""))
    header = next(lines, [])
    place = {name.strip("\ufeff "): i for i, name in enumerate(header)}
    at = [place.get(name, len(header)) for name, _ in PERSONAL_EXPORT_COLUMNS]
    for line in lines:
        if line:
            line = line[:len(header)]
            line += [None] * (len(header) + 1 - len(line))
            yield [line[i] or None for i in at]


def read_personal_exports(spark: SparkSession, path: str) -> DataFrame:
    """Users' uploaded export files (quoted CSV with header) as text columns.

    There may be millions of small files, so every task matches the headers of its own files.
    Columns may stand in any order, others are ignored; see ``export_rows``.  The uploading
    user is the number that names the file (``42.csv``, ``user_42.csv``) or, failing that, its
    folder (``user_id=42/part-0.csv``).
    """
    columns = [name for _, name in PERSONAL_EXPORT_COLUMNS]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for user, text in zip(batch.column("user_id").to_pylist(), batch.column("value").to_pylist()):
                rows = list(export_rows(text))
                values = zip(*rows) if rows else [()] * len(columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([user] * len(rows), pa.int64()), *(pa.array(v, pa.string()) for v in values)],
                    names=["user_id", *columns])

    place = F.col("_metadata.file_path")
    named = [F.nullif(F.regexp_extract(place, pattern, 1), F.lit(""))
             for pattern in (r"/(?:user_?)?(\d+)(?:\.[^/]*)?$", r"/(?:user(?:_id)?[=_]?)?(\d+)/[^/]*$")]
    files = (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
             .select(F.coalesce(*named).try_cast("bigint").alias("user_id"), "value"))
    return files.mapInArrow(parse, f"user_id bigint, {ddl(*((name, 'string') for name in columns))}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, only_partitions: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``.

    By default the earlier table is replaced as a whole.  With
    ``only_partitions`` (partitioned tables) only the partitions present in
    ``df`` are replaced and the others stay, which is how a refresh swaps the
    rows of some sites.

    Partitioned writes first cluster rows by the partition columns, so a small
    partition folder gets one file.  Adaptive execution splits a large one over
    several tasks, from measured sizes.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = (df.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic" if only_partitions else "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
