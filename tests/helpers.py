"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from sitecover.schemas import RAW_OBSERVATION_NAMES

TABLES = ["observations", "personal_exports", "trip_requests", "seen_lists"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 6):
    """The Spark DataFrame and the SQL result hold the same multiset of rows."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    rel = duckdb_over(folder).sql(sql)
    assert list(rel.columns) == list(got_cols), (list(rel.columns), list(got_cols))
    want = rel.fetchall()
    g, w = rows_of(got, digits), rows_of(want, digits)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} sql {len(w)}"
    if g != w:
        diff = [(a, b) for a, b in zip(g, w) if a != b][:3]
        raise AssertionError(f"rows differ, first differences: {diff}")


def observation_log(spark, rows):
    """Raw rows of one countable item; every column not given is null."""
    fixed = {"category": "species", "common_name": "Wren", "locality_type": "H", "all_species_reported": "1"}
    full = [tuple({**fixed, **row}.get(name) for name in RAW_OBSERVATION_NAMES) for row in rows]
    return spark.createDataFrame(full, ", ".join(f"{name} string" for name in RAW_OBSERVATION_NAMES))


def observation(record, site, day, party=None, **more):
    """One raw row at a site, on a checklist of its own."""
    return {"global_unique_identifier": f"R{record}", "sampling_event_identifier": f"S{record}",
            "locality_id": f"L{site}", "locality": f"Site {site}", "observation_date": day,
            "group_identifier": party, **more}
