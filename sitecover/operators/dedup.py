"""Keeping one row per key: party copies and first records.

All "one row per key" choices are aggregations of ``min(struct(order keys,
row))`` rather than ``row_number`` windows: aggregation combines map-side, so
a key holding a large share of the rows is reduced before the shuffle instead
of landing whole in one task.  The order keys make the pick deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` items are Columns compared in turn (NULL sorts first inside a
    struct, so callers add an ``isNull()`` flag before a column whose NULLs
    must sort last).  Remaining ties are broken by the other columns, so the
    result is deterministic.  ``columns`` are the output columns, by default
    all of ``df``'s.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordered, *[F.col(c) for c in payload])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) if k in keys else F.col(f"_best.{k}") for k in columns])


def party_dedup(staged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop copies of an item reported by several members of one party.

    Rows without a party (``group_id`` NULL) are all kept and never shuffled.
    Per (group_id, common_name) one row is kept: smallest ``sampling_id``, a
    NULL id only when the pair has no other; among equal ids the newest edit.
    ``columns`` narrows the output (the frequency build needs five columns,
    so it does not carry the others through the shuffle).
    """
    columns = list(columns or staged.columns)
    needed = list(dict.fromkeys([*columns, "group_id", "common_name", "sampling_id",
                                 "last_edited_date"]))
    rows = staged.select(*needed)
    solo = rows.filter(F.col("group_id").isNull()).select(*columns)
    parties = rows.filter(F.col("group_id").isNotNull())
    order = [F.col("sampling_id").isNull(), F.col("sampling_id"),
             F.col("last_edited_date").isNull(), F.negative(F.unix_date("last_edited_date"))]
    kept = first_per_key(parties, ["group_id", "common_name"], order, needed).select(*columns)
    return solo.unionByName(kept)
