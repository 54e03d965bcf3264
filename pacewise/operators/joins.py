"""Joins against small tables, broadcast only behind a size check.

A broadcast copies one side to every executor, so it is only safe for a side
whose size is known to be small. Two checks are used:

* Sides read straight from a configuration table are measured up front by
  ``broadcast_if_small`` (rows and bytes, added up where the rows are) and get the broadcast hint only when both bounds hold. A job that
  joins several such sides measures their source tables together in one
  pass (``measure_tables``); a filter, projection or aggregate of a table
  within bounds is within bounds too.
* Sides derived from the hit log (per-campaign counts, totals, the active
  campaigns) are joined without a hint: measuring them first would run the
  hit scan twice. Adaptive execution measures their shuffle output when it
  is produced and switches to a broadcast only below
  ``spark.sql.adaptive.autoBroadcastJoinThreshold``; above it the join stays
  a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(8))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``df``; only one partial sum per task leaves the executors."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def within_bounds(rows: int, size: int, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Do the measured rows and bytes fit the broadcast bounds?"""
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
    small: bool | None = None,
) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    ``small`` is a decision already proven by the caller, for a side that is
    a filter, projection or aggregate of a table measured small (it cannot
    be larger); without it the side is measured here.
    """
    if small is None:
        small = within_bounds(*measure(df), max_rows, max_bytes)
    return F.broadcast(df) if small else df


def measure_tables(tables: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """(rows, bytes) of several tables in one job."""
    if not tables:
        return {}
    parts = [
        df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b"))
        .select(F.lit(name).alias("name"), "n", "b")
        for name, df in tables.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["name"]: (int(r["n"]), int(r["b"] or 0)) for r in union.collect()}


def semi_join_small(big: DataFrame, keys: DataFrame, on, small: bool | None = None, **bounds) -> DataFrame:
    """Rows of ``big`` with a match in ``keys`` (deduplicated first)."""
    return big.join(broadcast_if_small(keys.distinct(), small=small, **bounds), on, "left_semi")


def anti_join_small(big: DataFrame, keys: DataFrame, on, small: bool | None = None, **bounds) -> DataFrame:
    """Rows of ``big`` with no match in ``keys`` (deduplicated first)."""
    return big.join(broadcast_if_small(keys.distinct(), small=small, **bounds), on, "left_anti")
