"""Order-insensitive comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    g, w = Counter(got), Counter(want)
    if g == w:
        return
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    raise AssertionError(
        f"{label}: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
    )
