"""Rounding and safe ratios as column expressions.

Two rounding rules are in use. Forecast percentages read from the snapshot
round halves away from zero; everything computed downstream (reprojections,
completion percentages, proposals) rounds halves to even. Both scale first
and round the product to an integer: 2.675 becomes exactly 267.5, and so 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(x: Column, digits: int) -> Column:
    """Round ``x`` to ``digits`` places, halves away from zero."""
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def half_even(x: Column, digits: int) -> Column:
    """Round ``x`` to ``digits`` places, halves to even; clears negative zero."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL, so that comparisons with it fail as they should."""
    return F.when(~F.isnan(x), x)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is NULL or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def percent(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den * 100`` rounded halves to even, NULL for a NULL or 0 divisor."""
    return half_even(nan_to_null(safe_divide(num, den) * F.lit(100.0)), digits)
