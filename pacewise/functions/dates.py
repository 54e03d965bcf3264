"""Business-day keys and report months."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day key is exactly eight ASCII digits, read as yyyyMMdd.
DATEKEY_PATTERN = r"\A[0-9]{8}\z"


def datekey_to_date(key: Column) -> Column:
    """The day of a ``yyyyMMdd`` key; NULL for NULL, malformed or impossible keys."""
    return F.when(key.rlike(DATEKEY_PATTERN), F.try_to_date(key, "yyyyMMdd"))


def datekey_is_valid(key: Column) -> Column:
    """True when the key names a real calendar day; never NULL."""
    return F.coalesce(datekey_to_date(key).isNotNull(), F.lit(False))


def month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month holding ``as_of``."""
    last = calendar.monthrange(as_of.year, as_of.month)[1]
    return as_of.replace(day=1), as_of.replace(day=last)


def datekey_range(start: dt.date, end: dt.date, key: Column) -> Column:
    """Text range on the raw key that contains every valid key from start to end.

    It is a superset filter: Parquet can push it to the scan and skip row
    groups, and the exact test on the parsed day follows it.
    """
    return key.between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
