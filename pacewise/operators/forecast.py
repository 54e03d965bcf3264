"""Month-end delivery forecasts recomputed from the hit log.

The snapshot's monitors are computed upstream; these operators rebuild the
two reported ones from the hits so their numbers can be checked or refreshed
between snapshots.

A month's delivery is its distinct sessions, so it grows by *arrivals*:
sessions seen for the first time in the calendar month. Both monitors
measure the arrival rate over the trailing five weeks (35 days ending on
``as_of``) and project it over what is left of the month:

* ``7d, 5w avg``: arrivals per day over all seven days of the week,
  projected over the remaining calendar days;
* ``10 bizhr, 5w avg``: all arrivals, also those of nights and weekends,
  spread over the window's business hours and projected over the remaining
  ones. These are the hours of the campaign's market, or ten on each weekday.

projection = month-to-date sessions + rate x remaining units. The ratio to
the campaign's current delivery target classifies the pace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.functions.dates import datekey_range, month_bounds
from pacewise.functions.numeric import nan_to_null, safe_divide
from pacewise.operators.gaps import with_business_hours
from pacewise.operators.hits import monitored_campaigns
from pacewise.operators.joins import semi_join_small
from pacewise.operators.snapshot import MONITOR_10H, MONITOR_7D

LOOKBACK_DAYS = 35
BUSINESS_HOURS = 10  # per business day
BUSINESS_DAYS = range(0, 5)  # Monday to Friday
ON_PACE_BAND = (0.95, 1.05)


def _weekdays(first: dt.date, last: dt.date) -> int:
    days = (last - first).days + 1
    return sum(1 for i in range(max(days, 0)) if (first + dt.timedelta(days=i)).weekday() in BUSINESS_DAYS)


def arrivals(hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """First sighting of each session in each calendar month, per monitored campaign."""
    dated = hits.where(F.col("hit_date").isNotNull() & F.col("session_key").isNotNull())
    monitored = semi_join_small(
        dated.select("campaign", "session_key", "hit_date"), monitored_campaigns(snapshot), "campaign"
    )
    return monitored.groupBy("campaign", F.trunc("hit_date", "month").alias("month"), "session_key").agg(
        F.min("hit_date").alias("first_day")
    )


def _latest(snapshot: DataFrame, column: str) -> DataFrame:
    """The campaign-level value of ``column`` in each monitor's latest refresh."""
    latest = snapshot.where(F.col("stream_name").isNull()).groupBy("campaign", "monitor_name").agg(
        F.max(F.struct("refreshed_at", column)).alias("m")
    )
    return latest.select("campaign", "monitor_name", F.col(f"m.{column}").alias(column))


def _units(monitor: str, as_of: dt.date) -> tuple[str, int, int]:
    """What the monitor's rate is per, and how many of these the window and the rest of the month have."""
    window_start, (_, month_end) = as_of - dt.timedelta(days=LOOKBACK_DAYS - 1), month_bounds(as_of)
    if monitor == MONITOR_10H:
        rest = _weekdays(as_of + dt.timedelta(days=1), month_end)
        return "business hour", _weekdays(window_start, as_of) * BUSINESS_HOURS, rest * BUSINESS_HOURS
    if monitor == MONITOR_7D:
        return "day", LOOKBACK_DAYS, (month_end - as_of).days
    raise ValueError(f"no forecast rule for monitor {monitor!r}")


def business_hours(snapshot: DataFrame, markets: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """``(campaign, window_hours, rest_hours)``: business hours of the trailing window and of the rest of the month."""
    first, last = as_of - dt.timedelta(days=LOOKBACK_DAYS - 1), month_bounds(as_of)[1]
    days = monitored_campaigns(snapshot).select("campaign", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    past = F.col("day") <= F.lit(as_of)
    return with_business_hours(days, markets, calendar).groupBy("campaign").agg(
        F.sum(F.when(past, F.col("business_hours")).otherwise(0.0)).alias("window_hours"),
        F.sum(F.when(past, 0.0).otherwise(F.col("business_hours"))).alias("rest_hours"),
    )


def monitor_forecast(
    hits: DataFrame, snapshot: DataFrame, as_of: dt.date, *monitors: str, hours: DataFrame | None = None
) -> DataFrame:
    """Recomputed month-end projection per campaign and monitor of the snapshot, for ``monitors``.

    ``hours`` is the output of ``business_hours``; without it every weekday has ten.
    """
    window_start, (month_start, _) = as_of - dt.timedelta(days=LOOKBACK_DAYS - 1), month_bounds(as_of)
    units = {m: _units(m, as_of) for m in monitors}

    def of_monitor(i: int) -> F.Column:
        return F.coalesce(*[F.when(F.col("monitor_name") == m, F.lit(u[i])) for m, u in units.items()])

    # Arrivals are first sightings in a month, so whole months are needed, and none before the window's first.
    first = window_start.replace(day=1)
    recent = hits.where(datekey_range(first, as_of, F.col("datekey")) & F.col("hit_date").between(first, as_of))
    in_window = F.col("first_day").between(window_start, as_of)
    in_mtd = (F.col("month") == F.lit(month_start)) & (F.col("first_day") <= F.lit(as_of))
    metrics = arrivals(recent, snapshot).groupBy("campaign").agg(
        F.count(F.when(in_mtd, 1)).alias("mtd_sessions"),
        F.count(F.when(in_window, 1)).alias("window_arrivals"),
    )
    reported = snapshot.where(F.col("monitor_name").isin(*monitors))
    if hours is None:
        hours = reported.select("campaign", *[F.lit(None).cast("double").alias(c) for c in ("window_hours", "rest_hours")]).distinct()
    by_hour = F.col("monitor_name") == MONITOR_10H
    window_units = F.coalesce(F.when(by_hour, F.col("window_hours")), of_monitor(1).cast("double"))
    rest_units = F.coalesce(F.when(by_hour, F.col("rest_hours")), of_monitor(2).cast("double"))
    out = (
        reported.select("campaign", "monitor_name").distinct()
        .join(metrics, "campaign", "left")
        .join(_latest(reported, "delivery_target"), ["campaign", "monitor_name"], "left")
        .join(hours, "campaign", "left")
        .select(
            "campaign",
            "monitor_name",
            F.coalesce(F.col("mtd_sessions"), F.lit(0)).alias("mtd_sessions"),
            safe_divide(F.coalesce(F.col("window_arrivals"), F.lit(0)), window_units).alias("rate"),
            of_monitor(0).alias("rate_unit"),
            rest_units.alias("remaining_units"),
            "delivery_target",
        )
        .withColumn("projected_engagements", F.col("mtd_sessions") + F.col("rate") * F.col("remaining_units"))
        .withColumn(
            "projected_over_under_budget",
            nan_to_null(safe_divide(F.col("projected_engagements"), F.col("delivery_target"))),
        )
    )
    low, high = ON_PACE_BAND
    ratio = F.col("projected_over_under_budget")
    return out.withColumn(
        "rate_classification",
        F.when(ratio < low, "Under Pacing").when(ratio > high, "Over Pacing").when(ratio.isNotNull(), "On Pace"),
    )


def forecast_drift(
    hits: DataFrame, snapshot: DataFrame, as_of: dt.date, monitors=(MONITOR_10H, MONITOR_7D), hours: DataFrame | None = None
) -> DataFrame:
    """Stored against recomputed month-end projection per campaign and monitor.

    drift_pct = (recomputed - stored) / stored x 100, rounded to 2 places;
    NULL without a stored projection or when it is 0.
    """
    recomputed = monitor_forecast(hits, snapshot, as_of, *monitors, hours=hours).withColumnRenamed("projected_engagements", "recomputed_projection")
    stored = _latest(snapshot, "projected_engagements").withColumnRenamed("projected_engagements", "stored_projection")
    out = recomputed.join(stored, ["campaign", "monitor_name"], "left")
    drift = safe_divide(F.col("recomputed_projection") - F.col("stored_projection"), F.col("stored_projection"))
    return out.select(
        "campaign",
        "monitor_name",
        "stored_projection",
        "recomputed_projection",
        F.round(nan_to_null(drift * F.lit(100.0)), 2).alias("drift_pct"),
    )
