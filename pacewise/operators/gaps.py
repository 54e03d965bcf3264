"""Business days on which a campaign delivered nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewise.operators.hits import monitored_campaigns
from pacewise.operators.joins import broadcast_if_small, semi_join_small

# Hours of a weekday that the calendar says nothing about; weekend days then have none.
WEEKDAY_HOURS = 10.0


def with_business_hours(days: DataFrame, markets: DataFrame, calendar: DataFrame) -> DataFrame:
    """``days`` (``campaign``, ``day``, ...) with the ``business_hours`` of the campaign's market on that day.

    Days without an entry, and campaigns without a market, follow the working
    week. Of entries that disagree the longest day counts.
    """
    hours = calendar.where("business_hours is not null").groupBy("market", "day").agg(F.max("business_hours").alias("stated"))
    known = days.join(broadcast_if_small(markets.where("market is not null")), "campaign", "left").join(broadcast_if_small(hours), ["market", "day"], "left")
    usual = F.when(F.weekday("day") < 5, F.lit(WEEKDAY_HOURS)).otherwise(F.lit(0.0))
    return known.select(*days.columns, F.coalesce("stated", usual).alias("business_hours"))


def delivery_gaps(hits: DataFrame, snapshot: DataFrame, markets: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Silences between a campaign's days with hits that hold a business day, up to ``as_of``.

    ``next_hit_date`` is NULL while the silence goes on; ``longest_before`` is the
    greatest number of business days that an earlier silence of the campaign missed.
    """
    dated = hits.where(F.col("hit_date") <= F.lit(as_of)).select("campaign", F.col("hit_date").alias("last_hit_date"))
    # One row per campaign and day from here on.
    active = semi_join_small(dated, monitored_campaigns(snapshot), "campaign").distinct()
    order = Window.partitionBy("campaign").orderBy("last_hit_date")
    silences = active.withColumn("next_hit_date", F.lead("last_hit_date").over(order))
    first, last = F.date_add("last_hit_date", 1), F.coalesce(F.date_sub("next_hit_date", 1), F.lit(as_of))
    quiet = silences.where(first <= last).select("campaign", "last_hit_date", "next_hit_date", F.explode(F.sequence(first, last)).alias("day"))
    missed = (
        with_business_hours(quiet, markets, calendar).where("business_hours > 0")
        .groupBy("campaign", "last_hit_date", "next_hit_date").agg(F.count(F.lit(1)).alias("missed_days"))
    )
    earlier = F.max("missed_days").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return missed.withColumn("longest_before", F.coalesce(earlier, F.lit(0)))
