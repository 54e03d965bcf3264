"""Forecasts of a campaign's streams against their own monthly targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.numeric import half_up, nan_to_null
from pacewise.operators.snapshot import MONITOR_10H, exclude_campaigns, monitor_slice


def stream_pacing(snapshot: DataFrame, active: DataFrame, excluded: DataFrame) -> DataFrame:
    """Each stream's latest 10-hour forecast, how far it is from the stream's target, and the sum of that per campaign."""
    streams = monitor_slice(snapshot, MONITOR_10H).where("stream_name is not null and rate_level_projection = false")
    rows = exclude_campaigns(streams, excluded).join(active.select("campaign").distinct(), "campaign", "left_semi")
    latest = F.max("refreshed_at").over(Window.partitionBy("campaign", "stream_name"))
    current = (
        rows.withColumn("latest", latest)
        .where("refreshed_at = latest")
        .select(
            "campaign",
            "stream_name",
            F.col("rate_classification").alias("status"),
            F.col("delivery_target").alias("monthly_target"),
            F.col("delivered_engagements").alias("mtd_engagements"),
            F.col("projected_engagements").alias("month_projection"),
        )
        .distinct()
    )
    gaps = current.withColumn("gap", nan_to_null(F.col("month_projection") - F.col("monthly_target")))
    return gaps.withColumn("streams_gap", half_up(F.sum("gap").over(Window.partitionBy("campaign")), 2))
