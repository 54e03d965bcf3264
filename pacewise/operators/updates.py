"""What changed on each campaign from one report run to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.numeric import nan_to_null
from pacewise.functions.thresholds import threshold_columns

ASSIGNED, UNASSIGNED = "assignment", "unassignment"


def _comings_and_goings(rows: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Runs at which a campaign appears after being absent, or is gone after being there."""
    times = F.array(*map(F.lit, runs))
    there = rows.select("campaign", "run_at").distinct().withColumn("n", F.array_position(times, F.col("run_at")))
    order = Window.partitionBy("campaign").orderBy("n")
    there = there.withColumns({"before": F.coalesce(F.lag("n").over(order), F.lit(0)), "after": F.coalesce(F.lead("n").over(order), F.lit(0))})
    n = F.col("n")
    came = F.when((n > 1) & (F.col("before") != n - 1), F.struct(F.col("run_at").alias("run_at"), F.lit(ASSIGNED).alias("update_type")))
    went = F.when((n < len(runs)) & (F.col("after") != n + 1), F.struct(F.get(times, n.cast("int")).alias("run_at"), F.lit(UNASSIGNED).alias("update_type")))
    found = there.select("campaign", F.explode(F.array_compact(F.array(came, went))).alias("u"))
    none = F.lit(None).cast("double")
    return found.select("campaign", "u.run_at", "u.update_type", none.alias("old_value"), none.alias("new_value"))


def _value_changes(rows: DataFrame) -> DataFrame:
    """Runs at which a campaign's throttle, target or contract differs from the last clear value before.

    A value is clear when the campaign-level rows of the run agree on it; missing values don't count.
    """
    threshold = threshold_columns(F.col("datediffs"))["threshold"].cast("double")
    values = {"pacing change": threshold, "target change": nan_to_null(F.col("delivery_target")), "contract change": nan_to_null(F.col("total_engagements"))}
    kinds = F.array(*[F.struct(F.lit(k).alias("update_type"), v.alias("value")) for k, v in values.items()])
    level = rows.where("stream_name is null").select("campaign", "run_at", F.inline(kinds)).where("value is not null")
    clear = (
        level.groupBy("campaign", "run_at", "update_type")
        .agg(F.min("value").alias("new_value"), F.max("value").alias("highest"))
        .where("new_value = highest")
    )
    before = F.lag("new_value").over(Window.partitionBy("campaign", "update_type").orderBy("run_at"))
    return clear.withColumn("old_value", before).where("old_value <> new_value").select("campaign", "run_at", "update_type", "old_value", "new_value")


def campaign_updates(rows: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Every update of every campaign; ``rows`` are the forecasts of all ``runs``, told apart by ``run_at``.

    ``is_latest`` marks the updates of the last run at which the campaign had any.
    """
    if not runs:
        return _value_changes(rows).withColumn("is_latest", F.lit(True))
    updates = _comings_and_goings(rows, runs).unionByName(_value_changes(rows))
    latest = F.max("run_at").over(Window.partitionBy("campaign"))
    return updates.withColumn("is_latest", F.col("run_at") == latest)
