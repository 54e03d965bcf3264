"""Alerts at the moment a campaign reaches its monthly target.

A target is reached when enough distinct sessions have arrived, so the time of
an alert is an order statistic: the arrival of the k-th session. A table keeps
the first arrival of each session. Each micro-batch looks its sessions up there
in one join and adds only news: a session seen for the first time, or one whose
first arrival turns out to be earlier. After each micro-batch the
k-th arrival is found in the campaigns that changed by narrowing down hours, seconds and
then exact times, so no task ranks a whole campaign. How hits are cut into
micro-batches, and in what order they come, changes no alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pacewise.functions.dates import month_bounds
from pacewise.functions.numeric import percent
from pacewise.functions.text import is_control
from pacewise.operators.hits import monitored_campaigns, prepare_hits
from pacewise.operators.joins import broadcast_if_small, measure, within_bounds
from pacewise.sources.sinks import read_if_exists
from pacewise.streaming.tables import upsert_batch

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("monthly_target", T.DoubleType()),
        T.StructField("reached_at", T.TimestampType()),
    ]
)
_SESSION = ["campaign", "session_key"]
_CHANGES = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("session_key", T.StringType()),
        T.StructField("arrived", T.LongType()),
        T.StructField("replaced", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
# Microseconds of the steps in which an arrival time is narrowed down.
STEPS = (3_600_000_000, 1_000_000, 1)


def sessions_needed(target: F.Column) -> F.Column:
    """The smallest number of sessions whose completion of ``target`` shows as 100% or more; NULL if none does."""
    near = F.floor(target * 0.99995)
    return F.get(F.filter(F.transform(F.array(*map(F.lit, range(-1, 4))), lambda i: near + i), lambda k: (k > 0) & (percent(k, target) >= 100)), 0)


def open_targets(rows: DataFrame) -> DataFrame:
    """``(campaign, monthly_target, needed)`` of the monitoring rows' distinct targets; control campaigns are never stopped."""
    targets = rows.where(~is_control(F.col("campaign"))).select("campaign", "monthly_target").distinct()
    return targets.withColumn("needed", sessions_needed(F.col("monthly_target"))).where("needed is not null")


def kth_arrivals(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(campaign, monthly_target, reached_at)``: when the ``needed``-th session of each row of ``wanted`` arrived.

    ``counts`` has ``campaign``, ``arrived`` (microseconds) and ``n``. Rows not reached yet are left out.
    """
    # No step has more rows than ``wanted``, so one size check serves them all.
    small = within_bounds(*measure(wanted))
    left = wanted.withColumns({"start": F.lit(None).cast("bigint"), "before": F.lit(0).cast("bigint")})
    for i, step in enumerate(STEPS):
        found = counts.withColumn("slot", F.expr(f"arrived div {step}")).join(broadcast_if_small(left, small=small), "campaign")
        if i:
            found = found.where(f"arrived div {STEPS[i - 1]} = start")
        sums = found.groupBy("campaign", "monthly_target", "needed", "before", "slot").agg(F.sum("n").alias("n"))
        # At most as many rows as the hours of the data, the seconds of an hour or the arrival times in a second.
        until = F.col("before") + F.sum("n").over(Window.partitionBy("campaign", "monthly_target").orderBy("slot"))
        reached = sums.withColumn("until", until).where("until >= needed and until - n < needed")
        left = reached.select("campaign", "monthly_target", "needed", F.col("slot").alias("start"), F.expr("until - n").alias("before"))
    return left.select("campaign", "monthly_target", F.timestamp_micros("start").alias("reached_at"))


def month_arrivals(hits_stream: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Streaming ``(campaign, session_key, arrived)`` of the month's hits of monitored campaigns."""
    start, end = month_bounds(as_of)
    hits = prepare_hits(hits_stream).where(F.col("hit_date").between(start, end) & F.col("session_key").isNotNull())
    month = hits.select(*_SESSION, F.unix_micros("loaded_at").alias("arrived"))
    return month.join(broadcast_if_small(monitored_campaigns(snapshot)), "campaign", "left_semi")


def first_arrival_changes(firsts: DataFrame, known: DataFrame | None) -> DataFrame:
    """The rows of ``firsts`` that are news to ``known``, each with the arrival that it replaces (NULL for a new session).

    ``firsts`` has one row per session. ``known`` holds earlier changes; a session's smallest ``arrived`` counts.
    """
    if known is None:
        return firsts.withColumn("replaced", F.lit(None).cast("bigint"))
    # A small micro-batch is broadcast, so the known sessions are read and not shuffled.
    met = known.join(broadcast_if_small(firsts.select(*_SESSION)), _SESSION, "left_semi")
    before = met.groupBy(*_SESSION).agg(F.min("arrived").alias("replaced"))
    return firsts.join(before, _SESSION, "left").where("replaced is null or arrived < replaced")


def run_alerts(arrivals: DataFrame, targets: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of alerts under ``root`` current with every micro-batch.

    A micro-batch delivered again after a failure replaces its own changes, and the alerts follow from all changes.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{root}/arrivals"
        earlier = read_if_exists(spark, path, _CHANGES)
        firsts = batch.groupBy(*_SESSION).agg(F.min("arrived").alias("arrived")).persist()
        changes = first_arrival_changes(firsts, earlier if earlier is None else earlier.where(F.col("batch_id") < batch_id))
        changes.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        firsts.unpersist()
        kept = spark.read.schema(_CHANGES).parquet(path).where(F.col("batch_id") <= batch_id)
        gone = kept.where("replaced is not null").select("campaign", F.col("replaced").alias("arrived"), F.lit(-1).alias("n"))
        counts = kept.select("campaign", "arrived", F.lit(1).alias("n")).union(gone)
        changed = kept.where(F.col("batch_id") == batch_id).select("campaign").distinct()
        reached = kth_arrivals(counts, targets.join(changed, "campaign", "left_semi"))
        upsert_batch(reached, batch_id, f"{root}/alerts", ["campaign", "monthly_target"])

    writer = arrivals.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
