"""Live session counts and campaign totals, updated as hits arrive.

Each live count is one streaming query: the raw hit stream is normalised,
semi-joined to the monitored campaigns (a stream-static join), deduplicated
by streaming state on the key being counted, and aggregated. Deduplication
state replaces ``count_distinct``, which Structured Streaming does not
support; it keeps every (campaign, session) pair seen, so a session counts
once however late or often it comes back. No watermark is used: nothing is
dropped for lateness.

Several counts share one deduplication by tagging rows with a scope (for
example ``life`` and ``month``) and deduplicating on (campaign, scope, key).

The changed rows of each micro-batch are folded into a versioned result
table (``pacewise.streaming.tables``), which is current after every batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pacewise.functions.dates import month_bounds
from pacewise.operators import config, snapshot as snap, totals as tot
from pacewise.operators.hits import monitored_campaigns, prepare_hits
from pacewise.operators.joins import broadcast_if_small
from pacewise.session import ensure_checkpoint_dir
from pacewise.streaming.tables import last_version, read_current, upsert_batch

LIFETIME_SCHEMA = T.StructType(
    [T.StructField("campaign", T.StringType()), T.StructField("lifetime_sessions", T.LongType())]
)
MONTH_SCHEMA = T.StructType([T.StructField("campaign", T.StringType()), T.StructField("month_sessions", T.LongType())])
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("hit_date", T.DateType()),
        T.StructField("hits", T.LongType()),
        T.StructField("sessions", T.LongType()),
    ]
)


def _monitored(stream: DataFrame, snapshot: DataFrame) -> DataFrame:
    return stream.join(broadcast_if_small(monitored_campaigns(snapshot)), "campaign", "left_semi")


def live_lifetime_sessions(hits_stream: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Streaming lifetime sessions per monitored campaign."""
    h = _monitored(prepare_hits(hits_stream).select("campaign", "session_key"), snapshot)
    return (
        h.dropDuplicates(["campaign", "session_key"])
        .groupBy("campaign")
        .agg(F.count("session_key").alias("lifetime_sessions"))
    )


def live_month_sessions(hits_stream: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Streaming month sessions per monitored campaign; the month comes from the day key."""
    start, end = month_bounds(as_of)
    h = prepare_hits(hits_stream).where(F.col("hit_date").between(start, end)).select("campaign", "session_key")
    return (
        _monitored(h, snapshot)
        .dropDuplicates(["campaign", "session_key"])
        .groupBy("campaign")
        .agg(F.count("session_key").alias("month_sessions"))
    )


def live_daily_sessions(hits_stream: DataFrame) -> DataFrame:
    """Distinct hit ids and sessions per (campaign, day) through one shared deduplication."""
    h = prepare_hits(hits_stream).where(F.col("campaign").isNotNull() & F.col("hit_date").isNotNull())
    tagged = h.select(
        "campaign",
        "hit_date",
        F.explode(
            F.array(
                F.struct(F.lit("hit").alias("scope"), F.col("hit_id").cast("string").alias("key")),
                F.struct(F.lit("session").alias("scope"), F.col("session_key").alias("key")),
            )
        ).alias("t"),
    ).select("campaign", "hit_date", "t.scope", "t.key")
    return (
        tagged.dropDuplicates(["campaign", "hit_date", "scope", "key"])
        .groupBy("campaign", "hit_date")
        .agg(
            F.count(F.when(F.col("scope") == "hit", F.lit(1))).alias("hits"),
            F.count(F.when(F.col("scope") == "session", F.col("key"))).alias("sessions"),
        )
    )


def live_session_counts(hits_stream: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Lifetime and month sessions per monitored campaign through one shared deduplication."""
    start, end = month_bounds(as_of)
    h = _monitored(prepare_hits(hits_stream).select("campaign", "session_key", "hit_date"), snapshot)
    in_month = F.coalesce(F.col("hit_date").between(start, end), F.lit(False))
    scopes = F.when(in_month, F.array(F.lit("life"), F.lit("month"))).otherwise(F.array(F.lit("life")))
    tagged = h.select("campaign", "session_key", F.explode(scopes).alias("scope"))
    return (
        tagged.dropDuplicates(["campaign", "scope", "session_key"])
        .groupBy("campaign")
        .agg(
            F.count(F.when(F.col("scope") == "life", F.col("session_key"))).alias("lifetime_sessions"),
            F.count(F.when(F.col("scope") == "month", F.col("session_key"))).alias("month_count"),
            F.max(F.col("scope") == "month").alias("has_month_hit"),
        )
        .select(
            "campaign",
            "lifetime_sessions",
            F.when(F.col("has_month_hit"), F.col("month_count")).alias("month_sessions"),
        )
    )


def run_live(
    counts: DataFrame,
    keys: list[str],
    table_root: str,
    checkpoint: str,
    after_batch=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table_root`` current with the changed rows of every micro-batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table_root, keys, before_commit=after_batch)

    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class LiveTotals:
    """Campaign totals recomputed after every micro-batch from live session counts.

    The forecast snapshot and configuration tables are read whole. Their part
    of the monitoring rows does not change during the stream, so it is built
    and checkpointed once; each micro-batch only keeps the campaigns that have
    hits so far (a campaign becomes active with its first hit) and pairs them
    with the current counts.
    """

    def __init__(self, snapshot, custom_targets, excluded, totals_root: str):
        self.snapshot = snapshot
        self.custom_targets = custom_targets
        self.excluded = excluded
        self.totals_root = totals_root
        self._base = None

    def base(self) -> DataFrame:
        """Monitoring rows of every monitored campaign, as if all were active."""
        if self._base is None:
            ensure_checkpoint_dir(self.snapshot.sparkSession)
            rows = snap.monitoring_table(
                self.snapshot,
                monitored_campaigns(self.snapshot),
                config.custom_targets_current(self.custom_targets),
                self.excluded,
            )
            self._base = rows.checkpoint(eager=True)
        return self._base

    def totals_from(self, counts: DataFrame) -> DataFrame:
        """Campaign totals for the current counts."""
        rows = self.base().join(counts.select("campaign"), "campaign", "left_semi")
        return tot.campaign_totals(rows, counts)

    def __call__(self, counts_version: DataFrame, batch_id: int) -> None:
        path = f"{self.totals_root}/versions/v={batch_id}"
        self.totals_from(counts_version).write.mode("overwrite").parquet(path)


def read_live(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """A live result table as of its last committed micro-batch."""
    return read_current(spark, table_root, schema)


def read_live_totals(spark: SparkSession, counts_root: str, totals_root: str) -> DataFrame:
    """Totals of the last committed micro-batch."""
    v = last_version(spark, counts_root)
    schema = T.StructType(
        [
            T.StructField("campaign", T.StringType()),
            T.StructField("contracted_total", T.DoubleType()),
            T.StructField("contract_pct", T.DoubleType()),
            T.StructField("month_sessions", T.LongType()),
            T.StructField("monthly_target", T.DoubleType()),
            T.StructField("mtd_pct", T.DoubleType()),
        ]
    )
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{totals_root}/versions/v={v}")
