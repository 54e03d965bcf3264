"""Batch loads: the clean hit table, its incremental merge, and the snapshot tables.

Clean hits: a raw row is valid when it names a campaign and its day key is a
real ``yyyyMMdd`` date. Rows sharing a ``hit_id`` are replays of one hit and
are loaded once. Invalid rows go to a quarantine table with the reason.

Incremental loads work in slices of arrival time (one UTC day of
``loaded_at``). Each slice writes only its own partitions with ``overwrite``,
so running a slice again after a failure replaces what it wrote before, and
a commit log records finished slices so a restart resumes after the last one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacewise.functions.dates import datekey_is_valid, datekey_to_date, utc_day
from pacewise.operators.snapshot import latest_refresh, snapshot_typed
from pacewise.session import run_folder
from pacewise.sources.sinks import last_step, log_step, read_if_exists
from pacewise.sources.tables import SCHEMAS, check_schema

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("hit_id", T.LongType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("session_key", T.StringType()),
        T.StructField("hit_date", T.DateType()),
        T.StructField("hit_ts", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
REJECT_COLUMNS = ["hit_id", "group_name", "datekey", "reason"]
MISSING_CAMPAIGN, BAD_DATEKEY = "missing_campaign", "bad_datekey"


# -- row rules -----------------------------------------------------------
def reject_reason() -> Column:
    """Why a raw hit cannot be loaded, or NULL when it can."""
    return (
        F.when(F.col("group_name").isNull(), F.lit(MISSING_CAMPAIGN))
        .when(~datekey_is_valid(F.col("datekey")), F.lit(BAD_DATEKEY))
    )


def clean_hits(raw: DataFrame) -> DataFrame:
    """One row per valid hit_id, typed and renamed; replays collapse to one row.

    Deduplication shuffles on hit_id, which is spread evenly whatever the
    campaigns or days; partial aggregation drops replays before the shuffle.
    """
    valid = raw.where(F.col("group_name").isNotNull() & datekey_is_valid(F.col("datekey")))
    return _one_per_hit(valid.withColumn("hit_date", datekey_to_date(F.col("datekey"))))


def _one_per_hit(valid: DataFrame) -> DataFrame:
    """The clean rows of valid raw rows that have their ``hit_date``."""
    return valid.dropDuplicates(["hit_id"]).select(
        "hit_id",
        F.col("group_name").alias("campaign"),
        F.col("portal_session_key").alias("session_key"),
        "hit_date",
        "hit_ts",
        "loaded_at",
    )


def by_day(clean: DataFrame, *more: str) -> DataFrame:
    """Shuffle rows to writers by day (and ``more``) with the rebalance hint.

    Adaptive execution splits a day too large for one task and merges small
    days, so each day is written as a few files of bounded size even when one
    day holds a large share of all hits.
    """
    return clean.hint("rebalance", *more, "hit_date")


def rejected_hits(raw: DataFrame) -> DataFrame:
    """Every raw row that cannot be loaded, repeats kept, with its reason."""
    return raw.select("hit_id", "group_name", "datekey", reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


# -- full load -----------------------------------------------------------
def load_hit_log(raw: DataFrame, table_path: str, rejects_path: str) -> None:
    """Replace the clean hit table (partitioned by hit_date) and the quarantine."""
    check_schema(raw.schema, SCHEMAS["campaign_hits"], "campaign_hits")
    by_day(clean_hits(raw)).write.mode("overwrite").partitionBy("hit_date").parquet(table_path)
    rejected_hits(raw).write.mode("overwrite").parquet(rejects_path)


def read_clean(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean hit table written by ``load_hit_log``."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(table_path).select(*CLEAN_COLUMNS)


# -- incremental merge by arrival slice --------------------------------
# Days merged together when catching up: bounds the work lost to a stop, and what one merge reads.
CATCH_UP_DAYS = 7
SLICED_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("load_day", T.DateType())])


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def arrival_days(raw: DataFrame, after: dt.date | None = None) -> list[dt.date]:
    """The UTC days of ``loaded_at`` later than ``after``, in order: one per slice. Earlier hits are not read."""
    if after:
        raw = raw.where(F.col("loaded_at") >= F.lit(_midnight(after + dt.timedelta(days=1))))
    rows = raw.select(utc_day(F.col("loaded_at")).alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


def arrival_slices(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """The raw rows of the given arrival days with their slice (``load_day``), ``hit_date`` and reject ``reason``."""
    first, last = _midnight(min(days)), _midnight(max(days) + dt.timedelta(days=1))
    window = (F.col("loaded_at") >= F.lit(first)) & (F.col("loaded_at") < F.lit(last))
    rows = raw.where(window).withColumn("load_day", utc_day(F.col("loaded_at"))).where(F.col("load_day").isin(*days))
    return rows.withColumns({"hit_date": datekey_to_date(F.col("datekey")), "reason": reject_reason()})


def _pending(
    spark: SparkSession, raw: DataFrame, log_path: str, max_slices: int
) -> Iterator[tuple[list[dt.date], bool, DataFrame]]:
    """Arrival days after the last logged one, in groups of ``max_slices``: the days, whether they are finished, their rows.

    More hits may still arrive on the latest day, so it is a group by itself
    that is never logged: every run merges it anew until a later day exists.
    The rows of all groups are split by day in one pass, so the hit log is not
    searched again for each group, in whatever order its files hold the days.
    """
    done = last_step(spark, log_path)
    days = arrival_days(raw, dt.date.fromisoformat(done) if done else None)
    if not days:
        return
    closed, latest = days[:-1], days[-1:]
    path = run_folder(spark, "arrival_slices")
    slices = arrival_slices(raw, days)
    slices.hint("rebalance", "load_day").write.partitionBy("load_day").parquet(path)
    staged = spark.read.schema(slices.schema).parquet(path)
    for group in [closed[i : i + max_slices] for i in range(0, len(closed), max_slices)] + [latest]:
        yield group, group is not latest, staged.where(F.col("load_day").isin(*group))
    # Everything is merged: empty the folder written above.
    spark.range(0).write.mode("overwrite").parquet(path)


def merge_hit_slices(spark: SparkSession, raw: DataFrame, days: list[dt.date], table_path: str, rejects_path: str) -> None:
    """Merge the slices of ``days`` into the clean table by hit_id; known hit_ids stay as they are."""
    _merge_slices(spark, arrival_slices(raw, days), days, table_path, rejects_path)


def _merge_slices(spark: SparkSession, slices: DataFrame, days: list[dt.date], table_path: str, rejects_path: str) -> None:
    """Merge ``slices``, the rows of ``days`` as ``arrival_slices`` gives them.

    Each slice owns the ``load_day=<day>`` partitions of the hit days it touches,
    and they are replaced with dynamic partition overwrite, so re-running slices
    after a failure rewrites exactly what they wrote before. Hits already loaded
    by other slices are removed with an anti-join on (hit_date, hit_id). Only the
    folders of the touched hit days are listed and read, however long the table is.
    """
    valid = slices.where("reason is null")
    touched = ",".join(r["hit_date"].isoformat() for r in valid.select("hit_date").distinct().collect())
    # Replays share their arrival time, so all copies of a hit are in one slice.
    new = _one_per_hit(valid).withColumn("load_day", utc_day(F.col("loaded_at")))
    loaded = read_if_exists(spark, f"{table_path}/hit_date={{{touched}}}", SLICED_SCHEMA, base=table_path)
    if loaded is not None:
        others = loaded.where(~F.col("load_day").isin(*days)).selectExpr("hit_id as known_id", "hit_date as known_date")
        # Deduplication has dealt the rows by hit_id; with the date as a second key they would be shuffled again.
        new = new.join(others, F.expr("hit_id = known_id and datediff(hit_date, known_date) = 0"), "left_anti")
    (
        by_day(new.select(*CLEAN_COLUMNS, "load_day"), "load_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hit_date", "load_day")
        .parquet(table_path)
    )
    (
        slices.where("reason is not null")
        .select(*REJECT_COLUMNS, "load_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_day")
        .parquet(rejects_path)
    )


def merge_hit_log(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    rejects_path: str,
    log_path: str,
    max_slices: int = CATCH_UP_DAYS,
) -> list[dt.date]:
    """Merge every slice after the last one logged; returns the slices merged now.

    A run each night merges one slice. After a longer pause, pending slices are
    merged ``max_slices`` at a time and logged after each group is in place. The
    latest arrival day stays open and is merged again by the next run.
    """
    check_schema(raw.schema, SCHEMAS["campaign_hits"], "campaign_hits")
    merged = []
    for group, finished, rows in _pending(spark, raw, log_path, max_slices):
        _merge_slices(spark, rows, group, table_path, rejects_path)
        if finished:
            log_step(spark, log_path, *[day.isoformat() for day in group])
        merged.extend(group)
    return merged


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean hit table built by the slice merges."""
    return spark.read.schema(SLICED_SCHEMA).parquet(table_path).select(*CLEAN_COLUMNS)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The quarantine of unloadable hit rows."""
    return spark.read.parquet(rejects_path).select(*REJECT_COLUMNS)


# -- session state merge -----------------------------------------------
# Slices of the state that one job writes when catching up.
STATE_CATCH_UP_DAYS = 31
STATE_SCHEMA = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("session_key", T.StringType()),
        T.StructField("first_hit_date", T.DateType()),
        T.StructField("last_hit_date", T.DateType()),
        T.StructField("hits", T.LongType()),
    ]
)


def session_slice_state(slices: DataFrame) -> DataFrame:
    """Per slice and (campaign, session_key) of its valid hits: first and last day, distinct hits."""
    clean = clean_hits(slices).where(F.col("session_key").isNotNull()).withColumn("load_day", utc_day(F.col("loaded_at")))
    return clean.groupBy("load_day", "campaign", "session_key").agg(
        F.min("hit_date").alias("first_hit_date"), F.max("hit_date").alias("last_hit_date"), F.count(F.lit(1)).alias("hits")
    )


def merge_session_state(
    spark: SparkSession, raw: DataFrame, state_path: str, log_path: str, max_slices: int = STATE_CATCH_UP_DAYS
) -> None:
    """Bring every arrival slice after the last logged one into the session state.

    Each slice has its own partition of the state and writes nothing else, so a
    merge costs what arrived and not what is there, and a slice run again replaces
    its own rows. Replays share their arrival time, so a hit is in one slice only. Slices that
    are due together are written in one job, ``max_slices`` at most; the latest day stays open.
    """
    for group, finished, rows in _pending(spark, raw, log_path, max_slices):
        (
            session_slice_state(rows)
            .hint("rebalance", "load_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_day")
            .parquet(state_path)
        )
        if finished:
            log_step(spark, log_path, *[d.isoformat() for d in group])


def read_session_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The state of every session: earliest first day, latest last day and all hits over its slices."""
    slices = read_if_exists(spark, state_path, T.StructType(STATE_SCHEMA.fields + [T.StructField("load_day", T.DateType())]))
    if slices is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return slices.groupBy("campaign", "session_key").agg(
        F.min("first_hit_date").alias("first_hit_date"), F.max("last_hit_date").alias("last_hit_date"), F.sum("hits").alias("hits")
    )


# -- forecast snapshot -----------------------------------------------------
class SnapshotInvalid(ValueError):
    """The snapshot has rows without a campaign or a monitor name."""


def load_snapshot(snapshot: DataFrame, table_path: str) -> None:
    """Validate and write the typed snapshot table."""
    check_schema(snapshot.schema, SCHEMAS["monitor_output"], "monitor_output")
    missing = snapshot.where(F.col("campaign").isNull() | F.col("monitor_name").isNull()).limit(1).count()
    if missing:
        raise SnapshotInvalid("monitor_output has rows without campaign or monitor_name")
    snapshot_typed(snapshot).write.mode("overwrite").parquet(table_path)


def refresh_days(snapshot: DataFrame) -> list[dt.date]:
    """The UTC days of the snapshot's refreshes, in order."""
    rows = snapshot.select(utc_day(F.col("refreshed_at")).alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


def upsert_snapshot(spark: SparkSession, current_path: str | None, incoming: DataFrame, target_path: str) -> None:
    """Merge a refresh into the current-forecast table by grain.

    Per grain only the rows of the latest refresh survive, so an older
    refresh applied after a newer one changes nothing.
    """
    schema = SCHEMAS["monitor_output"]
    merged = incoming if current_path is None else spark.read.schema(schema).parquet(current_path).unionByName(incoming)
    latest_refresh(merged).write.mode("overwrite").parquet(target_path)


def merge_snapshot(spark: SparkSession, snapshot: DataFrame, table_path: str, log_path: str) -> str | None:
    """Apply each day's refresh to the last finished version of the current-forecast table, newest first.

    Each day writes a new version, and the last one is logged once all are
    applied, so a stopped run changes nothing. Refreshes applied before may come
    again. Returns the current version's path, or None while there is none.
    """
    done = last_step(spark, log_path)
    current = f"{table_path}/v={done}" if done else None
    number, version = int(done.split("-")[0]) if done else 0, None
    for day in sorted(refresh_days(snapshot), reverse=True):
        number += 1
        # Numbers order the versions; the rest keeps what a stopped run left apart.
        version = f"{number:09d}-{uuid.uuid4().hex}"
        upsert_snapshot(spark, current, snapshot.where(utc_day(F.col("refreshed_at")) == F.lit(day)), f"{table_path}/v={version}")
        current = f"{table_path}/v={version}"
    if version:
        log_step(spark, log_path, version)
    return current
