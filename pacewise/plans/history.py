"""Past report runs: their reports as they stood then, and what came of them.

A past run read the forecast snapshot of its time, and whatever had arrived later
in any table did not exist yet. ``PastReports`` computes all asked runs together: every
table carries the run in ``run_at``, and the hits are read once for all of them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacewise.functions.dates import utc_day
from pacewise.functions.thresholds import threshold_columns
from pacewise.operators import hits as hit_ops
from pacewise.operators.joins import broadcast_if_small
from pacewise.plans.loads import CLEAN_COLUMNS, CLEAN_SCHEMA, clean_hits
from pacewise.plans.report import GUIDE_COLUMNS, PacingReport
from pacewise.sources.sinks import last_step, log_step, rows_by_run, run_stamp, write_runs
from pacewise.sources.tables import Tables


def past_runs(history: DataFrame) -> list[dt.datetime]:
    """The times of the past report runs, in order."""
    rows = history.select("run_at").distinct().orderBy("run_at").collect()
    return [r["run_at"].astimezone(dt.timezone.utc) for r in rows]


class PastTables:
    """The input tables as each of several past runs found them, one copy of a row for each run that saw it."""

    def __init__(self, tables: Tables, runs: list[dt.datetime]):
        self.spark = tables.spark
        self.runs = runs
        self.hits, self.presets, self.labels = tables.hits, tables.presets, tables.labels
        self.snapshot = tables.history.where(F.col("run_at").isin(runs))
        self.custom_targets = self._seen(tables.custom_targets, "set_at")
        self.excluded = self._seen(tables.excluded, "excluded_at")
        self.maxed_out = self._seen(tables.maxed_out, "listed_at")
        self.notes = self._seen(tables.notes, "noted_at")

    def _seen(self, rows: DataFrame, time: str) -> DataFrame:
        runs = F.array(*map(F.lit, self.runs))
        return rows.withColumn("run_at", F.explode(F.filter(runs, lambda r: r >= F.col(time))))

    def small(self, name: str) -> None:
        """Sizes grow with the runs, so each join measures its own side."""

    def read(self, *names: str) -> None:
        """All tables are opened already."""


class PastReports(PacingReport):
    """The outputs of several past runs at once; all have the column ``run_at``."""

    keys = ("run_at", "campaign")

    def __init__(self, tables: Tables, runs: list[dt.datetime]):
        super().__init__(PastTables(tables, runs), runs[-1].date())

    @cached_property
    def counts(self) -> DataFrame:
        """Lifetime and month sessions per run and monitored campaign, from one scan of the hits."""
        return self._keep(hit_ops.rollup_by_run(self.hits, self.t.snapshot, self.t.runs))

    def pacing(self) -> DataFrame:
        """The distinct throttle proposals of each run."""
        return self.proposals_10h.select(
            "run_at", "campaign", "threshold", "threshold_kind", "projected_pct", "mtd_pct", F.col("final_proposal").alias("proposed_threshold")
        ).distinct()

    @cached_property
    def quick_guide(self) -> DataFrame:
        """The guide's columns after the run."""
        return self.guide_detail.select("run_at", *GUIDE_COLUMNS)


PACING_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("threshold_kind", T.StringType()),
        T.StructField("projected_pct", T.DoubleType()),
        T.StructField("mtd_pct", T.DoubleType()),
        T.StructField("proposed_threshold", T.DoubleType()),
    ]
)


# -- the nightly job -----------------------------------------------------------
NIGHT_HITS_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("run_at", T.TimestampType())])


def run_nights(tables: Tables, out: str, nights: int | None = None) -> list[dt.datetime]:
    """Do the nightly runs not finished yet, ``nights`` of them at most; returns their times.

    A run adds the hits that arrived since the run before to the clean hit table, and then
    writes campaign totals and quick guide as they stood. Runs still open are done together. A run
    is logged once all is in place; each step replaces what a stopped attempt left of these runs.
    """
    spark, runs = tables.spark, past_runs(tables.history)
    done = last_step(spark, f"{out}/log")
    finished = [r for r in runs if done and run_stamp(r) <= done]
    todo = [r for r in runs if r not in finished][:nights]
    if not todo:
        return todo
    loaded = F.col("loaded_at")
    raw = tables.hits.where(loaded <= F.lit(todo[-1]))
    if finished:
        raw = raw.where(loaded > F.lit(finished[-1]))
    times = F.array(*map(F.lit, todo))
    new = clean_hits(raw).withColumn("run_at", F.get(F.filter(times, lambda r: r >= loaded), 0))
    write_runs(new, todo, f"{out}/hits", "hit_date")
    reports = PastReports(tables, todo)
    write_runs(reports.totals, todo, f"{out}/campaign_totals")
    write_runs(reports.quick_guide, todo, f"{out}/quick_guide")
    log_step(spark, f"{out}/log", *map(run_stamp, todo))
    return todo


def read_night_hits(spark: SparkSession, out: str) -> DataFrame:
    """The clean hit table of the nightly job."""
    return spark.read.schema(T.StructType(NIGHT_HITS_SCHEMA.fields + [T.StructField("is_row", T.BooleanType())])).parquet(f"{out}/hits").where("is_row").select(*CLEAN_COLUMNS)


def night_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per run: hits added, hits in the table afterwards, and rows written for the two outputs."""
    counts = rows_by_run(spark, f"{out}/hits", "new_hits")
    for name, column in (("campaign_totals", "totals_rows"), ("quick_guide", "guide_rows")):
        counts = counts.join(rows_by_run(spark, f"{out}/{name}", column), "run_at")
    # One row per run.
    total = F.sum("new_hits").over(Window.orderBy("run_at"))
    return counts.select("run_at", "new_hits", total.alias("total_hits"), "totals_rows", "guide_rows")


# -- what came of past runs ------------------------------------------------
def throttle_changes(history: DataFrame) -> DataFrame:
    """Runs at which a campaign's throttle differs from that of its latest earlier run with a clear one.

    A run's throttle is clear when all rows of the campaign give the same one.
    """
    texts = history.select("run_at", "campaign", "datediffs").distinct()
    threshold = threshold_columns(F.col("datediffs"))["threshold"]
    clear = (
        texts.select("run_at", "campaign", threshold.alias("threshold"))
        .groupBy("campaign", "run_at")
        .agg(F.min("threshold").alias("threshold"), F.max("threshold").alias("highest"), F.count(F.when(F.col("threshold").isNull(), 1)).alias("unknown"))
        .where("unknown = 0 and threshold = highest")
    )
    before = F.lag("threshold").over(Window.partitionBy("campaign").orderBy("run_at"))
    return clear.withColumn("old_threshold", before).where("old_threshold <> threshold").select(
        "campaign", "run_at", "old_threshold", F.col("threshold").alias("new_threshold")
    )


def throttle_effect(hits: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct sessions in the week before each throttle change and in the week from its day on.

    The later week is NULL while it isn't over at ``as_of``. Changes are spread
    over their fourteen days first, so sessions are joined by campaign and day.
    """
    changes = throttle_changes(history).withColumn("day", utc_day(F.col("run_at")))
    days = changes.select(
        "campaign", "run_at", "day", F.explode(F.sequence(F.date_sub("day", 7), F.date_add("day", 6))).alias("hit_date")
    ).select("campaign", "run_at", "hit_date", (F.col("hit_date") >= F.col("day")).alias("after"))
    daily = hits.where("hit_date is not null and session_key is not null").select("campaign", "hit_date", "session_key")
    seen = daily.join(broadcast_if_small(days), ["campaign", "hit_date"]).select("campaign", "run_at", "after", "session_key").distinct()
    counts = seen.groupBy("campaign", "run_at").agg(F.count(F.when(~F.col("after"), 1)).alias("before"), F.count(F.when(F.col("after"), 1)).alias("since"))
    return changes.join(counts, ["campaign", "run_at"], "left").select(
        "campaign", "run_at", "old_threshold", "new_threshold",
        F.coalesce("before", F.lit(0)).alias("sessions_before"),
        F.when(F.date_add("day", 6) <= F.lit(as_of), F.coalesce("since", F.lit(0))).alias("sessions_after"),
    )


def forecast_accuracy(hits: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean error of each monitor's campaign-level forecasts, per run, for months that ended before ``as_of``.

    The error is measured against what the month finally delivered, late hits included.
    """
    projected, month = F.col("projected_engagements"), F.trunc(utc_day(F.col("run_at")), "month")
    forecasts = (
        history.where("stream_name is null and not stream_level_projection and not rate_level_projection")
        .where(projected.isNotNull() & ~F.isnan(projected) & (F.last_day(month) < F.lit(as_of)))
        .select("run_at", "monitor_name", "campaign", "projected_engagements", month.alias("month"))
        .distinct()
    )
    actual = hit_ops.monthly_sessions_history(hits, forecasts).where("month_sessions > 0")
    error = (projected - F.col("month_sessions")) / F.col("month_sessions") * 100
    return forecasts.join(actual, ["campaign", "month"]).groupBy("run_at", "monitor_name").agg(
        F.count_distinct("campaign").alias("campaigns"), F.mean(error).alias("mean_error_pct"), F.mean(F.abs(error)).alias("mean_abs_error_pct")
    )
