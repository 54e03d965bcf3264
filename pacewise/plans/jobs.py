"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job reads the tables it needs from ``root`` (``<table>.parquet``
datasets, see ``pacewise.sources.tables``), runs one pacing query and
returns its result as a DataFrame. Jobs that write (loads, merges, streams,
the report run) write under a fresh folder in the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.

The report date ``as_of`` defaults to the day of the snapshot's latest
refresh: a report describes the month its forecasts were made in. Jobs that
depend on it take another date; the main report jobs also take a category or a
preset of categories, of which the preset wins.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.functions.dates import month_bounds, utc_day
from pacewise.functions.thresholds import with_threshold
from pacewise.operators import audience, config, forecast, gaps, geo, geo_audit, hits as hit_ops, snapshot as snap, streams, totals as tot, updates
from pacewise.plans import history, loads
from pacewise.plans.report import PacingReport, order_guide, order_rows
from pacewise.session import run_folder, shared_dir
from pacewise.sources.sinks import (
    GEO_STAMP,
    REPORT_STAMP,
    dataset_path,
    read_dataset,
    read_if_exists,
    read_runs,
    row_counts,
    write_dataset,
    write_runs,
)
from pacewise.sources.tables import CATALOG, Tables, read_table, stream_table
from pacewise.streaming import alerts, ingest, live, tables as live_tables

# Standing filters used by the filtered report jobs: one analyst's preset of
# categories and a single-category review.
DEFAULT_PRESET = "cm"
DEFAULT_CATEGORY = "Oncology"
# Hits arriving more than this long after they happened count as late.
LATENESS_HOURS = 24.0
# Five whole weeks, over which a campaign's recent pace is taken.
PACE_DAYS = 35
# Months before the report month that totals are recomputed for.
BACKFILL_MONTHS = 5
# Length of the head of the totals sheet.
TOP_K = 20
# The daily report run is stamped with the report date at this UTC time.
REPORT_RUN_TIME = dt.time(6, 0)


def report_as_of(snapshot: DataFrame) -> dt.date:
    """Day of the latest snapshot refresh; today (UTC) for an empty snapshot, which has nothing to report."""
    day = snapshot.agg(F.max(utc_day(F.col("refreshed_at"))).alias("d")).first()["d"]
    return day or dt.datetime.now(dt.timezone.utc).date()


def _written(spark: SparkSession, path: str | None, schema) -> DataFrame:
    """What a job wrote at ``path``; empty when it had nothing to write."""
    found = read_if_exists(spark, path, schema) if path else None
    return found if found is not None else spark.createDataFrame([], schema)


def _report(spark: SparkSession, root: str, as_of: dt.date | None, **kw) -> PacingReport:
    t = Tables(spark, root)
    return PacingReport(t, as_of or report_as_of(t.snapshot), **kw)


# -- loads ---------------------------------------------------------------
def hit_log_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the raw hit log into the clean, hit_date-partitioned table; returns the table."""
    out = out or run_folder(spark, "hit_log_load")
    loads.load_hit_log(Tables(spark, root).hits, f"{out}/hits", f"{out}/rejects")
    return loads.read_clean(spark, f"{out}/hits")


def hit_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine of unloadable hit rows; returns it."""
    out = run_folder(spark, "hit_log_rejects")
    write_dataset(loads.rejected_hits(Tables(spark, root).hits), f"{out}/rejects")
    return read_dataset(spark, f"{out}/rejects")


def hit_log_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the hit log slice by slice (one arrival day each) into the clean table."""
    out = out or run_folder(spark, "hit_log_merge")
    loads.merge_hit_log(spark, Tables(spark, root).hits, f"{out}/hits", f"{out}/rejects", f"{out}/log")
    return _written(spark, f"{out}/hits", loads.SLICED_SCHEMA).select(*loads.CLEAN_COLUMNS)


def session_state_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain the per-session state table slice by slice; returns the final state."""
    out = out or run_folder(spark, "session_state_merge")
    loads.merge_session_state(spark, Tables(spark, root).hits, f"{out}/state", f"{out}/log")
    return loads.read_session_state(spark, f"{out}/state")


def snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate and write the typed forecast snapshot; returns it."""
    out = run_folder(spark, "snapshot_load")
    loads.load_snapshot(Tables(spark, root).snapshot, f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


def snapshot_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply each day's refresh to the current-forecast table, newest first; returns the table.

    Applying older refreshes after newer ones shows that they never replace
    a newer row. Forecasts that the table in ``out`` has from earlier runs stay
    until a newer refresh replaces them.
    """
    out = out or run_folder(spark, "snapshot_upsert")
    snapshot = Tables(spark, root).snapshot
    current = loads.merge_snapshot(spark, snapshot, f"{out}/current", f"{out}/log")
    return _written(spark, current, snapshot.schema)


# -- configuration ---------------------------------------------------------
def custom_targets_current(spark: SparkSession, root: str) -> DataFrame:
    """The monthly-target override in force per campaign: latest non-NULL setting, ties to the largest."""
    return config.custom_targets_current(Tables(spark, root).custom_targets)


def analyst_notes_current(spark: SparkSession, root: str) -> DataFrame:
    """The analyst note shown per campaign: latest non-NULL note, ties to the greatest text."""
    return config.analyst_notes_current(Tables(spark, root).notes)


def config_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns whose current custom target or note is ambiguous (several values at the latest time)."""
    t = Tables(spark, root)
    return config.config_conflicts(t.custom_targets, t.notes)


def stale_config_entries(spark: SparkSession, root: str) -> DataFrame:
    """Configuration rows naming campaigns that no forecast has, per table, for clean-up."""
    t = Tables(spark, root)
    return config.stale_config_entries(
        t.snapshot,
        {
            "custom_targets": t.custom_targets,
            "excluded_campaigns": t.excluded,
            "maxed_out_campaigns": t.maxed_out,
            "analyst_notes": t.notes,
        },
    )


def preset_categories(spark: SparkSession, root: str) -> DataFrame:
    """The categories the standing preset stands for (preset matched in any case)."""
    return config.preset_categories(Tables(spark, root).presets, DEFAULT_PRESET)


def campaign_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-to-manufacturer pairs, to group throttle changes by client."""
    return config.campaign_manufacturers(Tables(spark, root).labels)


def multi_manufacturer_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns with several manufacturers, whose guide rows repeat per manufacturer."""
    return config.multi_manufacturer_campaigns(config.campaign_manufacturers(Tables(spark, root).labels))


# -- snapshot --------------------------------------------------------------
def projection_level_filter(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows at the levels the report uses (at least one level flag false)."""
    return snap.projection_level_filter(Tables(spark, root).snapshot)


def subscription_flags(spark: SparkSession, root: str) -> DataFrame:
    """Normalised subscription flag per campaign and raw flag text."""
    return snap.subscription_flags(Tables(spark, root).snapshot)


def control_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Survey control campaigns, never stopped at 100% nor treated as subscriptions."""
    return snap.control_campaigns(Tables(spark, root).snapshot)


def projected_pct(spark: SparkSession, root: str) -> DataFrame:
    """Stored month-end projection of every forecast row as a percentage of target."""
    return snap.projected_pct(Tables(spark, root).snapshot)


def custom_target_reprojection(spark: SparkSession, root: str) -> DataFrame:
    """Forecast percentage recomputed against each campaign's current custom target."""
    t = Tables(spark, root)
    return snap.custom_target_reprojection(t.snapshot, config.custom_targets_current(t.custom_targets))


def excluded_campaign_filter(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows without the campaigns on the exclusion list."""
    t = Tables(spark, root)
    return snap.exclude_campaigns(t.snapshot, t.excluded)


def trigger_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Current throttle (kind, value, label) of every distinct trigger text."""
    return snap.trigger_thresholds(Tables(spark, root).snapshot)


def threshold_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns whose trigger text holds contradictory throttles, which block a proposal."""
    return snap.threshold_conflicts(Tables(spark, root).snapshot)


def distinct_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated report projection of active forecast rows, before overrides."""
    t = Tables(spark, root)
    hits = hit_ops.prepare_hits(t.hits)
    return snap.distinct_snapshot(t.snapshot, hit_ops.active_campaigns(hits, t.snapshot))


def monitoring_table(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Active forecast rows with custom targets applied and exclusions removed: the base of the report."""
    return order_rows(_report(spark, root, as_of, share_scan=False, materialize=False).monitoring)


def monitoring_for_category(
    spark: SparkSession, root: str, as_of: dt.date | None = None, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Monitoring rows of the standing single-category review."""
    return order_rows(_report(spark, root, as_of, category=category, share_scan=False, materialize=False).rows)


def monitoring_for_preset(
    spark: SparkSession, root: str, as_of: dt.date | None = None, preset: str = DEFAULT_PRESET
) -> DataFrame:
    """Monitoring rows of the standing preset of categories."""
    return order_rows(_report(spark, root, as_of, preset=preset, share_scan=False, materialize=False).rows)


def projection_10h(
    spark: SparkSession, root: str, as_of: dt.date | None = None, category: str | None = None, preset: str | None = None
) -> DataFrame:
    """The 10-business-hour forecast slice of the monitoring rows."""
    r = _report(spark, root, as_of, category=category, preset=preset, share_scan=False, materialize=False)
    return order_rows(snap.monitor_slice(r.rows, snap.MONITOR_10H))


def projection_7d(
    spark: SparkSession, root: str, as_of: dt.date | None = None, category: str | None = None, preset: str | None = None
) -> DataFrame:
    """The 7-day forecast slice of the monitoring rows."""
    r = _report(spark, root, as_of, category=category, preset=preset, share_scan=False, materialize=False)
    return order_rows(snap.monitor_slice(r.rows, snap.MONITOR_7D))


def stream_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Each stream's forecast against its own target, to see which streams make a campaign miss or exceed its goal."""
    t, h = _hits(spark, root)
    return streams.stream_pacing(t.snapshot, hit_ops.active_campaigns(h, t.snapshot), t.excluded)


def target_disagreements(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Campaigns whose report rows disagree on target or contract, which multiplies their totals."""
    return snap.target_disagreements(_report(spark, root, as_of, share_scan=False, materialize=False).monitoring)


# -- hits and sessions -----------------------------------------------------
def _hits(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, root)
    return t, hit_ops.prepare_hits(t.hits)


def monitored_hits(spark: SparkSession, root: str) -> DataFrame:
    """Raw hits of campaigns that have a forecast: the input of all session counting."""
    t = Tables(spark, root)
    return hit_ops.monitored_hits(t.hits, t.snapshot)


def month_hits(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Raw hits whose day key falls in the report month."""
    t = Tables(spark, root)
    return hit_ops.month_hits(t.hits, as_of or report_as_of(t.snapshot))


def active_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Monitored campaigns with any hit; only these appear in the report."""
    t, h = _hits(spark, root)
    return hit_ops.active_campaigns(h, t.snapshot)


def lifetime_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct sessions per monitored campaign: the numerator of contract completion."""
    t, h = _hits(spark, root)
    return hit_ops.lifetime_sessions(h, t.snapshot)


def month_sessions(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Exact distinct sessions per monitored campaign this month: the numerator of month completion."""
    t, h = _hits(spark, root)
    return hit_ops.month_sessions(h, t.snapshot, as_of or report_as_of(t.snapshot))


def daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct sessions per campaign and business day, for pacing charts."""
    _, h = _hits(spark, root)
    return hit_ops.daily_sessions(h)


def approx_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sketched daily sessions per campaign for trend charts (not for the 100% stop)."""
    _, h = _hits(spark, root)
    return hit_ops.approx_daily_sessions(h)


def approx_lifetime_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sketched lifetime sessions per monitored campaign for dashboards (not for the 100% stop)."""
    t, h = _hits(spark, root)
    return hit_ops.approx_lifetime_sessions(h, t.snapshot)


def monthly_sessions_history(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per monitored campaign and calendar month of the hit log."""
    t, h = _hits(spark, root)
    return hit_ops.monthly_sessions_history(h, t.snapshot)


def manufacturer_statement(spark: SparkSession, root: str) -> DataFrame:
    """Delivery per manufacturer and month with a total per manufacturer, the basis of client statements."""
    t, h = _hits(spark, root)
    return hit_ops.manufacturer_statement(h, config.campaign_manufacturers(t.labels))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of campaigns that reach the same sessions, to see which compete before a throttle is opened."""
    t, h = _hits(spark, root)
    return audience.audience_overlap(h, t.snapshot)


def delivery_gaps(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Business days on which a monitored campaign delivered nothing, so that a broken trigger is noticed in time."""
    t, h = _hits(spark, root)
    return gaps.delivery_gaps(h, t.snapshot, t.markets, t.calendar, as_of or report_as_of(t.snapshot))


def mtd_session_curve(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Month-to-date distinct sessions per monitored campaign for each day up to the report date."""
    t, h = _hits(spark, root)
    return hit_ops.mtd_session_curve(h, t.snapshot, as_of or report_as_of(t.snapshot))


def unmonitored_hit_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Hit-log campaign names without any forecast, with their delivery."""
    t, h = _hits(spark, root)
    return hit_ops.unmonitored_hit_campaigns(h, t.snapshot)


def campaign_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Hit-log names that miss a forecast campaign only by case or surrounding white space."""
    t, h = _hits(spark, root)
    return hit_ops.campaign_name_mismatches(h, t.snapshot)


def late_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits that arrived more than a day after they happened."""
    return hit_ops.late_hits(Tables(spark, root).hits, LATENESS_HOURS)


def monitor_forecast_10h(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The 10-business-hour month-end projection rebuilt from the hits."""
    t, h = _hits(spark, root)
    as_of = as_of or report_as_of(t.snapshot)
    hours = forecast.business_hours(t.snapshot, t.markets, t.calendar, as_of)
    return forecast.monitor_forecast(h, t.snapshot, as_of, snap.MONITOR_10H, hours=hours)


def monitor_forecast_7d(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The 7-day month-end projection rebuilt from the hits."""
    t, h = _hits(spark, root)
    return forecast.monitor_forecast(h, t.snapshot, as_of or report_as_of(t.snapshot), snap.MONITOR_7D)


def forecast_drift(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Stored month-end projections beside the ones recomputed from the hits, per monitor."""
    t, h = _hits(spark, root)
    as_of = as_of or report_as_of(t.snapshot)
    hours = forecast.business_hours(t.snapshot, t.markets, t.calendar, as_of)
    return forecast.forecast_drift(h, t.snapshot, as_of, hours=hours)


def forecast_accuracy(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """How far each monitor's past forecasts were from what the month delivered, to decide which to trust."""
    t, h = _hits(spark, root)
    return history.forecast_accuracy(h, t.history, as_of or report_as_of(t.snapshot))


# -- totals ----------------------------------------------------------------
def campaign_totals(
    spark: SparkSession, root: str, as_of: dt.date | None = None, category: str | None = None, preset: str | None = None
) -> DataFrame:
    """Contract and month completion per campaign and (contract, target) pair."""
    return tot.order_totals(_report(spark, root, as_of, category=category, preset=preset).totals)


def campaign_totals_for_preset(
    spark: SparkSession, root: str, as_of: dt.date | None = None, preset: str = DEFAULT_PRESET
) -> DataFrame:
    """Campaign totals paired from the preset's monitoring rows only."""
    return tot.order_totals(_report(spark, root, as_of, preset=preset).totals)


def contract_completion(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Contract completion for every monitoring row."""
    r = _report(spark, root, as_of)
    return tot.contract_completion(r.monitoring, r.counts)


def mtd_completion(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Month-to-date completion for every monitoring row."""
    r = _report(spark, root, as_of)
    return tot.mtd_completion(r.monitoring, r.counts)


def over_contract_campaigns(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Campaigns that delivered more distinct sessions than contracted."""
    return tot.over_contract_campaigns(_report(spark, root, as_of).totals)


def month_target_met(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Campaigns that reached their monthly target this month."""
    return tot.month_target_met(_report(spark, root, as_of).totals)


def top_contract_completion(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The campaigns furthest through their contracts (ties at the boundary kept)."""
    return tot.top_contract_completion(_report(spark, root, as_of).totals, TOP_K).orderBy("rank", "campaign")


def monthly_totals_backfill(
    spark: SparkSession, root: str, as_of: dt.date | None = None, first: dt.date | None = None
) -> DataFrame:
    """Month completion for every month from that of ``first`` (by default five months earlier) to the report month."""
    r = _report(spark, root, as_of, share_scan=False)
    by_month = hit_ops.monthly_sessions_history(r.hits, r.t.snapshot)
    month = month_bounds(r.as_of)[0]
    earlier = dt.date(month.year - (month.month <= BACKFILL_MONTHS), (month.month - BACKFILL_MONTHS - 1) % 12 + 1, 1)
    return tot.monthly_totals_backfill(r.monitoring, by_month, month_bounds(first)[0] if first else earlier, month)


def contract_runout(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Days until each campaign has delivered its contract at its recent pace, to plan renewals and stops in time."""
    r = _report(spark, root, as_of, share_scan=False, materialize=False)
    first = r.as_of - dt.timedelta(days=PACE_DAYS - 1)
    return tot.contract_runout(r.monitoring, hit_ops.session_pace(r.hits, r.t.snapshot, first, r.as_of), PACE_DAYS)


def month_pace(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Month-to-date completion against the elapsed share of the month, per campaign and target."""
    r = _report(spark, root, as_of)
    return tot.month_pace(r.totals, r.as_of)


# -- proposals and the guide -------------------------------------------
def raw_threshold_proposals(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The throttle that would bring each 10-hour forecast row in at the goal."""
    return _report(spark, root, as_of, share_scan=False, materialize=False).raw_proposals


def restricted_proposals(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Raw proposals after the ordered clamp, suppress and stop rules, with the deciding rule."""
    return _report(spark, root, as_of).restricted_proposals


def open_override_proposals(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Final proposals: subscription and maxed-out campaigns are left open."""
    return _report(spark, root, as_of).open_override_proposals


def proposals_all_monitors(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Final proposals computed from every monitor's forecast, to compare monitors."""
    return _report(spark, root, as_of).proposals_all_monitors


def maxed_out_flags(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Whether each reported campaign has exhausted its audience."""
    return _report(spark, root, as_of, share_scan=False, materialize=False).maxed_out_flags()


def quick_guide(
    spark: SparkSession, root: str, as_of: dt.date | None = None, category: str | None = None, preset: str | None = None
) -> DataFrame:
    """The flagship report: current throttle, completion, projection and proposal per 10-hour row."""
    return order_guide(_report(spark, root, as_of, category=category, preset=preset).quick_guide)


def quick_guide_for_preset(
    spark: SparkSession, root: str, as_of: dt.date | None = None, preset: str = DEFAULT_PRESET
) -> DataFrame:
    """The quick guide of the standing preset of categories."""
    return order_guide(_report(spark, root, as_of, preset=preset).quick_guide)


def quick_guide_for_category(
    spark: SparkSession, root: str, as_of: dt.date | None = None, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """The quick guide of the standing single-category review."""
    return order_guide(_report(spark, root, as_of, category=category).quick_guide)


def stop_candidates(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Campaigns the guide proposes to stop because their month target is met."""
    return _report(spark, root, as_of).stop_candidates()


def threshold_change_list(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The throttle changes to apply, by manufacturer."""
    changes = _report(spark, root, as_of).threshold_change_list()
    return changes.orderBy(
        F.asc_nulls_last("manufacturer"), "campaign", F.asc_nulls_last("threshold_label"), F.asc_nulls_last("proposed_threshold")
    )


def category_pacing_summary(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Per category, how many guide rows propose a stop, an opening or no change."""
    return _report(spark, root, as_of).category_pacing_summary()


def campaigns_without_manufacturer(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Reported campaigns without a manufacturer label."""
    return _report(spark, root, as_of, share_scan=False, materialize=False).campaigns_without_manufacturer()


def trigger_updates(spark: SparkSession, root: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Write the proposed throttles into the trigger texts, under the run stamp; returns the changed ones.

    A text without a throttle has none to change, so its new text is NULL.
    """
    r = _report(spark, root, as_of)
    updates = r.proposals_10h.where("final_proposal is not null").select(
        "campaign", "trigger_text", "threshold", F.rint("final_proposal").cast("bigint").alias("new_threshold")
    )
    updates = updates.where("not threshold <=> new_threshold").select("campaign", "trigger_text", "new_threshold").distinct()
    out = out or run_folder(spark, "trigger_updates")
    path = dataset_path(out, dt.datetime.combine(r.as_of, REPORT_RUN_TIME).strftime(REPORT_STAMP), "trigger_updates")
    write_dataset(updates.withColumn("new_trigger_text", with_threshold(F.col("trigger_text"), F.col("new_threshold"))), path)
    return read_dataset(spark, path)


# -- past and nightly runs ---------------------------------------------
def pacing_history(spark: SparkSession, root: str, out: str | None = None, runs: list[dt.datetime] | None = None) -> DataFrame:
    """The throttle proposals of past report runs as they stood then, kept by run in one lasting table.

    ``runs`` picks the runs to compute, by default all; other runs in ``out`` stay as they are.
    """
    out = out or run_folder(spark, "pacing_history")
    t = Tables(spark, root)
    runs = history.past_runs(t.history) if runs is None else sorted(runs)
    if runs:
        write_runs(history.PastReports(t, runs).pacing(), runs, f"{out}/pacing")
    elif read_if_exists(spark, f"{out}/pacing", history.PACING_SCHEMA) is None:
        return spark.createDataFrame([], history.PACING_SCHEMA)
    return read_runs(spark, f"{out}/pacing", history.PACING_SCHEMA)


def nightly_cycle(spark: SparkSession, root: str, out: str | None = None, nights: int | None = None) -> DataFrame:
    """Add each night's new hits to the clean hit table and write its report; returns counts for every night so far.

    Goes on after the last finished night in ``out``, for ``nights`` nights or all that are due.
    """
    out = out or run_folder(spark, "nightly_cycle")
    t = Tables(spark, root)
    if not history.run_nights(t, out, nights) and not history.past_runs(t.history):
        return spark.createDataFrame([], "run_at timestamp, new_hits bigint, total_hits bigint, totals_rows bigint, guide_rows bigint")
    return history.night_counts(spark, out)


def campaign_updates(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """What changed on each campaign between report runs, so analysts see what was done before they act.

    The current snapshot counts as the run of the report date.
    """
    t = Tables(spark, root)
    runs = history.past_runs(t.history)
    snapshot = t.snapshot
    if not snapshot.isEmpty():
        now = dt.datetime.combine(as_of or report_as_of(snapshot), REPORT_RUN_TIME, dt.timezone.utc)
        runs.append(now)
    else:
        now = None
    return updates.campaign_updates(t.history.unionByName(snapshot.withColumn("run_at", F.lit(now).cast("timestamp"))), runs)


def throttle_effect(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Sessions in the week before and after each throttle change, to learn whether it did what it was meant to."""
    t, h = _hits(spark, root)
    return history.throttle_effect(h, t.history, as_of or report_as_of(t.snapshot))


PUBLISHED = (
    "campaign_hits", "monitor_output", "campaign_labels", "custom_targets", "category_presets",
    "excluded_campaigns", "maxed_out_campaigns", "analyst_notes",
)


def publish_input_tables(spark: SparkSession, root: str, out: str | None = None, database: str = "default") -> DataFrame:
    """Publish the report's inputs as named tables; returns how many rows each has when read by name.

    Jobs read them with ``catalog:<database>`` as their input folder. The names last as
    long as the session's catalogue does. A missing hit log, snapshot or label table
    fails; other missing tables are published empty.
    """
    out = out or run_folder(spark, "input_tables")
    tables = {name: read_table(spark, root, name) for name in PUBLISHED}
    for name, df in tables.items():
        df.write.mode("overwrite").option("path", f"{out}/{name}").saveAsTable(f"{database}.{name}")
    counts = [read_table(spark, f"{CATALOG}{database}", n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in PUBLISHED]
    return functools.reduce(DataFrame.union, counts)


def write_report(report: PacingReport, out_root: str, stamp: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the four report datasets under ``out_root/stamp``; returns their paths."""
    paths = {}
    for name, df in report.outputs().items():
        path = dataset_path(out_root, stamp, name)
        write_dataset(df, path, fmt)
        paths[name] = path
    return paths


def campaign_report_run(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: dt.date | None = None,
    category: str | None = None,
    preset: str | None = None,
) -> DataFrame:
    """Write the full report under the run stamp of the report date; returns row counts.

    The stamp is ``as_of`` at ``REPORT_RUN_TIME`` (``yyyyMMdd_HHmmss``), so a
    rerun for the same date replaces the same four datasets in ``out``, by
    default one folder for each input folder and filter. The shared
    monitoring rows and session counts are checkpointed once and feed all
    four outputs.
    """
    t = Tables(spark, root)
    as_of = as_of or report_as_of(t.snapshot)
    report = PacingReport(t, as_of, category, preset, materialize=True)
    stamp = dt.datetime.combine(as_of, REPORT_RUN_TIME).strftime(REPORT_STAMP)
    scope = [root.rstrip("/")] + [f"{k}={v}" for k, v in (("category", category), ("preset", preset)) if v]
    out = out or f"{shared_dir(spark)}/pacewise/reports/{hashlib.sha256(chr(0).join(scope).encode()).hexdigest()[:16]}"
    paths = write_report(report, out, stamp)
    return row_counts(spark, paths)


# -- geo -------------------------------------------------------------------
def write_geo_expressions(geo_lists: DataFrame, out_root: str, run_ts: dt.datetime) -> str:
    """Validate and render every list; write the results under the ``yyyyMMddHHmm`` stamp of ``run_ts``."""
    path = dataset_path(out_root, run_ts.strftime(GEO_STAMP), "geo_expressions")
    write_dataset(geo.geo_expressions(geo_lists), path)
    return path


def geo_expressions(spark: SparkSession, root: str, out: str | None = None, run_at: dt.datetime | None = None) -> DataFrame:
    """Validate and render every geo list under the stamp of the run, by default now in UTC; returns what was written."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    return read_dataset(spark, write_geo_expressions(Tables(spark, root).geo_lists, out or run_folder(spark, "geo_expressions"), run_at))


def geo_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every geo list with its position and kind."""
    return geo.geo_tokens_table(Tables(spark, root).geo_lists)


def geo_invalid_lists(spark: SparkSession, root: str) -> DataFrame:
    """Geo lists that cannot be rendered, with their first bad token."""
    return geo.geo_invalid_lists(Tables(spark, root).geo_lists)


def geo_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size and make-up of every geo list."""
    return geo.geo_token_counts(Tables(spark, root).geo_lists)


def geo_zip_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many valid lists and campaigns target each ZIP."""
    return geo.geo_zip_frequency(Tables(spark, root).geo_lists)


def geo_trigger_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether live triggers carry their campaign's newest geo list, to find outdated or missing targeting."""
    t = Tables(spark, root)
    return geo_audit.geo_trigger_audit(t.geo_lists, t.snapshot)


# -- streaming ---------------------------------------------------------
def _run_all(queries) -> None:
    for q in queries:
        q.awaitTermination()


def hit_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest every hit that has landed, as a stream; returns the clean table."""
    out = out or run_folder(spark, "hit_stream_ingest")
    qs = ingest.start_ingest(stream_table(spark, root, "campaign_hits"), f"{out}/hits", f"{out}/rejects", f"{out}/checkpoints")
    _run_all(qs)
    return _written(spark, f"{out}/hits", ingest.INGESTED_SCHEMA).select(*loads.CLEAN_COLUMNS)


def streaming_lifetime_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live lifetime sessions per monitored campaign over the hits landed so far."""
    out = out or run_folder(spark, "streaming_lifetime_sessions")
    counts = live.live_lifetime_sessions(stream_table(spark, root, "campaign_hits"), Tables(spark, root).snapshot)
    _run_all([live.run_live(counts, ["campaign"], f"{out}/table", f"{out}/checkpoint")])
    return live.read_live(spark, f"{out}/table", live.LIFETIME_SCHEMA)


def streaming_month_sessions(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Live month sessions per monitored campaign over the hits landed so far."""
    out = out or run_folder(spark, "streaming_month_sessions")
    t = Tables(spark, root)
    counts = live.live_month_sessions(stream_table(spark, root, "campaign_hits"), t.snapshot, as_of or report_as_of(t.snapshot))
    _run_all([live.run_live(counts, ["campaign"], f"{out}/table", f"{out}/checkpoint")])
    return live.read_live(spark, f"{out}/table", live.MONTH_SCHEMA)


def streaming_daily_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live daily hits and sessions; late hits update their own day."""
    out = out or run_folder(spark, "streaming_daily_sessions")
    counts = live.live_daily_sessions(stream_table(spark, root, "campaign_hits"))
    _run_all([live.run_live(counts, ["campaign", "hit_date"], f"{out}/table", f"{out}/checkpoint")])
    return live.read_live(spark, f"{out}/table", live.DAILY_SCHEMA)


def streaming_campaign_totals(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Live campaign totals, refreshed after every micro-batch of hits."""
    out = out or run_folder(spark, "streaming_campaign_totals")
    t = Tables(spark, root)
    counts = live.live_session_counts(stream_table(spark, root, "campaign_hits"), t.snapshot, as_of or report_as_of(t.snapshot))
    totals = live.LiveTotals(t.snapshot, t.custom_targets, t.excluded, f"{out}/totals")
    _run_all([live.run_live(counts, ["campaign"], f"{out}/counts", f"{out}/checkpoint", after_batch=totals)])
    return tot.order_totals(live.read_live_totals(spark, f"{out}/counts", f"{out}/totals"))


def target_reached_alerts(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """When each campaign reached its monthly target, alerted as hits arrive so that it can be stopped in time."""
    out = out or run_folder(spark, "target_reached_alerts")
    t = Tables(spark, root)
    rows = live.LiveTotals(t.snapshot, t.custom_targets, t.excluded, out).base()
    arrivals = alerts.month_arrivals(stream_table(spark, root, "campaign_hits"), t.snapshot, as_of or report_as_of(t.snapshot))
    _run_all([alerts.run_alerts(arrivals, alerts.open_targets(rows), out)])
    return live_tables.read_current(spark, f"{out}/alerts", alerts.ALERT_SCHEMA)
