"""Operators over the forecast snapshot, up to the monitoring rows of the report.

The monitoring rows are the base of every report output: active forecast rows
at the levels the report uses, projected onto 13 report columns, deduplicated,
with analyst custom targets applied and excluded campaigns removed.

Steps that take ``keys`` work on several reports at once when every table also
has the column that tells the reports apart, for example ``("run_at", "campaign")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.numeric import half_up, nan_to_null, percent
from pacewise.functions.text import CONTROL_MARKER, parse_flag, subscription_flag
from pacewise.functions.thresholds import CONFLICT, threshold_columns
from pacewise.operators.config import preset_categories
from pacewise.operators.joins import anti_join_small, broadcast_if_small, semi_join_small

# The two monitors the report is written for.
MONITOR_10H = "10 bizhr, 5w avg"
MONITOR_7D = "7d, 5w avg"

SNAPSHOT_COLUMNS = [
    "campaign", "monitor_name", "stream_name", "rate_classification", "delivery_target",
    "delivered_engagements", "projected_engagements", "projected_over_under_budget", "datediffs",
    "condition_category", "total_engagements", "avg_target_per_month", "notes",
    "subscription_program", "stream_level_projection", "rate_level_projection", "refreshed_at",
]

MONITORING_COLUMNS = [
    "campaign", "monitor_name", "status", "monthly_target", "mtd_engagements", "month_projection",
    "projected_pct", "trigger_text", "category", "contracted_total", "avg_target_per_month", "notes",
    "is_subscription",
]

# What rows of different tables are matched by.
KEYS = ("campaign",)

# Grain of a forecast row; NULLs compare equal.
GRAIN = ["campaign", "monitor_name", "stream_name", "stream_level_projection", "rate_level_projection"]


def stored_projected_pct() -> Column:
    """The stored projection ratio as a percentage, 2 places, halves away from zero."""
    return half_up(nan_to_null(F.col("projected_over_under_budget")) * F.lit(100.0), 2)


def projected_pct(snapshot: DataFrame) -> DataFrame:
    """Stored projection of every forecast row as a percentage."""
    return snapshot.select("campaign", "monitor_name", "stream_name", stored_projected_pct().alias("projected_pct"))


def projection_level_filter(snapshot: DataFrame) -> DataFrame:
    """Rows at a level the report uses: at least one level flag is false (NULL is not false)."""
    return snapshot.where(
        (F.col("stream_level_projection") == F.lit(False)) | (F.col("rate_level_projection") == F.lit(False))
    )


def subscription_flags(snapshot: DataFrame) -> DataFrame:
    """Normalised subscription flag per campaign and raw flag text."""
    return (
        snapshot.select("campaign", "subscription_program")
        .distinct()
        .withColumn("is_subscription", subscription_flag(F.col("campaign"), F.col("subscription_program")))
    )


def control_campaigns(snapshot: DataFrame, marker: str = CONTROL_MARKER) -> DataFrame:
    """Campaigns whose name marks them as survey controls."""
    return snapshot.select("campaign").distinct().where(F.col("campaign").contains(marker))


def exclude_campaigns(df: DataFrame, excluded: DataFrame, small: bool | None = None, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Rows whose campaign is not on the exclusion list (exact names)."""
    return anti_join_small(df, excluded.select(*keys), list(keys), small=small)


def report_projection(snapshot: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The 13 report columns of forecast rows, with the stored projection and no override."""
    return snapshot.select(
        *keys,
        "monitor_name",
        F.col("rate_classification").alias("status"),
        F.col("delivery_target").alias("monthly_target"),
        F.col("delivered_engagements").alias("mtd_engagements"),
        F.col("projected_engagements").alias("month_projection"),
        stored_projected_pct().alias("projected_pct"),
        F.col("datediffs").alias("trigger_text"),
        F.col("condition_category").alias("category"),
        F.col("total_engagements").alias("contracted_total"),
        "avg_target_per_month",
        "notes",
        subscription_flag(F.col("campaign"), F.col("subscription_program")).alias("is_subscription"),
    )


def distinct_snapshot(snapshot: DataFrame, active: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Deduplicated report projection of active rows at the report's levels."""
    # ``active`` comes from the hit scan: no up-front measurement (see operators.joins).
    rows = projection_level_filter(snapshot).join(active.select(*keys).distinct(), list(keys), "left_semi")
    return report_projection(rows, keys).distinct()


def apply_custom_targets(
    rows: DataFrame, targets_current: DataFrame, small: bool | None = None, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """Replace the monthly target by the campaign's current custom target, and reproject.

    With a custom target the projected percentage is recomputed from the
    projected engagements, halves to even, NULL for a target of 0.
    """
    targets = broadcast_if_small(targets_current.select(*keys, F.col("custom_target").alias("_ct")), small=small)
    has = F.col("_has")
    joined = rows.join(targets.withColumn("_has", F.lit(True)), list(keys), "left")
    return joined.select(
        *[
            F.when(has, F.col("_ct")).otherwise(F.col("monthly_target")).alias("monthly_target")
            if c == "monthly_target"
            else F.when(has, percent(F.col("month_projection"), F.col("_ct")))
            .otherwise(F.col("projected_pct"))
            .alias("projected_pct")
            if c == "projected_pct"
            else F.col(c)
            for c in rows.columns
        ]
    )


def monitoring_table(
    snapshot: DataFrame,
    active: DataFrame,
    targets_current: DataFrame,
    excluded: DataFrame,
    small=None,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """Active forecast rows with custom targets applied and exclusions removed.

    ``small(table_name)``, when given, answers whether a configuration table
    is known to be small enough to broadcast; otherwise sides are measured.
    """
    known = small or (lambda name: None)
    rows = distinct_snapshot(exclude_campaigns(snapshot, excluded, known("excluded_campaigns"), keys), active, keys)
    return apply_custom_targets(rows, targets_current, known("custom_targets"), keys)


def filter_category(rows: DataFrame, category: str | None) -> DataFrame:
    """Rows of one category, matched exactly; an empty or missing category keeps all rows."""
    if not category:
        return rows
    return rows.where(F.col("category") == F.lit(category))


def filter_preset(rows: DataFrame, presets: DataFrame, preset: str, small: bool | None = None) -> DataFrame:
    """Rows whose category belongs to a named preset; an unknown preset keeps nothing."""
    categories = preset_categories(presets, preset)
    return semi_join_small(rows, categories, "category", small=small).select(*rows.columns)


def filter_rows(
    rows: DataFrame,
    presets: DataFrame | None = None,
    preset: str | None = None,
    category: str | None = None,
    small: bool | None = None,
) -> DataFrame:
    """The report filter: a preset wins over a single category."""
    if preset:
        return filter_preset(rows, presets, preset, small)
    return filter_category(rows, category)


def monitor_slice(rows: DataFrame, monitor: str) -> DataFrame:
    """Rows of one monitor, matched exactly."""
    return rows.where(F.col("monitor_name") == F.lit(monitor))


def custom_target_reprojection(snapshot: DataFrame, targets_current: DataFrame) -> DataFrame:
    """Forecast percentage against the current custom target, for campaigns that have one."""
    rows = projection_level_filter(snapshot).join(
        broadcast_if_small(targets_current.select("campaign", F.col("custom_target").alias("monthly_target"))),
        "campaign",
    )
    return rows.select(
        "campaign",
        "monitor_name",
        "stream_name",
        "monthly_target",
        percent(F.col("projected_engagements"), F.col("monthly_target")).alias("projected_pct"),
    )


def target_disagreements(rows: DataFrame) -> DataFrame:
    """Campaigns whose rows hold several monthly targets or contracted totals (NULL is a value)."""

    def n_values(c: str) -> Column:
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")

    return (
        rows.groupBy("campaign")
        .agg(n_values("monthly_target").alias("monthly_targets"), n_values("contracted_total").alias("contracted_totals"))
        .where((F.col("monthly_targets") > 1) | (F.col("contracted_totals") > 1))
    )


def trigger_thresholds(snapshot: DataFrame) -> DataFrame:
    """Threshold kind, value and label of every distinct trigger text."""
    texts = snapshot.select(F.col("datediffs").alias("trigger_text")).distinct()
    cols = threshold_columns(F.col("trigger_text"))
    return texts.select("trigger_text", *[cols[c].alias(c) for c in ("threshold_kind", "threshold", "threshold_label")])


def threshold_conflicts(snapshot: DataFrame) -> DataFrame:
    """Distinct (campaign, trigger text) whose clauses disagree."""
    pairs = snapshot.select("campaign", F.col("datediffs").alias("trigger_text")).distinct()
    return pairs.where(threshold_columns(F.col("trigger_text"))["threshold_kind"] == CONFLICT)


def snapshot_typed(snapshot: DataFrame) -> DataFrame:
    """Distinct stored rows with NaN ratios cleared and the subscription flag parsed."""
    return snapshot.distinct().select(
        *[
            nan_to_null(F.col(c)).alias(c) if c == "projected_over_under_budget" else F.col(c)
            for c in SNAPSHOT_COLUMNS
            if c != "subscription_program"
        ],
        parse_flag(F.col("subscription_program")).alias("is_subscription"),
    )


def latest_refresh(snapshot: DataFrame) -> DataFrame:
    """Per grain, the distinct rows of the latest refresh; older refreshes drop out."""
    w = Window.partitionBy(*GRAIN)
    return (
        snapshot.withColumn("_latest", F.max("refreshed_at").over(w))
        .where(F.col("refreshed_at") == F.col("_latest"))
        .drop("_latest")
        .distinct()
    )
