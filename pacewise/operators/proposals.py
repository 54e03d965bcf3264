"""Throttle proposals for forecast rows.

``proposals`` carries a set of report rows through threshold extraction,
the raw proposal, the ordered restrictions and the open override, all as
column expressions in one projection after two small joins (completion per
campaign and the maxed-out list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.functions.pacing import GOAL_PCT, open_override, raw_proposal, restriction
from pacewise.functions.text import is_control
from pacewise.functions.thresholds import threshold_columns
from pacewise.operators.joins import broadcast_if_small
from pacewise.operators.snapshot import KEYS


def with_thresholds(rows: DataFrame) -> DataFrame:
    """Rows with the threshold kind, value and label of their trigger text."""
    cols = threshold_columns(F.col("trigger_text"))
    return rows.withColumns(cols)


def raw_proposals(rows: DataFrame, goal: float = GOAL_PCT) -> DataFrame:
    """Rows with threshold, kind, label and the raw proposal that reaches ``goal``."""
    return with_thresholds(rows).withColumn(
        "raw_proposal", raw_proposal(F.col("threshold"), F.col("projected_pct"), goal)
    )


def with_completion(rows: DataFrame, totals: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Attach contract and month completion from every totals row of the campaign (NULL if none)."""
    # Totals come from the hit scan; adaptive execution decides the join (see operators.joins).
    return rows.join(totals.select(*keys, "contract_pct", "mtd_pct"), list(keys), "left")


def maxed_out_flags(rows: DataFrame, maxed_out: DataFrame, small: bool | None = None) -> DataFrame:
    """Per distinct campaign of ``rows``: is it on the maxed-out list (exact name)?"""
    listed = broadcast_if_small(
        maxed_out.select("campaign").distinct().withColumn("is_maxed_out", F.lit(True)), small=small
    )
    return (
        rows.select("campaign")
        .distinct()
        .join(listed, "campaign", "left")
        .select("campaign", F.coalesce(F.col("is_maxed_out"), F.lit(False)).alias("is_maxed_out"))
    )


def proposals(
    rows: DataFrame,
    totals: DataFrame,
    maxed_out: DataFrame,
    goal: float = GOAL_PCT,
    small: bool | None = None,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """Every step of the proposal for each report row, one row per matching totals row.

    Adds threshold, threshold_kind, threshold_label, raw_proposal,
    contract_pct, mtd_pct, rule, restricted_proposal, is_maxed_out and
    final_proposal to the columns of ``rows``. ``small`` says whether the
    maxed-out list is known to be small enough to broadcast.
    """
    listed = broadcast_if_small(
        maxed_out.select(*keys).distinct().withColumn("_listed", F.lit(True)), small=small
    )
    staged = with_completion(raw_proposals(rows, goal), totals, keys).join(listed, list(keys), "left")
    rule, restricted = restriction(
        F.col("raw_proposal"), F.col("threshold"), F.col("threshold_kind"), F.col("mtd_pct"), is_control(F.col("campaign"))
    )
    return (
        staged.withColumn("rule", rule)
        .withColumn("restricted_proposal", restricted)
        .withColumn("is_maxed_out", F.coalesce(F.col("_listed"), F.lit(False)))
        .drop("_listed")
        .withColumn(
            "final_proposal",
            open_override(F.col("restricted_proposal"), F.col("threshold"), F.col("is_subscription"), F.col("is_maxed_out")),
        )
    )
