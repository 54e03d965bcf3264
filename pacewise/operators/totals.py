"""How far each campaign is through its contract and its monthly target.

Counts come from the session rollup (one row per campaign) and are attached
to report rows by a join on the campaign; the count table holds one row per
campaign, so adaptive execution broadcasts it once its size is measured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewise.functions.dates import month_bounds
from pacewise.functions.numeric import percent
from pacewise.operators.snapshot import KEYS


def contract_pct_col() -> Column:
    """0 without a lifetime count, else sessions / contract * 100 (2 places, halves to even)."""
    return F.when(F.col("lifetime_sessions").isNull(), F.lit(0.0)).otherwise(
        percent(F.col("lifetime_sessions"), F.col("contracted_total"))
    )


def mtd_pct_col() -> Column:
    """0 without a month count, whatever the target; else sessions / target * 100."""
    return F.when(F.col("month_sessions").isNull(), F.lit(0.0)).otherwise(
        percent(F.col("month_sessions"), F.col("monthly_target"))
    )


def _with_counts(df: DataFrame, counts: DataFrame, cols: list[str], keys: tuple[str, ...] = KEYS) -> DataFrame:
    # Counts come from the hit scan; adaptive execution decides the join (see operators.joins).
    return df.join(counts.select(*keys, *cols), list(keys), "left")


def contract_completion(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Contract completion for every report row, repeats kept."""
    return _with_counts(rows.select("campaign", "contracted_total"), counts, ["lifetime_sessions"]).select(
        "campaign", "contracted_total", "lifetime_sessions", contract_pct_col().alias("contract_pct")
    )


def mtd_completion(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Month-to-date completion for every report row, repeats kept."""
    return _with_counts(rows.select("campaign", "monthly_target"), counts, ["month_sessions"]).select(
        "campaign", "monthly_target", "month_sessions", mtd_pct_col().alias("mtd_pct")
    )


def contract_runout(rows: DataFrame, pace: DataFrame, days: int) -> DataFrame:
    """Days until each campaign has delivered its contract, at the pace of the last ``days`` days.

    ``pace`` is the output of ``session_pace`` for these days. Only new sessions
    count, as returning visitors don't bring a contract nearer to its end.
    """
    contract = F.col("contracted_total")
    contracts = rows.select("campaign", "contracted_total").where((contract > 0) & ~F.isnan(contract)).distinct()
    left, daily = F.col("remaining_sessions"), F.col("daily_new_sessions")
    return (
        contracts.join(pace, "campaign", "left")
        .select(
            "campaign",
            "contracted_total",
            F.greatest(contract - F.coalesce("lifetime_sessions", F.lit(0)), F.lit(0.0)).alias("remaining_sessions"),
            (F.coalesce("new_sessions", F.lit(0)) / F.lit(float(days))).alias("daily_new_sessions"),
        )
        .withColumn("days_left", F.when(left == 0, F.lit(0.0)).when(daily > 0, left / daily))
    )


def campaign_totals(rows: DataFrame, counts: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Both completions per campaign and (contract, target) pair.

    Every distinct contracted total of a campaign pairs with every distinct
    monthly target of it, across all monitors; NULLs compare equal. A
    campaign whose rows disagree therefore gets one row per combination.
    """
    contracts = rows.select(*keys, "contracted_total").distinct()
    targets = rows.select(*keys, "monthly_target").distinct()
    pairs = contracts.join(targets, list(keys))
    return (
        _with_counts(pairs, counts, ["lifetime_sessions", "month_sessions"], keys)
        .select(
            *keys,
            "contracted_total",
            contract_pct_col().alias("contract_pct"),
            "month_sessions",
            "monthly_target",
            mtd_pct_col().alias("mtd_pct"),
        )
        .distinct()
    )


def order_totals(totals: DataFrame) -> DataFrame:
    """Contract completion descending, NULLs last, then campaign and the rest."""
    return totals.orderBy(
        F.desc_nulls_last("contract_pct"),
        F.asc("campaign"),
        F.asc_nulls_last("contracted_total"),
        F.asc_nulls_last("monthly_target"),
    )


def over_contract_campaigns(totals: DataFrame) -> DataFrame:
    """Distinct totals rows past 100% of contract."""
    return totals.where(F.col("contract_pct") > 100).select("campaign", "contracted_total", "contract_pct").distinct()


def month_target_met(totals: DataFrame) -> DataFrame:
    """Distinct totals rows at or past 100% of the monthly target."""
    return (
        totals.where(F.col("mtd_pct") >= 100)
        .select("campaign", "monthly_target", "month_sessions", "mtd_pct")
        .distinct()
    )


def top_contract_completion(totals: DataFrame, k: int = 20) -> DataFrame:
    """Campaigns ranked by their best contract completion; ties at rank k all included.

    rank = 1 + number of campaigns with a strictly larger value. The k-th
    largest value is found with a bounded top-k (at most k rows per task), so
    no step gathers all campaigns in one task.
    """
    best = totals.groupBy("campaign").agg(F.max("contract_pct").alias("contract_pct")).where(
        F.col("contract_pct").isNotNull()
    )
    top = best.orderBy(F.desc("contract_pct")).limit(k).agg(F.min("contract_pct").alias("v"), F.count(F.lit(1)).alias("n"))
    kth = top.first()
    if kth["n"] == 0:
        return best.select("campaign", "contract_pct", F.lit(1).cast("bigint").alias("rank")).limit(0)
    head = best.where(F.col("contract_pct") >= F.lit(kth["v"]))
    # At most k distinct values reach the boundary, so this ranking runs on k rows.
    values = head.groupBy("contract_pct").agg(F.count(F.lit(1)).alias("n"))
    larger = Window.orderBy(F.desc("contract_pct")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(
        "contract_pct",
        (F.lit(1) + F.coalesce(F.sum("n").over(larger), F.lit(0))).cast("bigint").alias("rank"),
    )
    return head.join(F.broadcast(ranks), "contract_pct").select("campaign", "contract_pct", "rank")


def monthly_totals_backfill(
    rows: DataFrame, history: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Month completion for every month from ``first_month`` to ``last_month`` against today's targets."""
    pairs = rows.select("campaign", "monthly_target").distinct()
    months = pairs.select(
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "campaign",
        "monthly_target",
    )
    return months.join(history, ["campaign", "month"], "left").select(
        "month", "campaign", "monthly_target", "month_sessions", mtd_pct_col().alias("mtd_pct")
    )


# Pace band: below it a campaign is behind the calendar, above it ahead.
PACE_BAND = (0.9, 1.1)


def month_pace(totals: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-to-date completion against the share of the month already gone.

    expected_pct = days elapsed up to ``as_of`` / days in the month x 100;
    pace_index = mtd_pct / expected_pct. It needs no forecast, so it still
    flags pacing when the snapshot is stale.
    """
    start, end = month_bounds(as_of)
    expected = ((as_of - start).days + 1) / end.day * 100.0
    low, high = PACE_BAND
    pace = F.col("mtd_pct") / F.lit(expected)
    return (
        totals.select("campaign", "monthly_target", "month_sessions", "mtd_pct")
        .distinct()
        .select(
            "campaign",
            "monthly_target",
            "month_sessions",
            "mtd_pct",
            F.lit(round(expected, 2)).alias("expected_pct"),
            F.round(pace, 3).alias("pace_index"),
            F.when(F.col("mtd_pct").isNull(), F.lit(None))
            .when(pace < low, F.lit("Behind"))
            .when(pace > high, F.lit("Ahead"))
            .otherwise(F.lit("On Pace"))
            .alias("pace_status"),
        )
    )
