"""The pacing report: monitoring rows, campaign totals and the quick guide.

``PacingReport`` builds every output of one report from one set of inputs.
The hit log is read once, by the session rollup; the active campaigns, the
lifetime and the month counts all come from it. The rollup (one row per
campaign) and the monitoring rows (snapshot-sized) are checkpointed to the
shared folder (``spark.checkpoint.dir``) and reused by every output: each is
computed once, a lost executor does not recompute the hit scan, and a later
report in the same session never sees stale rows, as it could from a cache.
``materialize=False`` keeps them lazy instead (one query plan, no writes).

``share_scan=False`` suits outputs that need the active campaigns but no
counts (the monitoring rows alone): they then come from a cheaper scan of
distinct hit campaign names.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.functions.pacing import GOAL_PCT, STOP, OPEN
from pacewise.operators import config, hits as hit_ops, proposals as prop_ops, snapshot as snap, totals as tot
from pacewise.operators.joins import broadcast_if_small
from pacewise.session import ensure_checkpoint_dir
from pacewise.sources.tables import Tables

GUIDE_COLUMNS = [
    "campaign", "manufacturer", "category", "is_subscription", "contract_pct", "threshold_label", "status",
    "mtd_pct", "projected_pct", "proposed_threshold", "analyst_note", "notes",
]


class PacingReport:
    """Every output of one pacing report.

    ``as_of`` fixes the report month. ``preset`` (a named set of categories)
    or ``category`` (one category, exact) narrows the monitoring rows; a
    preset wins when both are given. Session counts always come from all hits.
    """

    # What the rows of the tables are matched by.
    keys: tuple[str, ...] = snap.KEYS

    def __init__(
        self,
        tables: Tables,
        as_of: dt.date,
        category: str | None = None,
        preset: str | None = None,
        goal: float = GOAL_PCT,
        materialize: bool = True,
        share_scan: bool = True,
    ):
        self.t = tables
        self.as_of = as_of
        self.category = category
        self.preset = preset
        self.goal = goal
        self.materialize = materialize
        self.share_scan = share_scan
        if materialize:
            ensure_checkpoint_dir(tables.spark)
        # Read the small tables this report joins now, so that their sizes are
        # checked together in one job.
        tables.read("monitor_output", "custom_targets", "excluded_campaigns")
        if preset:
            tables.read("category_presets")
        if share_scan:
            tables.read("maxed_out_campaigns", "campaign_labels", "analyst_notes")

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    # -- shared pieces -------------------------------------------------
    @cached_property
    def hits(self) -> DataFrame:
        """Normalised hits: campaign, session key and parsed day."""
        return hit_ops.prepare_hits(self.t.hits)

    @cached_property
    def counts(self) -> DataFrame:
        """Lifetime and month sessions per monitored campaign, from one scan of the hits."""
        return self._keep(
            hit_ops.session_rollup(self.hits, self.t.snapshot, self.as_of, self.t.small("monitor_output"))
        )

    @cached_property
    def active(self) -> DataFrame:
        """Monitored campaigns with any hit, read off the session rollup when the scan is shared."""
        if self.share_scan:
            return self.counts.select(*self.keys)
        return hit_ops.active_campaigns(self.hits, self.t.snapshot)

    @cached_property
    def targets_current(self) -> DataFrame:
        """The custom monthly target in force per campaign."""
        return config.custom_targets_current(self.t.custom_targets, self.keys)

    @cached_property
    def monitoring(self) -> DataFrame:
        """Unfiltered monitoring rows."""
        return self._keep(
            snap.monitoring_table(
                self.t.snapshot, self.active, self.targets_current, self.t.excluded, self.t.small, self.keys
            )
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Monitoring rows after the category or preset filter."""
        return snap.filter_rows(
            self.monitoring, self.t.presets, self.preset, self.category, self.t.small("category_presets")
        )

    @cached_property
    def totals(self) -> DataFrame:
        """Campaign totals paired from the filtered monitoring rows."""
        return tot.campaign_totals(self.rows, self.counts, self.keys)

    @cached_property
    def manufacturers(self) -> DataFrame:
        """Campaign-to-manufacturer pairs."""
        return config.campaign_manufacturers(self.t.labels)

    @cached_property
    def notes_current(self) -> DataFrame:
        """The analyst note shown per campaign."""
        return config.analyst_notes_current(self.t.notes, self.keys)

    # -- proposals -----------------------------------------------------
    @cached_property
    def rows_10h(self) -> DataFrame:
        """Monitoring rows of the 10-business-hour monitor."""
        return snap.monitor_slice(self.rows, snap.MONITOR_10H)

    @cached_property
    def raw_proposals(self) -> DataFrame:
        """Raw throttle proposals of the 10-hour rows."""
        return prop_ops.raw_proposals(self.rows_10h, self.goal).select(
            "campaign", "threshold", "threshold_kind", "projected_pct", "raw_proposal"
        )

    @cached_property
    def proposals_10h(self) -> DataFrame:
        """Every proposal step for the 10-hour rows, one row per matching totals row."""
        return prop_ops.proposals(
            self.rows_10h, self.totals, self.t.maxed_out, self.goal, self.t.small("maxed_out_campaigns"), self.keys
        )

    @cached_property
    def restricted_proposals(self) -> DataFrame:
        """Proposals after the ordered restrictions, with the deciding rule."""
        return self.proposals_10h.select(
            "campaign", "threshold", "threshold_kind", "raw_proposal", "mtd_pct", "rule", "restricted_proposal"
        )

    @cached_property
    def open_override_proposals(self) -> DataFrame:
        """Final proposals with the subscription and maxed-out override."""
        return self.proposals_10h.select(
            "campaign", "threshold", "threshold_kind", "raw_proposal", "mtd_pct", "rule", "restricted_proposal",
            "is_subscription", "is_maxed_out", "final_proposal",
        )

    @cached_property
    def proposals_all_monitors(self) -> DataFrame:
        """Final proposals computed from every monitor's rows."""
        listed_small = self.t.small("maxed_out_campaigns")
        return prop_ops.proposals(self.rows, self.totals, self.t.maxed_out, self.goal, listed_small).select(
            "campaign", "monitor_name", "threshold_label", "projected_pct", "mtd_pct",
            F.col("final_proposal").alias("proposed_threshold"),
        )

    # -- the guide -----------------------------------------------------
    @cached_property
    def guide_detail(self) -> DataFrame:
        """Guide rows with the current numeric threshold kept alongside."""
        makers = broadcast_if_small(self.manufacturers, small=self.t.small("campaign_labels"))
        notes = broadcast_if_small(self.notes_current, small=self.t.small("analyst_notes"))
        return (
            self.proposals_10h.join(makers, "campaign", "left")
            .join(notes, list(self.keys), "left")
            .withColumnRenamed("final_proposal", "proposed_threshold")
        )

    @cached_property
    def quick_guide(self) -> DataFrame:
        """The guide's 12 columns."""
        return self.guide_detail.select(*GUIDE_COLUMNS)

    def stop_candidates(self) -> DataFrame:
        """Campaigns the guide proposes to stop."""
        return self.quick_guide.where(F.col("proposed_threshold") == STOP).select("campaign", "mtd_pct").distinct()

    def threshold_change_list(self) -> DataFrame:
        """Distinct guide proposals that change the current threshold."""
        proposed = F.col("proposed_threshold")
        changed = proposed.isNotNull() & (F.col("threshold").isNull() | (proposed != F.col("threshold").cast("double")))
        return (
            self.guide_detail.where(changed)
            .select("campaign", "manufacturer", "threshold_label", "proposed_threshold")
            .distinct()
        )

    def category_pacing_summary(self) -> DataFrame:
        """Stops, openings and unchanged rows of the guide per category."""
        p = F.col("proposed_threshold")
        return self.quick_guide.groupBy("category").agg(
            F.count(F.lit(1)).alias("guide_rows"),
            F.count_distinct("campaign").alias("campaigns"),
            F.count(F.when(p == STOP, 1)).alias("stops"),
            F.count(F.when(p == OPEN, 1)).alias("opens"),
            F.count(F.when(p.isNull(), 1)).alias("unchanged"),
        )

    def campaigns_without_manufacturer(self) -> DataFrame:
        """Reported campaigns with no manufacturer label."""
        campaigns = self.monitoring.select("campaign").distinct()
        makers = broadcast_if_small(
            self.manufacturers.select("campaign").distinct(), small=self.t.small("campaign_labels")
        )
        return campaigns.join(makers, "campaign", "left_anti")

    def maxed_out_flags(self) -> DataFrame:
        """Whether each reported campaign is on the maxed-out list."""
        return prop_ops.maxed_out_flags(self.monitoring, self.t.maxed_out, self.t.small("maxed_out_campaigns"))

    # -- outputs as written ------------------------------------------
    def outputs(self) -> dict[str, DataFrame]:
        """The four report datasets, in presentation order."""
        return {
            "quick_guide": order_guide(self.quick_guide),
            "projection_10h": order_rows(snap.monitor_slice(self.rows, snap.MONITOR_10H)),
            "projection_7d": order_rows(snap.monitor_slice(self.rows, snap.MONITOR_7D)),
            "campaign_totals": tot.order_totals(self.totals),
        }


def order_rows(rows: DataFrame) -> DataFrame:
    """Monitoring rows by campaign, ties broken by the remaining columns."""
    return rows.orderBy("campaign", *[F.asc_nulls_last(c) for c in snap.MONITORING_COLUMNS[1:]])


def order_guide(guide: DataFrame) -> DataFrame:
    """Guide rows by category (NULLs last), then campaign, ties broken by the rest."""
    rest = [c for c in GUIDE_COLUMNS if c not in ("category", "campaign")]
    return guide.orderBy(F.asc_nulls_last("category"), "campaign", *[F.asc_nulls_last(c) for c in rest])
