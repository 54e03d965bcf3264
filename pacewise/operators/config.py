"""Operators over the small configuration tables.

Keyed settings (custom targets, analyst notes) keep their history; the
setting in force is the latest non-NULL one. Picking it is one aggregation:
the maximum of ``struct(time, value)`` gives the latest time and, among
values sharing it, the greatest value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.operators.joins import anti_join_small

MANUFACTURER = "Manufacturer"


def _latest(df: DataFrame, keys: tuple[str, ...], value: str, time: str) -> DataFrame:
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))).alias("m"))
        .select(*keys, F.col("m.v").alias(value))
    )


def custom_targets_current(custom_targets: DataFrame, keys: tuple[str, ...] = ("campaign",)) -> DataFrame:
    """The custom monthly target in force per campaign (latest set_at; ties: largest)."""
    return _latest(custom_targets, keys, "custom_target", "set_at")


def analyst_notes_current(notes: DataFrame, keys: tuple[str, ...] = ("campaign",)) -> DataFrame:
    """The current note per campaign (latest noted_at; ties: greatest text), kept byte for byte."""
    return _latest(notes, keys, "analyst_note", "noted_at")


def _conflicts(df: DataFrame, source: str, value: str, time: str) -> DataFrame:
    per_time = (
        df.where(F.col(value).isNotNull())
        .groupBy("campaign", time)
        .agg(F.count_distinct(value).alias("n"))
    )
    latest = per_time.groupBy("campaign").agg(F.max(F.struct(F.col(time), F.col("n"))).alias("m"))
    return latest.where(F.col("m.n") >= 2).select(
        F.lit(source).alias("source"), "campaign", F.col("m.n").cast("bigint").alias("value_count")
    )


def config_conflicts(custom_targets: DataFrame, notes: DataFrame) -> DataFrame:
    """Campaigns whose current custom target or note is ambiguous: several values at the latest time."""
    return _conflicts(custom_targets, "custom_targets", "custom_target", "set_at").unionByName(
        _conflicts(notes, "analyst_notes", "analyst_note", "noted_at")
    )


def stale_config_entries(snapshot: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Configuration rows naming campaigns that no forecast row has, per source table."""
    campaigns = snapshot.select("campaign")
    parts = [
        anti_join_small(df.groupBy("campaign").agg(F.count(F.lit(1)).alias("rows")), campaigns, "campaign").select(
            F.lit(source).alias("source"), "campaign", "rows"
        )
        for source, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def preset_categories(presets: DataFrame, preset: str) -> DataFrame:
    """Distinct categories of a named preset; the preset name matches in any case."""
    return presets.where(F.lower(F.col("preset")) == preset.lower()).select("category").distinct()


def campaign_manufacturers(labels: DataFrame, category: str = MANUFACTURER) -> DataFrame:
    """Distinct (campaign, manufacturer) from labels of exactly that category."""
    return (
        labels.where(F.col("label_category") == category)
        .select(F.col("group_name").alias("campaign"), F.col("label_name").alias("manufacturer"))
        .distinct()
    )


def multi_manufacturer_campaigns(manufacturers: DataFrame) -> DataFrame:
    """Campaigns labelled with two or more manufacturers."""
    return (
        manufacturers.groupBy("campaign")
        .agg(F.count_distinct("manufacturer").alias("manufacturers"))
        .where(F.col("manufacturers") >= 2)
    )
