"""Which campaigns reach the same sessions.

An audience is a campaign's set of sessions. Two campaigns overlap in the
sessions that list both, so pairs are counted from the inverted list: session to
campaigns. Most sessions meet few campaigns, and sessions that meet the same campaigns are
counted together before any pair is formed: the pairs of a set of campaigns are listed
once, weighted by how many sessions have that set. A session that very many
campaigns reach is listed in slices of its campaigns, so that no task forms all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.operators.hits import monitored_campaigns
from pacewise.operators.joins import semi_join_small
from pacewise.session import ensure_checkpoint_dir

# Campaigns of one session that are paired within one row.
SLICE = 256


def campaign_sessions(hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct ``(campaign, session_key)`` of monitored campaigns; NULL and empty keys identify nobody."""
    named = hits.where(F.col("session_key") != "").select("campaign", "session_key")
    return semi_join_small(named, monitored_campaigns(snapshot), "campaign").distinct()


def audience_overlap(hits: DataFrame, snapshot: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Every pair of campaigns that share a session: shared sessions, and their share of the smaller audience."""
    ensure_checkpoint_dir(hits.sparkSession)
    reached = campaign_sessions(hits, snapshot).checkpoint()
    sizes = reached.groupBy("campaign").agg(F.count(F.lit(1)).alias("sessions"))
    # Campaigns are spread over a fixed number of slices by their hash; a slice of one session is at most a task's work.
    slices = 1 + sizes.count() // slice_size
    part = F.pmod(F.xxhash64("campaign"), F.lit(slices))
    lists = reached.groupBy("session_key", part.alias("part")).agg(F.array_sort(F.collect_set("campaign")).alias("campaigns"))
    within = lists.where(F.size("campaigns") > 1).groupBy("campaigns").agg(F.count(F.lit(1)).alias("n"))
    pairs = _pairs(within.select(F.col("campaigns").alias("left"), F.col("campaigns").alias("right"), "n")).where("x < y")
    if slices > 1:
        # Campaigns of different slices meet slice by slice.
        other = lists.select("session_key", F.col("part").alias("other"), F.col("campaigns").alias("right"))
        across = lists.withColumnRenamed("campaigns", "left").join(other, "session_key").where("part < other")
        pairs = pairs.union(_pairs(across.groupBy("left", "right").agg(F.count(F.lit(1)).alias("n"))))
    ordered = pairs.select(F.least("x", "y").alias("campaign_a"), F.greatest("x", "y").alias("campaign_b"), "n")
    shared = ordered.groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("shared_sessions"))
    a, b = (sizes.select(F.col("campaign").alias(f"campaign_{x}"), F.col("sessions").alias(x)) for x in "ab")
    return (
        shared.join(a, "campaign_a").join(b, "campaign_b")
        .select("campaign_a", "campaign_b", "shared_sessions", (F.col("shared_sessions") / F.least("a", "b") * 100).alias("overlap_pct"))
    )


def _pairs(lists: DataFrame) -> DataFrame:
    """``(x, y, n)`` for each campaign of ``left`` with each of ``right``."""
    return lists.select(F.explode("left").alias("x"), "right", "n").select("x", F.explode("right").alias("y"), "n")
