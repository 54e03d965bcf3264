"""Operators over the hit log, the only large input.

Delivery is counted in distinct sessions: distinct non-NULL session keys,
compared as exact text (case matters, the empty string is a session).
Campaign names are matched as exact text too, so a trailing space or a
lower-case copy of a name is a different campaign.

Distinct counts are computed in two levels: first one row per
``(campaign, session_key)``, then one per campaign. The first shuffle is
keyed by the session as well, so a campaign holding a large share of all
hits is spread over every reducer, and partial aggregation before each
shuffle removes repeats where they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.functions.dates import datekey_range, datekey_to_date, month_bounds
from pacewise.functions.text import name_key
from pacewise.operators.joins import anti_join_small, broadcast_if_small, semi_join_small

HIT_COLUMNS = ["hit_id", "group_name", "portal_session_key", "datekey", "hit_ts", "loaded_at"]


def prepare_hits(raw: DataFrame) -> DataFrame:
    """Normalised hits: campaign, session_key, hit_date (NULL for bad keys) plus the raw columns."""
    return raw.select(
        "hit_id",
        F.col("group_name").alias("campaign"),
        F.col("portal_session_key").alias("session_key"),
        "datekey",
        datekey_to_date(F.col("datekey")).alias("hit_date"),
        "hit_ts",
        "loaded_at",
    )


def monitored_campaigns(snapshot: DataFrame) -> DataFrame:
    """Distinct campaign names of the forecast snapshot, whatever the row."""
    return snapshot.select("campaign").distinct()


def monitored_hits(raw_hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Raw hit rows whose campaign has a forecast; repeats stay repeated."""
    campaigns = monitored_campaigns(snapshot).withColumnRenamed("campaign", "group_name")
    return semi_join_small(raw_hits, campaigns, "group_name").select(*HIT_COLUMNS)


def month_hits(raw_hits: DataFrame, as_of: dt.date) -> DataFrame:
    """Raw hit rows whose day key falls in the calendar month of ``as_of``."""
    start, end = month_bounds(as_of)
    key = F.col("datekey")
    return raw_hits.where(datekey_range(start, end, key) & datekey_to_date(key).between(start, end)).select(
        *HIT_COLUMNS
    )


def _monitored(hits: DataFrame, snapshot: DataFrame, small: bool | None = None) -> DataFrame:
    return semi_join_small(hits, monitored_campaigns(snapshot), "campaign", small=small)


def session_rollup(hits: DataFrame, snapshot: DataFrame, as_of: dt.date, small: bool | None = None) -> DataFrame:
    """One pass over the hits for every per-campaign count the report needs.

    ``hits`` is the output of ``prepare_hits``. Returns one row per monitored
    campaign with at least one hit: ``lifetime_sessions``, ``month_sessions``
    (NULL when it has no hit dated in the month of ``as_of``) and
    ``has_month_hit``. A campaign whose hits all lack a session key still gets
    a row, with count 0. ``small`` says whether the snapshot is known to be
    small enough to broadcast its campaign names (measured when omitted).
    """
    start, end = month_bounds(as_of)
    in_month = F.coalesce(F.col("hit_date").between(start, end), F.lit(False))
    per_session = (
        _monitored(hits.select("campaign", "session_key", "hit_date"), snapshot, small)
        .groupBy("campaign", "session_key")
        .agg(F.max(in_month).alias("in_month"))
    )
    return per_session.groupBy("campaign").agg(
        F.count("session_key").alias("lifetime_sessions"),
        F.count(F.when(F.col("in_month"), F.col("session_key"))).alias("month_count"),
        F.max("in_month").alias("has_month_hit"),
    ).select(
        "campaign",
        "lifetime_sessions",
        F.when(F.col("has_month_hit"), F.col("month_count")).alias("month_sessions"),
        "has_month_hit",
    )


def rollup_by_run(hits: DataFrame, snapshot: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """``session_rollup`` as it stood at each of several report runs, from one pass over the hits.

    At a run, only hits that had arrived by then exist, and its month is the UTC
    month of the run. Each session is reduced to when it first arrived at all and
    in each of the runs' months; counts then add up from run to run. Returns ``run_at``,
    ``campaign``, ``lifetime_sessions`` and ``month_sessions`` for campaigns with a hit by then.
    """
    runs = sorted(runs)
    month_of = [month_bounds(r.astimezone(dt.timezone.utc).date())[0] for r in runs]
    months = sorted(set(month_of))
    arrived = hits.where(F.col("loaded_at") <= F.lit(runs[-1])).select("campaign", "session_key", "hit_date", "loaded_at")
    first = [F.min("loaded_at").alias("ever")]
    first += [F.min(F.when(F.trunc("hit_date", "month") == m, F.col("loaded_at"))).alias(f"month{i}") for i, m in enumerate(months)]
    per_session = _monitored(arrived, snapshot).groupBy("campaign", "session_key").agg(*first)
    scopes = [F.struct(F.lit(None).cast("date").alias("month"), F.col("ever").alias("at"))]
    scopes += [F.struct(F.lit(m).alias("month"), F.col(f"month{i}").alias("at")) for i, m in enumerate(months)]
    times = F.array(*map(F.lit, runs))
    news = per_session.select("campaign", "session_key", F.explode(F.array(*scopes)).alias("s")).where("s.at is not null").select(
        "campaign", "session_key", "s.month", F.size(F.filter(times, lambda r: r < F.col("s.at"))).alias("missed")
    )
    counts = news.groupBy("campaign", "month", "missed").agg(F.count("session_key").alias("n"))
    later = F.slice(F.array(*[F.struct(F.lit(r).alias("run_at"), F.lit(m).alias("of")) for r, m in zip(runs, month_of)]), F.col("missed") + 1, F.lit(len(runs)))
    by_run = counts.select("campaign", "month", "n", F.inline(later)).where("month is null or month = of")
    return by_run.groupBy("run_at", "campaign").agg(
        F.sum(F.when(F.col("month").isNull(), F.col("n"))).alias("lifetime_sessions"),
        F.sum(F.when(F.col("month").isNotNull(), F.col("n"))).alias("month_sessions"),
    )


def active_campaigns(hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Monitored campaigns with at least one hit of any kind."""
    hit_names = hits.select("campaign").where(F.col("campaign").isNotNull())
    return monitored_campaigns(snapshot).join(hit_names.distinct(), "campaign", "left_semi")


def _distinct_sessions(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    per_session = df.select(*keys, "session_key").distinct()
    return per_session.groupBy(*keys).agg(F.count("session_key").alias(out))


def lifetime_sessions(hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Exact distinct sessions per monitored campaign over all its hits."""
    monitored = _monitored(hits.select("campaign", "session_key"), snapshot)
    return _distinct_sessions(monitored, ["campaign"], "lifetime_sessions")


def month_sessions(hits: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Exact distinct sessions per monitored campaign among hits dated in the month.

    A campaign with no hit dated in the month has no row.
    """
    start, end = month_bounds(as_of)
    dated = hits.where(datekey_range(start, end, F.col("datekey")) & F.col("hit_date").between(start, end))
    monitored = _monitored(dated.select("campaign", "session_key"), snapshot)
    return _distinct_sessions(monitored, ["campaign"], "month_sessions")


def daily_sessions(hits: DataFrame) -> DataFrame:
    """Hits (distinct ids) and distinct sessions per campaign and business day."""
    dated = hits.where(F.col("campaign").isNotNull() & F.col("hit_date").isNotNull())
    return dated.groupBy("campaign", "hit_date").agg(
        F.count_distinct("hit_id").alias("hits"),
        F.count_distinct("session_key").alias("sessions"),
    )


# Sketch size for approximate session counts: 2^16 registers once a group is
# large (relative standard error about 0.4%); small groups keep an exact list
# of hashed keys, so their estimates are exact in practice.
SKETCH_LG_K = 16


def approx_sessions(session_key) -> F.Column:
    """Approximate distinct sessions with a mergeable HLL sketch.

    Keys are hashed to 64 bits first, because the sketch skips empty text
    while the empty string is a session here; NULL keys stay NULL and are
    not counted.
    """
    hashed = F.when(session_key.isNotNull(), F.xxhash64(session_key))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_LG_K))


def approx_daily_sessions(hits: DataFrame) -> DataFrame:
    """As ``daily_sessions`` with sessions estimated by a sketch.

    Replays are removed first, so that one sketch is built per campaign and
    day, not per hit.
    """
    dated = hits.where(F.col("campaign").isNotNull() & F.col("hit_date").isNotNull())
    once = dated.groupBy("campaign", "hit_date", "hit_id").agg(F.max("session_key").alias("session_key"))
    return once.groupBy("campaign", "hit_date").agg(
        F.count("hit_id").alias("hits"), approx_sessions(F.col("session_key")).alias("approx_sessions")
    )


def approx_lifetime_sessions(hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Lifetime sessions estimated by a sketch per campaign; partial sketches merge before the shuffle.

    Not for the 100% stop, which needs exact counts.
    """
    monitored = _monitored(hits.select("campaign", "session_key"), snapshot)
    return monitored.groupBy("campaign").agg(approx_sessions(F.col("session_key")).alias("approx_sessions"))


def monthly_sessions_history(hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct sessions per monitored campaign and calendar month of the day key."""
    dated = hits.where(F.col("hit_date").isNotNull()).select(
        "campaign", "session_key", F.trunc("hit_date", "month").alias("month")
    )
    return _distinct_sessions(_monitored(dated, snapshot), ["campaign", "month"], "month_sessions")


def session_pace(hits: DataFrame, snapshot: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lifetime sessions per monitored campaign, and how many of them were first seen from ``start`` to ``end``."""
    per_session = (
        _monitored(hits.select("campaign", "session_key", "hit_date"), snapshot)
        .groupBy("campaign", "session_key")
        .agg(F.min("hit_date").alias("first_day"))
    )
    return per_session.groupBy("campaign").agg(
        F.count("session_key").alias("lifetime_sessions"),
        F.count(F.when(F.col("first_day").between(start, end), F.col("session_key"))).alias("new_sessions"),
    )


def manufacturer_statement(hits: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Delivery per manufacturer and month, and in total (``month`` NULL).

    ``delivered_sessions`` counts a session once for each campaign it reached,
    ``visitors`` once for the manufacturer. Each session goes through one row per campaign and
    month, so the distinct counts spread over all tasks.
    """
    dated = hits.where(F.col("hit_date").isNotNull()).select(
        "campaign", "session_key", F.trunc("hit_date", "month").alias("month")
    )
    labelled = dated.distinct().join(broadcast_if_small(manufacturers), "campaign")
    session = F.col("session_key")
    return labelled.groupingSets(
        [[F.col("manufacturer"), F.col("month")], [F.col("manufacturer")]], F.col("manufacturer"), F.col("month")
    ).agg(
        F.count_distinct("campaign").alias("campaigns"),
        F.count_distinct(F.when(session.isNotNull(), F.struct("campaign", session))).alias("delivered_sessions"),
        F.count_distinct(session).alias("visitors"),
    )


def mtd_session_curve(hits: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-to-date distinct sessions per monitored campaign for each day up to ``as_of``.

    Each session counts from the first day it is seen in the month, so the
    curve is a running sum of first sightings; days without hits are filled.
    """
    start, _ = month_bounds(as_of)
    dated = hits.where(
        datekey_range(start, as_of, F.col("datekey")) & F.col("hit_date").between(start, as_of)
    ).select("campaign", "session_key", "hit_date")
    monitored = _monitored(dated, snapshot)
    # Hits without a session key count for nothing, but give their campaign its days.
    first_seen = (
        monitored.groupBy("campaign", "session_key")
        .agg(F.min("hit_date").alias("first_day"))
        .groupBy("campaign", "first_day")
        .agg(F.count("session_key").alias("new_sessions"))
    )
    # At most one entry per day of the month.
    months = first_seen.groupBy("campaign").agg(F.collect_list(F.struct("first_day", "new_sessions")).alias("seen"))
    days = months.select("campaign", "seen", F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("day"))
    so_far = F.filter("seen", lambda x: x["first_day"] <= F.col("day"))
    total = F.aggregate(so_far, F.lit(0).cast("bigint"), lambda n, x: n + x["new_sessions"])
    return days.select("campaign", "day", total.alias("mtd_sessions"))


def unmonitored_hit_campaigns(hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Campaign names in the hit log without any forecast, with their delivery."""
    named = hits.where(F.col("campaign").isNotNull())
    unmatched = anti_join_small(named, monitored_campaigns(snapshot), "campaign")
    return unmatched.groupBy("campaign").agg(
        F.count_distinct("hit_id").alias("hits"),
        F.count_distinct("session_key").alias("sessions"),
        F.min("hit_ts").alias("first_hit_ts"),
        F.max("hit_ts").alias("last_hit_ts"),
    )


def campaign_name_mismatches(hits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Hit-log names that miss a forecast campaign only by case or surrounding white space."""
    named = hits.where(F.col("campaign").isNotNull())
    campaigns = monitored_campaigns(snapshot)
    unmatched = (
        anti_join_small(named, campaigns, "campaign")
        .groupBy("campaign")
        .agg(F.count_distinct("hit_id").alias("hits"))
        .select(F.col("campaign").alias("group_name"), "hits", name_key(F.col("campaign")).alias("k"))
    )
    keyed = broadcast_if_small(campaigns.select("campaign", name_key(F.col("campaign")).alias("k")))
    return unmatched.join(keyed, "k").select("group_name", "campaign", "hits")


def late_hits(raw_hits: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Distinct hits that arrived more than ``lateness_hours`` after they happened."""
    micros = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("hit_ts"))
    late = raw_hits.where(micros > F.lit(int(lateness_hours * 3_600_000_000)))
    return late.dropDuplicates(["hit_id"]).select(
        "hit_id",
        "group_name",
        "datekey",
        "hit_ts",
        "loaded_at",
        (micros / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )
