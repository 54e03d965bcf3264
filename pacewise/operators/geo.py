"""Geo targeting lists: validation, rendering and audit tables.

Everything per list is one narrow projection over array columns (no
shuffle); only the ZIP frequency table aggregates across lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.functions.geo import (
    INVALID,
    STATE,
    ZIP,
    count_kind,
    first_invalid_token,
    geo_tokens,
    render_expression,
    token_kind,
)


def _tokens(geo_lists: DataFrame) -> DataFrame:
    return geo_lists.select("list_id", "campaign", geo_tokens(F.col("raw_list")).alias("tokens"))


def geo_expressions(geo_lists: DataFrame) -> DataFrame:
    """Per list: the ContainsAny expression (NULL when invalid) and the first bad token."""
    t = F.col("tokens")
    return _tokens(geo_lists).select(
        "list_id", render_expression(t).alias("expression"), first_invalid_token(t).alias("first_invalid_token")
    )


def geo_tokens_table(geo_lists: DataFrame) -> DataFrame:
    """One row per token with its 1-based position and kind."""
    exploded = _tokens(geo_lists).select("list_id", F.posexplode("tokens").alias("pos", "token"))
    return exploded.select(
        "list_id", (F.col("pos") + 1).cast("int").alias("position"), "token", token_kind(F.col("token")).alias("kind")
    )


def geo_invalid_lists(geo_lists: DataFrame) -> DataFrame:
    """Lists with at least one invalid token: the first one and how many there are."""
    t = F.col("tokens")
    return (
        _tokens(geo_lists)
        .select(
            "list_id",
            "campaign",
            first_invalid_token(t).alias("first_invalid_token"),
            count_kind(t, INVALID).cast("int").alias("invalid_tokens"),
        )
        .where(F.col("invalid_tokens") > 0)
    )


def geo_token_counts(geo_lists: DataFrame) -> DataFrame:
    """Per list: all tokens, ZIPs, states, invalid and distinct tokens."""
    t = F.col("tokens")
    return _tokens(geo_lists).select(
        "list_id",
        F.size(t).cast("int").alias("tokens"),
        count_kind(t, ZIP).cast("int").alias("zips"),
        count_kind(t, STATE).cast("int").alias("states"),
        count_kind(t, INVALID).cast("int").alias("invalid"),
        F.size(F.array_distinct(t)).cast("int").alias("distinct_tokens"),
    )


def geo_zip_frequency(geo_lists: DataFrame) -> DataFrame:
    """How many valid lists, and distinct campaigns among them, target each ZIP."""
    valid = _tokens(geo_lists).where(first_invalid_token(F.col("tokens")).isNull())
    zips = valid.select(
        "list_id", "campaign", F.explode(F.array_distinct(F.filter("tokens", lambda x: token_kind(x) == ZIP))).alias("zip")
    )
    return zips.groupBy("zip").agg(
        F.count_distinct("list_id").alias("lists"), F.count_distinct("campaign").alias("campaigns")
    )
