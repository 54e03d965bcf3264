"""Do live triggers carry the newest ZIP and state lists?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewise.functions.geo import first_invalid_token, geo_tokens
from pacewise.operators.joins import broadcast_if_small

# A geo clause; its quoted body is captured. White space may surround brackets, commas and quoted texts.
GEO_CLAUSE = r'(?U)ContainsAny\s*\(\s*PatientAnswer\s*\(\s*"Contact\.CityStateZip"\s*\)\s*,\s*"([^"]*)"\s*,\s*"\|"\s*\)'
_EDGES = r"(?U)\A[\s,]+|[\s,]+\z"


def clause_tokens(text: Column) -> Column:
    """The distinct tokens of all geo clauses of a trigger text; NULL without a clause."""
    bodies = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(GEO_CLAUSE), F.lit(1))
    tokens = F.flatten(F.transform(bodies, lambda b: F.split(b, r"\|", -1)))
    stripped = F.transform(tokens, lambda t: F.regexp_replace(t, _EDGES, ""))
    return F.when(F.size(bodies) > 0, F.array_distinct(F.filter(stripped, lambda t: t != "")))


def current_lists(geo_lists: DataFrame) -> DataFrame:
    """``(campaign, list_id, wanted)``: the tokens of each campaign's newest valid list (ties: the greatest id)."""
    lists = geo_lists.where("campaign is not null").select("campaign", "list_id", "created_at", geo_tokens(F.col("raw_list")).alias("tokens"))
    valid = lists.where(first_invalid_token(F.col("tokens")).isNull())
    newest = valid.groupBy("campaign").agg(F.max(F.struct("created_at", "list_id", "tokens")).alias("m"))
    return newest.select("campaign", "m.list_id", F.array_distinct("m.tokens").alias("wanted"))


def geo_trigger_audit(geo_lists: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per distinct campaign and trigger text: is its geo targeting current, outdated or absent, and by how many tokens?"""
    triggers = snapshot.select("campaign", F.col("datediffs").alias("trigger_text")).distinct()
    found = triggers.join(broadcast_if_small(current_lists(geo_lists)), "campaign").withColumn("found", clause_tokens(F.col("trigger_text")))
    carried = F.coalesce("found", F.array().cast("array<string>"))
    counted = found.select(
        "campaign", "trigger_text", "list_id", "found",
        F.size(F.array_except("wanted", carried)).cast("bigint").alias("missing_tokens"),
        F.size(F.array_except(carried, "wanted")).cast("bigint").alias("extra_tokens"),
    )
    status = (
        F.when(F.col("found").isNull(), "absent")
        .when((F.col("missing_tokens") == 0) & (F.col("extra_tokens") == 0), "current")
        .otherwise("outdated")
    )
    return counted.select("campaign", "trigger_text", "list_id", status.alias("status"), "missing_tokens", "extra_tokens")
