"""Removal of boilerplate lines that spread over many sites.

How many sites hold a line is counted with HyperLogLog sketches, one per line
hash, which merge as partial aggregates. A sketch is only an estimate, so the lines whose
estimate lies near the threshold are counted exactly. A line on at least
``min_sites`` sites is boilerplate: it stays in the document with the smallest
id that has it and goes from all others.

Only built-in column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewise.session import ensure_checkpoint_dir

# A sketch of 2^10 registers is off by more than this share less than once in ten thousand lines.
SKETCH_SIZE, MARGIN = 10, 0.15


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """``(id, site, of_text, at, line)`` of every line that is not blank: hashes of the text and the line, and the line's place."""
    text = F.col(text_col)
    lines = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), F.xxhash64(text).alias("of_text"), F.posexplode(F.split(text, "\n", -1)).alias("at", "text"))
    return lines.where(F.trim("text") != "").select("id", "site", "of_text", "at", F.xxhash64("text").alias("line"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``(line, first_id)`` of the lines on at least ``min_sites`` sites, with the smallest id that has each.

    ``lines`` has the columns ``id``, ``site`` and ``line``. A null site counts for none.
    """
    site = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    spread = (
        lines.groupBy("line")
        .agg(F.min("id").alias("first_id"), F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(SKETCH_SIZE))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN))
        .checkpoint()
    )
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    exact = (
        lines.join(spread.where(~sure).select("line"), "line", "left_semi")
        .groupBy("line").agg(F.count_distinct("site").alias("exact")).where(F.col("exact") >= min_sites)
    )
    return spread.where(sure).select("line", "first_id").union(spread.join(exact, "line", "left_semi").select("line", "first_id"))


def _without_places(items: str, places: str) -> Column:
    """``items`` without those at the ascending ``places``: the stretches between them, put together."""

    def stretch(i: Column) -> Column:
        start = F.coalesce(F.get(places, i - 1) + 1, F.lit(0))
        return F.slice(items, start + 1, F.coalesce(F.get(places, i), F.size(items)) - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), stretch))


def remove_boilerplate(docs: DataFrame, min_sites: int, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text_col``.

    Adds ``n_lines`` (lines before) and ``n_removed``, in place of columns of
    these names. Null texts stay null and have no lines; a text that loses all
    its lines becomes empty. Every row stays, also repeated ones.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, id_col, text_col, site_col)
    boilerplate = boilerplate_lines(lines, min_sites)
    # Equal texts lose the same lines, so rows without an id need no group in common.
    gone = (
        lines.join(boilerplate, "line").where(~F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("id").alias("of_id"), "of_text").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    )
    # The row travels as one column, so its names cannot clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("own_text"))
    rows = rows.join(gone, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("own_text") == F.col("of_text")), "left")
    rows = rows.withColumn("before", F.split(F.col(f"row.`{text_col}`"), "\n", -1))
    rows = rows.withColumn("kept", F.when(F.col("gone").isNull(), F.col("before")).otherwise(_without_places("before", "gone")))
    added = {text_col: F.array_join("kept", "\n"), "n_lines": F.coalesce(F.size("before"), F.lit(0)), "n_removed": F.coalesce(F.size("gone"), F.lit(0))}
    names = [*docs.columns, *(c for c in ("n_lines", "n_removed") if c not in docs.columns)]
    return rows.select(*[added.get(c, F.col(f"row.`{c}`")).alias(c) for c in names])
