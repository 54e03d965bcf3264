"""Turns raw documents into tokenized training data, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all documents it is given, and
returns the documents that go on, with their columns; the last one returns
their tokens. ``sf_dir`` holds the side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm import bpe, decontaminate, lines, simhash, toxicity
from pacewise.llm.queries import MIN_SITES, TOXIC_SCORE, fit_toxicity, read_table
from pacewise.operators.joins import broadcast_if_small
from pacewise.session import ensure_checkpoint_dir, run_folder


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with a ``key`` of its own (ids may be null or repeat), its ``doc_id`` and its ``text``.

    A row read from a file is known by its place there; other rows are written first.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("key")
    try:
        return docs.select(whole, place, "doc_id", "text")
    except AnalysisException:
        folder = run_folder(spark, "rows")
        docs.select(whole).write.parquet(folder)
        return spark.read.parquet(folder).select("row", place, "row.doc_id", "row.text")


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for the ``key``s in ``rejected``; few of them are sent to the documents, not the other way round."""
    ensure_checkpoint_dir(keyed.sparkSession)
    return keyed.join(broadcast_if_small(rejected.checkpoint()), "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't find toxic."""
    keyed = _keyed(spark, docs)
    scored = toxicity.score_toxicity(keyed, fit_toxicity(docs, read_table(spark, sf_dir, "labels")), id_col="key")
    return _without(keyed, scored.where(F.col("score") >= TOXIC_SCORE).select("key"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share; ``n_chars`` follows the text."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    cleaned = lines.remove_boilerplate(docs.select(whole, "doc_id", "text", "source"), MIN_SITES)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cleaned.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; those without an id come last."""
    keyed = _keyed(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key").alias("place")
    groups = simhash.near_duplicates(keyed.select(place, "text"), words=4, max_bits=4, id_col="place")
    return _without(keyed, groups.where("component_id.key <> place.key").select("place.key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    keyed = _keyed(spark, docs)
    found = decontaminate.find_passages(keyed, read_table(spark, sf_dir, "benchmark"), id_col="key")
    return _without(keyed, found.where("n_hit > 0").select("key"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, token_ids)`` of every document."""
    return bpe.encode(docs, bpe.read_ranks(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
