"""A result table kept current by a streaming query, one version per micro-batch.

``foreachBatch`` hands each micro-batch of changed rows to ``upsert_batch``,
which writes a new version (previous version minus the changed keys, plus
the changed rows) and then logs the batch id. A batch that Spark delivers
again after a failure either finds its id logged and is skipped, or rebuilds
the same version from the same previous one, so the table never double
counts. Readers always see the last logged version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacewise.sources.sinks import log_step, logged_steps


def _log(root: str) -> str:
    return f"{root}/commits"


def _version(root: str, batch_id: int) -> str:
    return f"{root}/versions/v={batch_id}"


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return logged_steps(spark, _log(root)).select(F.col("step").cast("bigint").alias("batch"))


def last_version(spark: SparkSession, root: str) -> int | None:
    """The last committed micro-batch, or None before the first."""
    return _batches(spark, root).agg(F.max("batch").alias("last")).first()["last"]


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table as of the last committed micro-batch (empty before the first)."""
    v = last_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version(root, v))


def upsert_batch(batch: DataFrame, batch_id: int, root: str, keys: list[str], before_commit=None) -> DataFrame | None:
    """Fold one micro-batch of changed rows into the table; returns the new version.

    ``before_commit(version, batch_id)`` runs after the version is written and
    before the batch is logged, so outputs derived from the version are in
    place whenever the batch counts as done.
    """
    spark = batch.sparkSession
    batch_col = F.col("batch")
    log = _batches(spark, root).agg(
        F.max(batch_col == batch_id).alias("done"), F.max(F.when(batch_col < batch_id, batch_col)).alias("previous")
    ).first()
    if log["done"]:
        return None
    previous = log["previous"]
    batch = batch.persist()
    try:
        if previous is not None:
            old = spark.read.schema(batch.schema).parquet(_version(root, previous))
            new = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        else:
            new = batch
        new.write.mode("overwrite").parquet(_version(root, batch_id))
    finally:
        batch.unpersist()
    version = spark.read.schema(batch.schema).parquet(_version(root, batch_id))
    if before_commit is not None:
        before_commit(version, batch_id)
    log_step(spark, _log(root), str(batch_id))
    return version
