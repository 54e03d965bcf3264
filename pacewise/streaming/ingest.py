"""Continuous ingest of arriving hits into the clean hit table.

Two streaming queries read the same source, each with its own checkpoint:

* clean hits: valid rows, deduplicated on ``hit_id`` by streaming state
  (no watermark: a replay is dropped however late it arrives), written per
  micro-batch into ``hit_date=<day>/batch_id=<n>`` partitions;
* quarantine: invalid rows with their reason, every input row once, written
  into ``batch_id=<n>`` partitions.

Each micro-batch overwrites only its own partitions (dynamic partition
overwrite), so a batch that Spark re-runs after a failure replaces its
earlier output instead of adding to it. For a long-running stream the
deduplication state should live in RocksDB (see ``pacewise.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pacewise.functions.dates import datekey_is_valid, datekey_to_date
from pacewise.plans.loads import CLEAN_COLUMNS, CLEAN_SCHEMA, REJECT_COLUMNS, reject_reason


def _write_partitions(path: str, partition_by: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, "batch_id")
            .parquet(path)
        )

    return write


def start_ingest(
    hits_stream: DataFrame,
    table_path: str,
    rejects_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the clean-hit and quarantine queries over a stream of raw hits."""
    valid = F.col("group_name").isNotNull() & datekey_is_valid(F.col("datekey"))
    clean = (
        hits_stream.where(valid)
        .dropDuplicates(["hit_id"])
        .select(
            "hit_id",
            F.col("group_name").alias("campaign"),
            F.col("portal_session_key").alias("session_key"),
            datekey_to_date(F.col("datekey")).alias("hit_date"),
            "hit_ts",
            "loaded_at",
        )
    )
    rejects = hits_stream.select(*REJECT_COLUMNS[:-1], reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    queries = []
    for name, df, path, parts in (
        ("clean", clean, table_path, ["hit_date"]),
        ("rejects", rejects, rejects_path, []),
    ):
        writer = df.writeStream.foreachBatch(_write_partitions(path, parts)).option(
            "checkpointLocation", f"{checkpoint_root}/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


INGESTED_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean hit table written by the ingest stream."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(table_path).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The quarantine written by the ingest stream."""
    schema = T.StructType(
        [
            T.StructField("hit_id", T.LongType()),
            T.StructField("group_name", T.StringType()),
            T.StructField("datekey", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    return spark.read.schema(schema).parquet(rejects_path).select(*REJECT_COLUMNS)
