"""Writers: report datasets under a run stamp, and a small commit log.

Writes are idempotent. A dataset is written with ``overwrite`` to a path
that depends only on its name and the run stamp, so running again with the
same stamp replaces it and other stamps are untouched. Spark's output
committer publishes a dataset only when the whole job succeeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

REPORT_STAMP = "%Y%m%d_%H%M%S"
GEO_STAMP = "%Y%m%d%H%M"


def dataset_path(root: str, stamp: str, name: str) -> str:
    """Folder of one report dataset under its run stamp."""
    return f"{root.rstrip('/')}/{stamp}/{name}"


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the dataset at ``path``. CSV gets a header row."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a dataset written by ``write_dataset``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def row_counts(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """(output, row_count) for each written dataset, counted from what was written."""
    parts = [
        read_dataset(spark, p, fmt).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("output"), "row_count"
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- tables kept by report run ------------------------------------------
def run_stamp(run_at: dt.datetime) -> str:
    """The stamp of a report run, in UTC."""
    return run_at.astimezone(dt.timezone.utc).strftime(REPORT_STAMP)


def write_runs(df: DataFrame, runs: list[dt.datetime], path: str, *partition_by: str) -> None:
    """Replace the rows of ``runs`` in the lasting table at ``path``; the rows of other runs stay.

    ``df`` has the column ``run_at``. Each run also gets a row that only says it
    was written, so a run without rows replaces what it had before.
    """
    spark = df.sparkSession
    written = spark.createDataFrame([(r,) for r in runs], "run_at timestamp")
    utc = F.to_utc_timestamp("run_at", F.current_timezone())
    rows = df.withColumn("is_row", F.lit(True)).unionByName(written, allowMissingColumns=True)
    (
        rows.withColumn("run", F.date_format(utc, "yyyyMMdd_HHmmss"))
        .hint("rebalance", "run", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run", *partition_by)
        .parquet(path)
    )


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of every run in a table written by ``write_runs``."""
    marked = T.StructType(schema.fields + [T.StructField("is_row", T.BooleanType())])
    return spark.read.schema(marked).parquet(path).where("is_row").select(*schema.names)


def rows_by_run(spark: SparkSession, path: str, name: str) -> DataFrame:
    """``(run_at, name)``: how many rows each run has in a table written by ``write_runs``, also if none."""
    return spark.read.schema("run_at timestamp, is_row boolean").parquet(path).groupBy("run_at").agg(F.count("is_row").alias(name))


# -- commit log -------------------------------------------------------
# A folder of small JSON files, one appended per committed step. Appends are
# published atomically by the output committer, so the log never shows a
# step whose data is not yet in place.
_LOG_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("at", T.TimestampType())])


def log_step(spark: SparkSession, log_path: str, *steps: str) -> None:
    """Record that ``steps`` are committed, in one appended file."""
    # Literals need no Python worker, so a nightly run pays little for its entry.
    entries = spark.range(0, 1, numPartitions=1).select(
        F.explode(F.array(*map(F.lit, steps))).alias("step"), F.current_timestamp().alias("at")
    )
    entries.write.mode("append").json(log_path)


def read_if_exists(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", base: str | None = None
) -> DataFrame | None:
    """The dataset at ``path``, or None when nothing has been written there yet.

    ``base`` is the folder of the whole table when ``path`` names some of its partitions.
    """
    reader = spark.read.schema(schema).format(fmt)
    try:
        return (reader.option("basePath", base) if base else reader).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def logged_steps(spark: SparkSession, log_path: str) -> DataFrame:
    """``(step)`` of every commit; no rows when the log does not exist yet."""
    log = read_if_exists(spark, log_path, _LOG_SCHEMA, "json")
    return (log if log is not None else spark.createDataFrame([], _LOG_SCHEMA)).select("step")


def last_step(spark: SparkSession, log_path: str) -> str | None:
    """The greatest step recorded in the log, as text; None before the first."""
    return logged_steps(spark, log_path).agg(F.max("step").alias("last")).first()["last"]
