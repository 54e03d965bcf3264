"""Importance resampling of documents towards a target text distribution.

A document is seen through its runs of one to three words, hashed into
buckets. A bucket's gain tells how much more frequent it is in the target than
in the corpus, and a document's weight is the sum of the gains of its runs. The
documents kept are those with the highest weight plus Gumbel noise, which draws
without replacement in proportion to the exponentiated weights.

Weights are summed bit by bit: the bucket counts of a document become planes
of one bit a bucket, and so do the sizes of the positive and of the negative
gains. A count plane AND a gain plane leaves the buckets in which both have
their bit; as many times the product of the two bits' values goes into the sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pacewise.llm.batches import small_batches
from pacewise.llm.decontaminate import words_of
from pacewise.session import ensure_checkpoint_dir

BUCKETS = 10_000
LONGEST_RUN = 3
# Documents whose bucket counts are held at a time.
BLOCK = 128


def run_hashes(words: list[bytes]) -> np.ndarray:
    """The CRC-32 of every run of 1 to ``LONGEST_RUN`` consecutive words, joined by one space."""
    spaced = [b" " + w for w in words]
    runs = list(map(crc32, words))
    found = [runs]
    for n in range(1, LONGEST_RUN):
        # The hash of a run goes on into that of the run with one more word.
        runs = list(map(crc32, spaced[n:], runs))
        found.append(runs)
    return np.concatenate([np.array(r, np.int64) for r in found])


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> dict[int, int]:
    """How many runs of all texts fall into each bucket that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in small_batches(batches, column=0):
            for text in batch.column(0):
                counts += np.bincount(run_hashes(words_of(text.as_py())) % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(F.col(text_col).alias("text")).where("text is not null").mapInArrow(run, "bucket bigint, n bigint")
    return {r.bucket: r.n for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    s, t = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    ratios = [float((target.get(b, 0) + 1) * s) / float((corpus.get(b, 0) + 1) * t) for b in range(buckets)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """One plane for each bit of the non-negative ``values``, packed 64 columns to a word."""
    pad = -values.shape[-1] % 64
    padded = np.pad(values, [(0, 0)] * (values.ndim - 1) + [(0, pad)])
    return [np.packbits((padded >> i & 1).astype(np.uint8), axis=-1).view(np.uint64) for i in range(int(values.max(initial=0)).bit_length())]


def summed_gains(counts: np.ndarray, raising: list[np.ndarray], lowering: list[np.ndarray]) -> np.ndarray:
    """For each row of ``counts`` the sum of count times gain; gains come as planes of their positive and negative sizes."""
    total = np.zeros(len(counts), np.int64)
    for i, plane in enumerate(bit_planes(counts)):
        for sign, gains in ((1, raising), (-1, lowering)):
            for j, gain in enumerate(gains):
                total += sign * (np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << (i + j))
    return total


def document_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_features, weight)`` of every row; null texts have no words."""
    shared = docs.sparkSession.sparkContext.broadcast((bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))))
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in small_batches(batches):
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                counts = np.zeros((len(batch), buckets), np.int32)
                words = []
                for row, text in zip(counts, batch.column(1)):
                    own = words_of(text.as_py())
                    row += np.bincount(run_hashes(own) % buckets, minlength=buckets).astype(np.int32)
                    words.append(len(own))
                features = counts.sum(axis=1, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(words, pa.int64()), pa.array(features), pa.array(summed_gains(counts, *shared.value))],
                    ["id", "n_words", "n_features", "weight"],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def numbered(rows: DataFrame, *order: F.Column) -> DataFrame:
    """``rows`` with ``number``, their place from 1 in ``order``, which must tell all rows apart.

    Rows are sorted in ranges, and each range is counted on from those before
    it, so no task sees more than its range.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of these ids are the range, the lower 33 the place in it.
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    sizes = ranged.groupBy("range").count()
    before = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    # One row a range: there are as many as shuffle partitions.
    placed = ranged.join(F.broadcast(before), "range")
    return placed.withColumn("number", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("range", "at", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those most like ``target`` likelier: ``(id_col, n_features, weight, score, rank)``.

    Every row stays; ``rank`` numbers those drawn from 1 and is null for the
    others. Only documents of ``min_words`` words or more count and are drawn.
    The noise depends on ``seed`` and the id alone, so a draw can be repeated; ties go to
    the smaller id. Null texts have no words, and a null id counts as empty text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = (
        document_weights(docs, gains, id_col, text_col)
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
        .withColumn("eligible", F.col("n_words") >= min_words)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    drawn = scored.where("eligible").count() * percent // 100
    ranked = numbered(scored, F.desc("eligible"), F.desc("score"), F.asc("id"), F.asc("row"))
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("number") <= drawn, F.col("number")).alias("rank"))
