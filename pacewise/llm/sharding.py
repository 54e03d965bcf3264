"""Byte-balanced shards by Karmarkar-Karp differencing.

Groups of documents that must stay together are indivisible. Differencing
starts from one partial partition per piece and keeps combining the two with
the largest spread, one in opposite order to the other, so that large sums
meet small ones. What is left is far closer to balance than filling shards
greedily.

The pieces are bounded whatever the corpus: small groups are first thrown
together into a fixed number of buckets by their hash, and only groups larger
than an average bucket (there can be no more of them than buckets) are pieces
by themselves.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

BUCKETS = 8192


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size after one round of differencing."""
    if not sizes:
        return []
    # A partial partition: spread, number, and per shard its sum and pieces (as a linked pair).
    heap = [(-size, i, [(0, None)] * (shards - 1) + [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        both = [(x + y, p if q is None else q if p is None else (p, q)) for (x, p), (y, q) in zip(a, reversed(b))]
        both.sort(key=lambda s: s[0])
        heapq.heappush(heap, (both[0][0] - both[-1][0], number, both))
        number += 1
    shard_of = [0] * len(sizes)
    for shard, (_, pieces) in enumerate(heap[0][2]):
        left = [] if pieces is None else [pieces]
        while left:
            piece = left.pop()
            if isinstance(piece, tuple):
                left += piece
            else:
                shard_of[piece] = shard
    return shard_of


def karmarkar_karp(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, so that the shards' sums differ little.

    Differencing is tightest between two shards, so after the round over all of
    them the fullest and the emptiest are differenced again while that helps.
    A shard that a single piece fills is left alone.
    """
    shard_of = difference(sizes, shards)
    pieces: list[list[int]] = [[] for _ in range(shards)]
    for piece, shard in enumerate(shard_of):
        pieces[shard].append(piece)
    sums = [sum(sizes[p] for p in own) for own in pieces]
    for _ in range(20 * shards):
        low = min(range(shards), key=sums.__getitem__)
        high = max((s for s in range(shards) if len(pieces[s]) > 1), key=sums.__getitem__, default=low)
        both = pieces[low] + pieces[high]
        halves = difference([sizes[p] for p in both], 2) if high != low else []
        new = [[p for p, h in zip(both, halves) if h == side] for side in (0, 1)]
        totals = [sum(sizes[p] for p in own) for own in new]
        if abs(totals[0] - totals[1]) >= sums[high] - sums[low]:
            break
        for shard, own, total in zip((low, high), new, totals):
            pieces[shard], sums[shard] = own, total
    for shard, own in enumerate(pieces):
        for piece in own:
            shard_of[piece] = shard
    return shard_of


def balanced_shards(docs: DataFrame, shards: int, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Shard and place of every row: ``(id_col, size, text_crc32, shard, slot)``.

    ``size`` is the UTF-8 length of the text plus ``overhead`` bytes; null
    texts have the length 0. Rows with equal texts stay together. ``slot``
    numbers the rows of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(overhead)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("grp"),
    )
    rows = rows.withColumn("bucket", F.pmod("grp", F.lit(buckets)).cast("int"))
    groups = rows.groupBy("grp", "bucket").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = F.col("size") > total / buckets
    pieces = (
        groups.groupBy("bucket", F.when(heavy, F.col("grp")).alias("heavy")).agg(F.sum("size").alias("size"))
        .orderBy("bucket", "heavy").collect()
    )
    shard_of = karmarkar_karp([p["size"] for p in pieces], shards)
    spark = docs.sparkSession
    placed = spark.createDataFrame([(p["bucket"], p["heavy"], s) for p, s in zip(pieces, shard_of)], "bucket int, heavy bigint, shard int")
    # At most twice `buckets` rows, so both sides are safe to broadcast.
    alone = F.broadcast(placed.where("heavy is not null").select(F.col("heavy").alias("grp"), F.col("shard").alias("own")))
    shared = F.broadcast(placed.where("heavy is null").select("bucket", F.col("shard").alias("common")))
    sharded = rows.join(alone, "grp", "left").join(shared, "bucket", "left").withColumn("shard", F.coalesce("own", "common"))
    # Numbering a whole shard in one task would not scale: number cells of it, and add the rows of the cells before.
    sharded = sharded.withColumn("cell", F.pmod(F.xxhash64("id", "grp"), F.lit(buckets)).cast("int"))
    counts = sharded.groupBy("shard", "cell").count()
    before = counts.select("shard", "cell", (F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "size", "text_crc32"))
    return (
        sharded.select("id", "size", "text_crc32", "shard", "cell", within.alias("place"))
        .join(before, ["shard", "cell"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )
