"""SimHash near-duplicates, found by pigeonring filtering.

A fingerprint has 64 bits; two documents are near copies if their
fingerprints differ in at most ``max_bits`` of them. The bits are cut into a
ring of ``max_bits + equal`` segments. If the whole ring differs in at most
``max_bits`` bits, then

* at least ``equal`` segments are equal, which gives the join keys, and
* from some segment on, every chain of consecutive segments stays within its
  proportional share of the budget (a chain of ``k`` of ``m`` segments
  differs in at most ``k * max_bits / m`` bits). Such a chain starts at an
  equal segment, so the pairs that a key brings together need this check only
  from the key's own segments.

Most chance candidates fail the chain check before the full distance is taken.
More equal segments make more and longer keys: ``equal`` grows with the number of
fingerprints, so that few of them share a key by chance.

A key that very many fingerprints share (a large family of near copies) would
give a square of pairs. The fingerprints of such keys are linked through what
lies between them instead: two of them are within ``max_bits`` exactly if
flipping at most half as many bits in each can make them equal. Each is listed
under all its flips, and everything listed in one place is linked to the
smallest there, so the work stays in proportion to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewise.llm.components import connected_components
from pacewise.session import ensure_checkpoint_dir

SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's shingles, as a signed integer.

    A-Z are lower-cased, words are what ASCII white space separates, and a
    shingle is ``words`` of them joined by a space (a shorter text is one
    shingle). A bit is set if it is in more than half of the shingles' hashes.
    Null and blank texts have the fingerprint zero.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1).tolist()
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[words - 1 :])] or [digest(joined, SEED)]
    votes, block = np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(hashes), block):
        rows = np.array(hashes[i : i + block], ">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint bigint)`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def equal_segments(rows: int, max_bits: int) -> int:
    """How many segments a key needs so that ``rows`` fingerprints rarely share one by chance."""
    equal = 2
    while equal < 5 and 64 * equal // (max_bits + equal) < rows.bit_length():
        equal += 1
    return equal


def _segments(m: int) -> list[int]:
    """The bit masks of a ring's ``m`` segments, as signed 64-bit integers."""
    edges = [64 * i // m for i in range(m + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [x - (1 << 64) if x >> 63 else x for x in masks]


def _chain_from(start: int, difference: Column, masks: list[int], max_bits: int) -> Column:
    """Whether each chain of segments from ``start`` on stays within its share of the budget."""
    m, mask, within = len(masks), 0, F.lit(True)
    for k in range(1, m):
        mask |= masks[(start + k - 1) % m]
        within &= F.bit_count(difference.bitwiseAND(F.lit(mask))) <= k * max_bits // m
    return within


def links(prints: DataFrame, max_bits: int, crowd: int = 2000, equal: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that join the distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one distinct column ``fingerprint``. All pairs are given,
    except among the fingerprints of a key that more than ``crowd`` of them
    share: those get enough links to reach each other. ``equal`` is the number of
    segments in a key, by default what the number of fingerprints asks for.
    """
    equal = equal or equal_segments(prints.count(), max_bits)
    masks = _segments(max_bits + equal)
    # "choice" is the number of the segments chosen for a key.
    choices = list(combinations(range(len(masks)), equal))
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(sum(masks[s] for s in c))).alias("bits")) for i, c in enumerate(choices)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    crowded = keyed.groupBy("choice", "bits").count().where(F.col("count") > crowd).select("choice", "bits").checkpoint()
    spread = keyed.join(crowded, ["choice", "bits"], "left_anti")
    left, right = spread.withColumnRenamed("fingerprint", "a"), spread.withColumnRenamed("fingerprint", "b")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for start in range(len(masks)):
        with_start = [i for i, c in enumerate(choices) if start in c]
        chains |= left["choice"].isin(with_start) & _chain_from(start, difference, masks, max_bits)
    near = (
        left.join(right, (left["choice"] == right["choice"]) & (left["bits"] == right["bits"]) & (F.col("a") < F.col("b")) & chains & (F.bit_count(difference) <= max_bits))
        .select("a", "b")
    )
    if crowded.isEmpty():
        return near
    dense = keyed.join(crowded, ["choice", "bits"], "left_semi").select("fingerprint").distinct()
    return near.union(links_between(dense, max_bits))


def links_between(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect fingerprints within ``max_bits``, by the values that lie between them."""
    bits = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    half, rest = (max_bits + 1) // 2, max_bits // 2

    def flips(n: int) -> Column:
        masks = [0]
        for k in range(1, n + 1):
            masks += [int(np.bitwise_xor.reduce(np.array(c, np.int64))) for c in combinations(bits, k)]
        return F.transform(F.array(*map(F.lit, masks)), lambda m: m.bitwiseXOR(F.col("fingerprint")))

    near = prints.select("fingerprint", F.explode(flips(rest)).alias("between"))
    first = near.groupBy("between").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    found = near.join(first, "between").select(F.col("fingerprint").alias("a"), "b")
    if half > rest:
        # An odd distance: one side flips a bit more, and meets the smallest of the other side.
        far = prints.select(F.col("fingerprint").alias("a"), F.explode(flips(half)).alias("between"))
        lowest = near.groupBy("between").agg(F.min("fingerprint").alias("b"))
        found = found.union(far.join(lowest, "between").select("a", "b"))
    return found.where("a <> b").distinct()


def near_duplicates(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near copies: ``(id_col, fingerprint bigint, component_id)``, one row per input row.

    ``component_id`` is the smallest id that a document reaches over links,
    its own included. Equal texts share a fingerprint and so a group. Rows
    with a null id belong to their group but never name it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words, id_col, text_col).checkpoint()
    lowest = prints.groupBy("fingerprint").agg(F.min(id_col).alias("lowest"))
    groups = connected_components(links(prints.select("fingerprint").distinct(), max_bits))
    named = (
        lowest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    of_root = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return prints.join(named.join(of_root, "root").select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")
