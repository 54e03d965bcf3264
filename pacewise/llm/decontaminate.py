"""Benchmark passages in documents, found by Wu-Manber search over words.

The test strings are windows of consecutive benchmark words. A search looks at
the last two words of a stretch as long as a test string: a shift table tells
how far it can jump because no test string holds that pair of words nearer to
its end. Where the pair ends a test string, the bucket of that pair gives the
strings to compare word by word. Most documents share few word pairs with a
benchmark, so most positions are never looked at.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A-Z become a-z; everything in ASCII but digits and letters parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

# Benchmark text searched in one pass over the documents; more goes to further passes.
PASS_BYTES = 16 << 20


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


class Patterns:
    """Shift table and buckets for test strings that all have the same number of words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: object) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block : end]
            self.shift[block] = min(self.length - end, self.shift.get(block, self.length))
        self.buckets[window[-self.block :]].setdefault(window, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of each occurrence."""
        length, block, shift = self.length, self.block, self.shift.get
        jump, end, n = length - block + 1, length, len(words)
        while end <= n:
            step = shift(tuple(words[end - block : end]), jump)
            if not step:
                window = tuple(words[end - length : end])
                items = self.buckets[window[-block:]].get(window)
                if items:
                    yield end - length, items
                step = 1
            end += step


def build_patterns(items: list[tuple[object, str]], window: int) -> list[Patterns]:
    """Tables for the windows of all items, one for each length that occurs."""
    tables: dict[int, Patterns] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, Patterns(length))
            for i in range(len(words) - length + 1):
                table.add(words[i : i + length], item)
    return list(tables.values())


@functools.lru_cache(maxsize=1)
def _patterns(shared: Broadcast, window: int) -> list[Patterns]:
    return build_patterns(shared.value, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Benchmark passages in each document, one row per input row.

    Returns ``(id_col, n_words, n_hit, items, spans)``: the number of words,
    of words inside a passage, the ids of the items found, and the passages
    as merged word ranges ``(start, stop)``. An item of fewer than ``window``
    words is searched as a whole; items and texts without words match nothing.
    Items are sent to the executors at most ``pass_bytes`` at a time; a larger
    benchmark takes further passes, whose findings are merged.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes = 1 + size // pass_bytes
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if passes == 1:
        return _one_pass(source, items, item_kind(items), window).withColumnRenamed("id", id_col)
    # Findings of several passes meet by row: ids may be null or repeat.
    source = source.withColumn("id", F.struct("id", F.xxhash64("text").alias("of_text"), F.monotonically_increasing_id().alias("row"))).checkpoint()
    found = None
    for k in range(passes):
        part = _one_pass(source, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k), item_kind(items), window)
        found = part if found is None else found.union(part)
    merged = found.groupBy("id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    joined = F.expr(
        "aggregate(spans, cast(array() as array<struct<start:int,stop:int>>), (done, s) -> "
        "if(size(done) > 0 and s.start <= element_at(done, -1).stop, "
        "concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, s.stop)))), "
        "concat(done, array(s))))"
    )
    return merged.withColumn("spans", joined).select(
        F.col("id.id").alias(id_col), "n_words", F.expr("aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)").alias("n_hit"), "items", "spans"
    )


def item_kind(items: DataFrame) -> str:
    return items.schema["item"].dataType.simpleString()


def _one_pass(source: DataFrame, items: DataFrame, kind: str, window: int) -> DataFrame:
    shared = source.sparkSession.sparkContext.broadcast([(r.item, r.text) for r in items.collect()])
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_words bigint, n_hit bigint, items array<{kind}>, spans array<struct<start:int,stop:int>>"
    item_type = pa.list_(pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string())
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _patterns(shared, window)
        for batch in batches:
            n_words, n_hit, items, spans = [], [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                hits = sorted(((start, start + t.length, found) for t in tables for start, found in t.search(words)), key=lambda h: h[:2])
                ranges: list[dict[str, int]] = []
                for start, stop, _ in hits:
                    if ranges and start <= ranges[-1]["stop"]:
                        ranges[-1]["stop"] = max(stop, ranges[-1]["stop"])
                    else:
                        ranges.append({"start": start, "stop": stop})
                n_words.append(len(words))
                n_hit.append(sum(r["stop"] - r["start"] for r in ranges))
                items.append(sorted({i for h in hits for i in h[2] if i is not None}))
                spans.append(ranges)
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, item_type), pa.array(spans, span_type)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_hit", "items", "spans"])

    return source.mapInArrow(run, schema)
