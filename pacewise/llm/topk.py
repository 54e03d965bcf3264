"""Exact top-k inner-product search over an impact-ordered index.

Vectors are lists of integers. Each task indexes its own rows: for every
dimension, the rows are cut into posting segments by quantised value. A search
takes the segments in descending order of impact, that is, of how much they can
still add to a score, and adds their quantised values to the running scores. It stops once these
prove that no more than a few rows can be among the best k: by the Cauchy-Schwarz
inequality, a row's score differs from its running score by no more than the
length of the query times the length of what is unread or rounded in the row.
All rows that can still be members are then scored exactly.

Queries are handled together in blocks, so a block's running scores fit in
memory and each posting segment is read once for the whole block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Queries sent to the executors in one pass over the rows.
PASS_QUERIES = 8192
# Rows of one index, and queries scored against it at once.
INDEX_ROWS, BLOCK_QUERIES = 4096, 256


class ImpactIndex:
    """Posting segments of a block of vectors, by descending magnitude.

    A value is quantised to the middle of one of ``levels`` equal steps of its
    magnitude, so a posting is off by at most half a step. All postings of one
    level are kept together as a sheet of rows by dimensions, zero elsewhere.
    """

    def __init__(self, vectors: np.ndarray, levels: int = 16):
        self.vectors = vectors.astype(np.int64)
        largest = int(np.abs(self.vectors).max(initial=0))
        step = largest // levels + 1
        level = np.abs(self.vectors) // step
        impacts = np.sign(self.vectors) * (level + 0.5) * step
        # Per level its postings, and for each row the length of what is then still unknown.
        self.sheets: list[tuple[np.ndarray, np.ndarray]] = []
        unknown = self.vectors.astype(np.float64)
        for l in range(int(level.max(initial=0)), -1, -1):
            postings = np.where(level == l, impacts, 0)
            unknown -= postings
            self.sheets.append((postings, np.sqrt((unknown**2).sum(axis=1))))

    def search(self, queries: np.ndarray, k: int, own: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query: its number, the rows that may be among its best ``k``, and their exact scores.

        ``own`` lists rows and the numbers of the queries that they are no answer to.
        """
        n, asked = len(self.vectors), queries.T.astype(np.float64)
        lengths = np.sqrt((asked**2).sum(axis=0))
        scores, possible = np.zeros((n, len(queries))), np.ones((n, len(queries)), bool)
        for postings, unknown in self.sheets:
            scores += postings @ asked
            if n > k:
                # A little more than the bound, for what floating point rounds off.
                slack = np.outer(unknown, lengths) * (1 + 1e-9) + 1e-6 * (1 + np.abs(scores))
                least = scores - slack
                least[own] = -np.inf
                floor = np.partition(least, n - k, axis=0)[n - k]
                possible = scores + slack >= floor
                if possible.sum(axis=0).max() <= 4 * k + 16:
                    break
        possible[own] = False
        for q, query in enumerate(queries.astype(np.int64)):
            rows = np.flatnonzero(possible[:, q])
            yield q, rows, self.vectors[rows] @ query


def _own_rows(ids: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the id of a query, and the number of that query; ids may repeat among the rows."""
    order = np.argsort(ids, kind="stable")
    first, last = (np.searchsorted(ids, asked, side, sorter=order) for side in ("left", "right"))
    counts = last - first
    at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return order[at], np.repeat(np.arange(len(asked)), counts)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``(query_id, rank, id_col, score)``.

    Both tables have an id and a list of integers. A row is no answer to the
    query with its own id; ties go to the smaller id; with fewer than ``k``
    other rows all are returned. A query id that repeats is asked once, with its
    smallest vector; a row that repeats is as many answers. A query is compared with the rows of its own
    length. Rows with a null id or vector or a null component take no part.

    Each pass sends a bounded number of queries to all rows; more queries take
    more passes, so the query set may grow with the corpus.
    """
    ready = F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())
    pick = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("v")).where(ready)
    rows, asked = pick(vectors), pick(queries).groupBy("id").agg(F.min("v").alias("v"))
    n = asked.count()
    passes = 1 + n // PASS_QUERIES
    found = None
    for p in range(passes):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == p).collect() if n else []
        part = _one_pass(rows, [(r.id, r.v) for r in block], k)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _one_pass(rows: DataFrame, queries: list[tuple[int, list[int]]], k: int) -> DataFrame:
    by_size: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for query in queries:
        by_size[len(query[1])].append(query)
    # The ids and vectors of the queries of each length.
    asked_by_size = {
        size: (np.array([q[0] for q in same], np.int64), np.array([q[1] for q in same], np.int64).reshape(len(same), size))
        for size, same in by_size.items()
    }
    shared = rows.sparkSession.sparkContext.broadcast(asked_by_size)

    def blocks(batches: Iterator[pa.RecordBatch], sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The rows of a task in blocks of one index and one length each."""
        held: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        counts: Counter[int] = Counter()

        def block(size: int) -> tuple[int, np.ndarray, np.ndarray]:
            """Takes at most one index of rows from those held."""
            ids, values = (np.concatenate(parts) for parts in held.pop(size))
            counts[size] -= min(counts[size], INDEX_ROWS)
            if counts[size]:
                held[size] = [ids[INDEX_ROWS:]], [values[INDEX_ROWS:]]
            return size, ids[:INDEX_ROWS], values[:INDEX_ROWS]

        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.intersect1d(lengths, list(sizes)).tolist():
                fits = lengths == size
                ids, values = held.setdefault(size, ([], []))
                ids.append(batch.column(0).to_numpy()[fits])
                values.append(batch.column(1).filter(pa.array(fits)).flatten().to_numpy().reshape(int(fits.sum()), size))
                counts[size] += len(ids[-1])
                while counts[size] >= INDEX_ROWS:
                    yield block(size)
            # Rows of many lengths are not held until each length fills an index.
            while counts.total() >= 4 * INDEX_ROWS:
                yield block(max(counts, key=counts.get))
        for size in list(held):
            yield block(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_by_size = shared.value
        if not asked_by_size:
            return
        for size, ids, values in blocks(batches, asked_by_size):
            query_ids, matrix = asked_by_size[size]
            index = ImpactIndex(values)
            for at in range(0, len(query_ids), BLOCK_QUERIES):
                asked = query_ids[at : at + BLOCK_QUERIES]
                out: list[tuple[np.ndarray, ...]] = []
                for q, members, scores in index.search(matrix[at : at + BLOCK_QUERIES], k, _own_rows(ids, asked)):
                    best = np.lexsort((ids[members], -scores))[:k]
                    out.append((np.full(len(best), asked[q]), ids[members][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    return rows.mapInArrow(run, "query_id bigint, id bigint, score bigint")
