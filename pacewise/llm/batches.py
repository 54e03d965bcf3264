"""Memory of Python workers: smaller Arrow batches, and what is kept from one task to the next."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast


@functools.lru_cache(maxsize=1)
def remembered[T](build: Callable[[Broadcast], T], shared: Broadcast) -> T:
    """What ``build`` makes of a broadcast, kept for a worker's next tasks.

    A worker keeps one such thing at a time, so the next operator has the memory of the last one.
    """
    return build(shared)


def small_batches(batches: Iterable[pa.RecordBatch], column: int = 1, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text in ``column``, or of one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(lengths) - 1) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)
