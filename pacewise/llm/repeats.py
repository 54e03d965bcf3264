"""Removal of word passages that an earlier document already has.

A window is a fixed number of consecutive words. Windows that start in several
documents are found with suffix trees: suffixes that share their first words
lie in one subtree, and the inner nodes as deep as a window are the repeats.

One tree over a corpus would not fit anywhere, so it is cut into groups by words
that its suffixes share. Each window names one short run of its own words (the
one with the smallest hash), so equal windows name the same run and meet in the
same group. First only the runs are counted; only windows whose run occurs in
several documents go on, several neighbouring windows in one stretch of text.
A task then grows the subtree of one group at a time, splitting the suffixes by
longer and longer prefixes until a branch holds a single document or is as deep
as a window. Words are compared as they are, so no hash decides a result.

A run that very many stretches name, in many documents or many times in a few,
would make a group too large for a task.
Its suffixes are split by their longest prefix at once, the whole window: an
aggregate finds the first document of each, and a join, which Spark can split,
brings it to the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.llm.batches import small_batches

# Words of the run that names a group.
RUN = 4
# Windows in one stretch at most, as their marks are the bits of one number.
MOST = 32
# Stretches that name a run at most, for its group to go to one task.
CROWD = 50_000
_BASE = 0x9E3779B97F4A7C15 | 1
_NO_ID = -(1 << 63)
_STRETCH = "run bigint, text binary, ids array<bigint>, starts array<int>"


class _Powers:
    """Powers of the hash base and of its inverse, as far as texts have needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, inverse))
        return self.up[:n], self.down[:n]


_powers = _Powers()


class Words:
    """The words of a text, joined by single spaces, with the runs that name its windows."""

    def __init__(self, text: str | None, window: int):
        parts = (text or "").encode().split()
        self.count, self.window = len(parts), window
        self.data = b" ".join(parts) + b" "
        self.offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)])

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring windows that name the same run: its hash, and the first and last of these windows.

        The lowest bit of the hash is left free.
        """
        run, n = min(RUN, self.window), self.count - self.window + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, int), np.zeros(0, int)
        up, down = _powers.reach(len(self.data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.frombuffer(self.data, np.uint8) * up[:-1])])
        starts, stops = self.offsets[: self.count - run + 1], self.offsets[run:]
        hashes = (sums[stops] - sums[starts]) * down[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        # The smallest hash of each window's runs, from minima over spans that double.
        span, width = 1, self.window - run + 1
        while span < width:
            step = min(span, width - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        changes = np.concatenate([[0], np.flatnonzero(np.diff(hashes)) + 1, [n]])
        if (np.diff(changes) > MOST).any():
            changes = np.union1d(changes, np.arange(0, n, MOST))
        return hashes[changes[:-1]].view(np.int64) & -2, changes[:-1], changes[1:] - 1


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """``(run, id, stretches)``: the runs that each document's windows name, and in how many stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, counts = zip(*(np.unique(Words(t.as_py(), window).stretches()[0], return_counts=True) for t in batch.column(1)))
            ids = np.repeat(batch.column(0).to_numpy(), [len(n) for n in names])
            columns = [pa.array(np.concatenate(names)), pa.array(ids), pa.array(np.concatenate(counts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["run", "id", "stretches"])

    return docs.mapInArrow(run, "run bigint, id bigint, stretches bigint")


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """The text of the windows that name one of their document's ``shared`` runs, but for the crowded ones.

    Documents of one batch that have the same stretch are listed in one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            places: dict[tuple[int, bytes], tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
            for doc, text, shared in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = Words(text.as_py(), window)
                names, first, last = words.stretches()
                chosen = np.isin(names, shared.values.to_numpy())
                starts, stops = words.offsets[first[chosen]].tolist(), (words.offsets[last[chosen] + window] - 1).tolist()
                for name, at, start, stop in zip(names[chosen].tolist(), first[chosen].tolist(), starts, stops):
                    ids, places_in_doc = places[name, words.data[start:stop]]
                    ids.append(doc)
                    places_in_doc.append(at)
            columns = [
                pa.array([k[0] for k in places], pa.int64()), pa.array([k[1] for k in places], pa.binary()),
                pa.array([v[0] for v in places.values()], pa.list_(pa.int64())), pa.array([v[1] for v in places.values()], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["run", "text", "ids", "starts"])

    return docs.mapInArrow(run, _STRETCH)


def _crowded_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(id, start, text)`` of each window that names one of its document's crowded runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=1 << 20):
            ids, places, texts = [], [], []
            for doc, text, shared in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = Words(text.as_py(), window)
                names, first, last = words.stretches()
                chosen = np.isin(names | 1, shared.values.to_numpy())
                for start, stop in zip(first[chosen].tolist(), last[chosen].tolist()):
                    for i in range(start, stop + 1):
                        ids.append(doc)
                        places.append(i)
                        texts.append(words.data[words.offsets[i] : words.offsets[i + window] - 1])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(texts, pa.binary())], ["id", "start", "text"])

    return docs.mapInArrow(run, "id bigint, start int, text binary")


def _covered_in_crowds(windows: DataFrame) -> DataFrame:
    """As ``_covered``, for single windows that any number of documents may share."""
    lowest = windows.groupBy(F.col("text").alias("of_text")).agg(F.min("id").alias("first"))
    later = windows.join(lowest, (F.col("text") == F.col("of_text")) & (F.col("first") < F.col("id")))
    return later.select("id", "start", F.lit(1).cast("bigint").alias("windows"))


def deep_nodes(suffixes: list[tuple[list[bytes], int, int, object]], window: int) -> Iterator[tuple[int, list[object]]]:
    """The repeats among suffixes: the smallest document and all places of each.

    A suffix is ``(words, first, document, place)`` and starts at ``words[first]``.
    The subtree grows by splitting its suffixes by their next words, all at
    once where few are left.
    """
    open_nodes = [(0, suffixes)]
    while open_nodes:
        depth, node = open_nodes.pop()
        if depth == window:
            yield min(s[2] for s in node), [s[3] for s in node]
            continue
        until = window if len(node) <= 64 else min(window, depth + 4)
        branches = defaultdict(list)
        for s in node:
            branches[tuple(s[0][s[1] + depth : s[1] + until])].append(s)
        open_nodes += ((until, b) for b in branches.values() if len(b) > 1)


def _covered(stretches: DataFrame, window: int) -> DataFrame:
    """``(id, start, windows)``: windows from ``start`` on that an earlier document has, as bits."""

    def repeated(group: dict[bytes, tuple[list[int], list[int]]]) -> Iterator[tuple[int, int, int]]:
        """The windows of one group of suffixes that have to go."""
        if len(group) == 1 and len(set(next(iter(group.values()))[0])) == 1:
            return
        suffixes, firsts = [], {}
        for text, (ids, _) in group.items():
            words = text.split()
            firsts[text] = [min(ids)] * (len(words) - window + 1)
            suffixes += [(words, i, firsts[text][0], (firsts[text], i)) for i in range(len(firsts[text]))]
        for first, places in deep_nodes(suffixes, window):
            for lowest, i in places:
                lowest[i] = first
        for text, (ids, starts) in group.items():
            lowest = firsts[text]
            for doc, start in zip(ids, starts):
                bits = sum(1 << i for i, first in enumerate(lowest) if first < doc)
                if bits:
                    yield doc, start, bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, group, out = None, {}, []

        def packed() -> pa.RecordBatch:
            columns = list(zip(*out)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())], ["id", "start", "windows"])

        for batch in batches:
            for run_name, text, ids, starts in zip(*(c.to_pylist() for c in batch.columns)):
                if run_name != name:
                    out += repeated(group) if group else ()
                    name, group = run_name, {}
                known = group.setdefault(text, ([], []))
                known[0].extend(ids)
                known[1].extend(starts)
            yield packed()
            out.clear()
        out += repeated(group) if group else ()
        yield packed()

    return stretches.repartition("run").sortWithinPartitions("run").mapInArrow(run, "id bigint, start int, windows bigint")


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """``(id_col, n_words, n_removed, kept)`` of every row.

    ``kept`` is the text without each word that lies in a window of ``window``
    words (at most 64) which also starts in a document with a smaller id, joined by
    single spaces. Windows are judged on the texts as given. Ids are whole
    numbers; rows with one id count as one document, and rows with a null id
    stay as they are. Null texts have no words. ``crowd`` bounds the stretches
    of text that one task compares at once; it doesn't change the result.
    """
    # Without nulls, both joins below take the same rows, and the texts are shuffled once for both.
    source = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    runs = _runs(source.where(F.col("id") != _NO_ID), window)
    # Crowded runs are marked in the free bit of their names.
    marked = F.col("run").bitwiseOR((F.col("stretches") > crowd).cast("bigint"))
    sizes = runs.groupBy("run").agg(F.count("*").alias("docs"), F.sum("stretches").alias("stretches"))
    common = sizes.where("docs > 1").select("run", marked.alias("marked"))
    shared = runs.select("run", "id").join(common, "run").groupBy(F.col("id").alias("of_id")).agg(F.collect_set("marked").alias("shared"))
    is_crowded = F.exists("shared", lambda x: x.bitwiseAND(F.lit(1)) == 1)
    candidates = source.join(shared, F.col("id") == F.col("of_id")).select("id", "text", "shared")
    covered = _covered(_stretches(candidates, window), window).union(_covered_in_crowds(_crowded_windows(candidates.where(is_crowded), window)))
    marks = covered.groupBy(F.col("id").alias("of_id")).agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept = [], [], []
            for text, starts, windows in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                words = (text or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                for start, bits in zip(starts or (), windows or ()):
                    for i in range(bits.bit_length()):
                        if bits >> i & 1 and start + i + window <= len(words):
                            gone[start + i] += 1
                            gone[start + i + window] -= 1
                stay = np.cumsum(gone)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else [w for w, s in zip(words, stay.tolist()) if s]))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    rows = source.join(marks, F.col("id") == F.col("of_id"), "left").select("id", "text", "starts", "windows")
    return rows.mapInArrow(run, "id bigint, n_words bigint, n_removed bigint, kept string").select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col), "n_words", "n_removed", "kept"
    )
