"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one BPE encoding, so it is enough
to store the *last* token of each prefix: the encoding of the whole piece is
read by walking back from its end. A token may end a prefix if it is a legal
neighbour of the last token of the prefix before it, that is, if merging the
two tokens' bytes gives back the same two tokens. Three things follow:

* appending bytes only extends the table (:func:`extend`);
* after an edit the part before it stays as it is (:func:`replace`);
* the time is linear in the length of a piece, also for very long ones.

``encode`` and ``decode`` apply this to DataFrames. A null text has no
tokens, and decodes to empty bytes. Rows keep their number: repeated rows
give repeated results.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.batches import remembered, small_batches

# The split pattern of the public rank files. White space is spelled out as the
# Unicode property: Python's own class also takes in some control characters.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A space beside other white space: only there can a match cross the space.
_WIDE_GAP = re.compile(r" \s|\s ")
_RARE_SPACE = re.compile(r"[^\S \n]")
# Entries a worker remembers before it starts afresh.
_CACHE_SIZE = 400_000

Ranks = dict[bytes, int]


def read_ranks(spark: SparkSession, path: str | None = None) -> Ranks:
    """Token bytes and their ids from a rank file (base64 token, blank, id per line).

    The default is the multilingual 50k file in the folder named by TOKENIZER_DIR.
    """
    path = path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    if path.startswith("file://"):
        with open(path.removeprefix("file://")) as f:
            lines = f.read().splitlines()
    else:
        lines = [r.value for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class Vocabulary:
    """The merge rules of a rank file, and what a worker has learnt from them."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        # The longest token that ends in each four bytes.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            if len(token) > 3:
                self.reach[token[-4:]] = max(len(token), self.reach.get(token[-4:], 0))
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}

    def split(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``, which has two bytes or more."""
        if token not in self.halves:
            parts, never = [token[i : i + 1] for i in range(len(token))], len(self.ranks) + 1
            while len(parts) > 2:
                merges = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
                i = merges.index(best := min(merges))
                if best == never:
                    raise ValueError(f"merges never make the token {token!r}")
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (parts[0], parts[1])
        return self.halves[token]

    def fit(self, left: bytes, right: bytes) -> bool:
        """Whether BPE keeps these two tokens apart when one follows the other.

        Merges happen in rank order, the left one first on a tie. Undoing them
        from the latest shows every pair of parts that ever met at the border;
        the tokens stay apart unless such a pair could merge before the part
        that replaced it was made.
        """
        key = (left, right)
        ranks, result = self.ranks, True
        # When (rank, place) the parts now at the border were merged into larger ones.
        until = (len(ranks) + 1, 0)
        while True:
            across = ranks.get(left + right)
            if across is not None and (across, 1) < until:
                result = False
                break
            a = (ranks[left], 0) if len(left) > 1 else (-1, 0)
            b = (ranks[right], 2) if len(right) > 1 else (-1, 2)
            if a[0] < 0 and b[0] < 0:
                break
            if a > b:
                until, left = a, self.split(left)[1]
            else:
                until, right = b, self.split(right)[0]
        if len(self.neighbours) >= _CACHE_SIZE:
            self.neighbours.clear()
        self.neighbours[key] = result
        return result


def extend(vocabulary: Vocabulary, last: list[bytes], data: bytes) -> list[bytes]:
    """Complete the table of last tokens for all of ``data``.

    ``last[i]`` is the last token of the encoding of ``data[:i + 1]``; entries
    already there are kept, so appended bytes cost only their own length.
    """
    ranks, neighbours, reach = vocabulary.ranks, vocabulary.neighbours, vocabulary.reach
    for end in range(len(last) + 1, len(data) + 1):
        start = end - reach.get(data[end - 4 : end], 3) if end > 3 else 0
        if start < 0:
            start = 0
        while True:
            token = data[start:end]
            if token in ranks:
                if not start:
                    break
                fits = neighbours.get((last[start - 1], token))
                if fits or fits is None and vocabulary.fit(last[start - 1], token):
                    break
            start += 1
        last.append(token)
    return last


def replace(vocabulary: Vocabulary, last: list[bytes], data: bytes, start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
    """Put ``new`` in place of ``data[start:end]``; returns the data and its table.

    The table before the edit is kept. Behind it, entries are computed anew only
    until they agree with the old ones over a longest token's length: from there
    on each depends on the same entries as before.
    """
    edited = data[:start] + new + data[end:]
    table = last[:start]
    shift, same = len(new) - (end - start), 0
    while len(table) < len(edited):
        extend(vocabulary, table, edited[: len(table) + 1])
        old = len(table) - 1 - shift
        if old >= end:
            same = same + 1 if last[old] == table[-1] else 0
            if same >= vocabulary.longest:
                table += last[old + 1 :]
    return edited, table


def tokens(last: list[bytes]) -> list[bytes]:
    """The encoding that a table of last tokens stands for."""
    out, end = [], len(last)
    while end:
        out.append(last[end - 1])
        end -= len(out[-1])
    return out[::-1]


def encode_pieces(vocabulary: Vocabulary, pieces: Iterable[str]) -> dict[str, bytes]:
    """The packed ids (32-bit integers) of each piece.

    In sorted order neighbours share long prefixes, and with them the table's entries.
    """
    ranks, packed = vocabulary.ranks, {}
    last: list[bytes] = []
    before = b""
    for piece in sorted(pieces):
        data = piece.encode()
        if data in ranks:
            packed[piece] = ranks[data].to_bytes(4, sys.byteorder)
            continue
        same = 0
        for a, b in zip(before, data):
            if a != b:
                break
            same += 1
        del last[same:]
        before = data
        extend(vocabulary, last, data)
        packed[piece] = array("i", [ranks[t] for t in tokens(last)]).tobytes()
    return packed


def has_wide_gap(text: str) -> bool:
    """Whether a space lies beside other white space; the usual cases need no search by pattern."""
    if _RARE_SPACE.search(text):
        return _WIDE_GAP.search(text) is not None
    return "  " in text or " \n" in text or "\n " in text


class Encoder:
    """Encodes texts, and remembers the ids of the stretches between single spaces.

    A single space between two other characters always starts a match of the
    split pattern, so a text can be cut there, and most stretches recur.
    """

    def __init__(self, ranks: Ranks):
        self.vocabulary = Vocabulary(ranks)
        self.known: dict[str, bytes] = {}

    def learn(self, stretches: set[str]) -> None:
        """Encode all stretches (each follows a space) that are not known yet."""
        if len(self.known) > _CACHE_SIZE:
            # What this batch needs is likely to be needed again.
            self.known = {s: self.known[s] for s in stretches if s in self.known}
        new = stretches.difference(self.known)
        words = {s for s in new if s.isalpha()}
        mixed = {s: SPLIT.findall(" " + s) for s in new - words}
        pieces = {" " + s for s in words}.union(*mixed.values())
        packed = encode_pieces(self.vocabulary, pieces)
        self.known.update((s, packed[" " + s]) for s in words)
        self.known.update((s, b"".join([packed[p] for p in parts])) for s, parts in mixed.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        # A text with a space beside other white space is encoded as one stretch.
        cut = [[t] if has_wide_gap(t) else t.split(" ") for t in texts]
        self.learn({s for stretches in cut for s in stretches[1:]})
        heads = [SPLIT.findall(stretches[0]) for stretches in cut]
        packed = encode_pieces(self.vocabulary, {p for pieces in heads for p in pieces})
        return [
            b"".join([packed[p] for p in pieces]) + b"".join(map(self.known.__getitem__, stretches[1:]))
            for pieces, stretches in zip(heads, cut)
        ]


def _encoder(shared: Broadcast) -> Encoder:
    return Encoder(shared.value)


def encode(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(id_col, token_ids array<int>)``.

    The ranks go to the executors once, as a broadcast of a file's fixed size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(_encoder, shared)
        for batch in small_batches(batches):
            packed = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "token_ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: Ranks, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the token ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = np.full(max(shared.value.values()) + 1, b"", object)
        for token, rank in shared.value.items():
            token_of[rank] = token
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            texts = [b"".join(token_of[ids.values.to_numpy()]) if ids.is_valid else b"" for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, decoded binary")


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, as lower-case hex."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
