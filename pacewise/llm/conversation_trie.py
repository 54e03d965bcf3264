"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns, so those with a common opening lie
side by side. In each sorted range, neighbours are linked by the number of
turns they have in common. The links are taken from the longest opening to the
shortest and joined by union-find: whenever two groups meet, their common
opening is a branching node, and all openings between two meetings have one child.

A range doesn't see the conversations around it. Openings of its first and its last
conversation may go on in other ranges, so they stay open: a range is
contracted to these two conversations and what has gathered along them. The
contracted ranges are merged in the same way, ``fan`` at a time, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.operators.joins import broadcast_if_small
from pacewise.session import ensure_checkpoint_dir

# Bytes that stand for one turn.
TURN = 16
NO_ENDS = hashlib.sha256().hexdigest()
# In place of a digest: the ends lie in several ranges and are digested later.
SPREAD = "spread"
IDS_PER_PIECE = 5_000


@dataclass(slots=True)
class Totals:
    """What is known of a node: its members, and its finished children and what lies below them."""

    members: int = 0
    smallest: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None

    def add(self, other: Totals) -> None:
        self.members += other.members
        if self.smallest is None or (other.smallest is not None and other.smallest < self.smallest):
            self.smallest = other.smallest
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends


@dataclass(slots=True)
class Path:
    """A conversation's turns, and what has gathered at each depth along them."""

    key: bytes
    sizes: list[int]
    held: dict[int, Totals]


@dataclass(slots=True)
class Group:
    """Neighbouring conversations with a common opening of ``depth`` turns; ``below`` are the finished nodes next below it."""

    first: int
    last: int
    depth: int
    totals: Totals
    below: list[dict] = field(default_factory=list)


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two keys have in common at their start."""
    low, high = 0, min(len(a), len(b)) // TURN + 1
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * TURN : middle * TURN] == b[low * TURN : middle * TURN]:
            low = middle
        else:
            high = middle
    return low


def node_id(key: bytes, depth: int) -> bytes:
    return hashlib.md5(key[: depth * TURN]).digest()


def merge_paths(paths: list[Path], whole: bool, named: bool) -> tuple[list[dict], list[Path]]:
    """The finished nodes of sorted neighbours, and the paths that stand for what is still open.

    ``whole`` says that there is nothing around these paths, so every node is
    finished. ``named`` gives nodes their ids, for what was open before.
    """
    nodes: list[dict] = []
    if not paths:
        return nodes, []
    end = len(paths) - 1
    ends = [Path(paths[i].key, paths[i].sizes, {}) for i in ((0, end) if end else (0,))]
    groups = [Group(i, i, len(p.sizes), p.held.pop(len(p.sizes), None) or Totals()) for i, p in enumerate(paths)]

    def rise(group: Group, depth: int) -> None:
        """Close the nodes of ``group`` that are deeper than ``depth``."""
        path = paths[group.first]
        while group.depth > depth:
            totals, below = group.totals, group.below
            group.totals, group.below = Totals(), []
            if whole or (group.first > 0 and group.last < end):
                size = path.sizes[group.depth - 1] if group.depth else 0
                done = Totals(totals.members, totals.smallest, 1, totals.leaves if totals.children else 1, totals.saved + (totals.members - 1) * size)
                node = {
                    "conv_id": totals.smallest, "depth": group.depth, "parent_conv_id": None, "parent": None, "n_convs": totals.members, "n_children": totals.children,
                    "n_leaves": done.leaves, "saved_tokens": done.saved, "ends_sha256": totals.ends or NO_ENDS, "node": node_id(path.key, group.depth) if named else None,
                }
                for child in below:
                    child["parent_conv_id"] = totals.smallest
                nodes.append(node)
                group.totals, group.below = done, [node]
            else:
                for child in below:
                    child["parent"] = node_id(path.key, group.depth)
                ends[0 if group.first == 0 else -1].held[group.depth] = totals
            group.depth -= 1
            for i in (range(group.first, group.last + 1) if named else ()):
                if held := paths[i].held.pop(group.depth, None):
                    group.totals.add(held)

    root = list(range(len(paths)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = [common_turns(a.key, b.key) for a, b in zip(paths, paths[1:])]
    for i in sorted(range(end), key=lambda i: -links[i]):
        a, b = find(i), find(i + 1)
        rise(groups[a], links[i])
        rise(groups[b], links[i])
        root[b] = a
        groups[a].last = groups[b].last
        groups[a].totals.add(groups[b].totals)
        groups[a].below += groups[b].below
        groups[b] = None
    rise(groups[find(0)], -1)
    return nodes, ends


_NODE = [
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("parent", pa.binary()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("node", pa.binary()),
]
_HELD = pa.struct([("depth", pa.int64()), ("members", pa.int64()), ("smallest", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])
# Nodes, open paths (with ``range``) and pieces of id lists (with ``piece``) share one table.
_ROWS = pa.schema([*_NODE, ("range", pa.int64()), ("key", pa.binary()), ("sizes", pa.list_(pa.int64())), ("held", pa.list_(_HELD)), ("piece", pa.string())])
_DDL = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, parent binary, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, node binary, "
    "range bigint, key binary, sizes array<bigint>, held array<struct<depth:bigint,members:bigint,smallest:bigint,children:bigint,leaves:bigint,saved:bigint,ends:string>>, piece string"
)


def _open_rows(paths: list[Path], number: int) -> list[dict]:
    names = _HELD.names
    return [{"range": number, "key": p.key, "sizes": p.sizes, "held": [dict(zip(names, (d, *astuple(t)))) for d, t in p.held.items()]} for p in paths]


def _first_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one sorted range of conversations."""
    rows = ((k, s, i) for b in batches for k, s, i in zip(*(b.column(c).to_pylist() for c in ("key", "sizes", "id"))))
    runs = [(key, same[0][1], [r[2] for r in same]) for key, same in ((k, list(g)) for k, g in groupby(rows, key=lambda r: r[0]))]
    paths, pieces = [], []
    for place, (key, sizes, ids) in enumerate(runs):
        if 0 < place < len(runs) - 1:
            ends = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        else:
            # The neighbouring ranges may have more of the same conversation.
            ends = SPREAD
            for i in range(0, len(ids), IDS_PER_PIECE):
                pieces.append({"node": node_id(key, len(sizes)), "conv_id": ids[i], "piece": ",".join(map(str, ids[i : i + IDS_PER_PIECE]))})
        paths.append(Path(key, sizes, {len(sizes): Totals(len(ids), ids[0], ends=ends)}))
    nodes, left = merge_paths(paths, whole=False, named=False)
    out = nodes + _open_rows(left, TaskContext.get().partitionId()) + pieces
    for i in range(0, len(out), 10_000):
        yield pa.RecordBatch.from_pylist(out[i : i + 10_000], schema=_ROWS)


def _merger(whole: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Merges the open paths of neighbouring ranges."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        paths = [Path(r["key"], r["sizes"], {h.pop("depth"): Totals(**h) for h in r["held"]}) for r in table.to_pylist()]
        nodes, left = merge_paths(sorted(paths, key=lambda p: p.key), whole, named=True)
        return pa.Table.from_pylist(nodes + _open_rows([] if whole else left, key[0].as_py()), schema=_ROWS)

    return merge


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, of its pieces in their order."""
    node, digest = None, None
    out = pa.schema([("ends_of", pa.binary()), ("digest", pa.string())])
    for batch in batches:
        for of, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if of != node:
                if digest:
                    yield pa.RecordBatch.from_pylist([{"ends_of": node, "digest": digest.hexdigest()}], schema=out)
                node, digest = of, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
    if digest:
        yield pa.RecordBatch.from_pylist([{"ends_of": node, "digest": digest.hexdigest()}], schema=out)


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", fan: int = 64) -> DataFrame:
    """Every opening that any conversation has, one row for each: the nodes of the trie.

    ``conversations`` has one row per conversation with an integer id and its turns,
    ``array<struct<role string, text string>>``, in order. Nulls in a turn count as empty text and null
    ``turns`` as none; rows without an id are left out.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's
    (null for the root, which has depth 0); ``n_convs``, ``n_children`` and
    ``n_leaves`` count members, children and the childless nodes from it on down.
    ``saved_tokens`` is what storing each opening once saves below and at the node, in bytes of text.
    ``ends_sha256`` digests the ids, ascending and comma-joined, of the members that end here.

    A turn takes 24 bytes here, whatever its text; a conversation's turns are held in one task.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    part = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    digest = lambda t: F.md5(F.concat(F.octet_length(part(t, "role")).cast("string"), F.lit(":"), part(t, "role"), part(t, "text")))
    rows = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("key"),
        F.transform(turns, lambda t: F.octet_length(part(t, "text")).cast("bigint")).alias("sizes"),
    )
    # The id spreads a conversation that very many repeat over several ranges.
    found = rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_first_forest, _DDL).checkpoint()
    names = [n for n, _ in _NODE]
    inner, left = found.where("depth is not null").select(*names), found.where("range is not null")
    outer = None
    while True:
        last = left.agg(F.max("range")).first()[0] or 0
        whole = last < fan

        merged = left.withColumn("range", F.floor(F.col("range") / fan)).groupBy("range").applyInArrow(_merger(whole), _DDL).checkpoint()
        done = merged.where("depth is not null").select(*names)
        outer = done if outer is None else outer.union(done)
        if whole:
            break
        left = merged.where("range is not null")
    pieces = found.where("piece is not null").select("node", "conv_id", "piece")
    digests = pieces.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digest_pieces, "ends_of binary, digest string")
    outer = outer.join(digests, F.col("node") == F.col("ends_of"), "left").withColumn("ends_sha256", F.when(F.col("ends_sha256") == SPREAD, F.col("digest")).otherwise(F.col("ends_sha256"))).select(*names).checkpoint()
    # Nodes next below one that was open in their range learn its smallest member now.
    parents = broadcast_if_small(outer.select(F.col("node").alias("of"), F.col("conv_id").alias("found")))
    nodes = inner.union(outer)
    below = nodes.where("parent is not null").join(parents, F.col("parent") == F.col("of")).withColumn("parent_conv_id", F.col("found"))
    wanted = [n for n in names if n not in ("parent", "node")]
    return nodes.where("parent is null").select(*wanted).union(below.select(*wanted))
