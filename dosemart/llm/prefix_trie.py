"""Prefix trie of conversations: which openings they share, and what caching those saves.

Conversations become paths of turn digests, equal ones become one path, and the paths
are sorted. Two neighbours share as many turns as their paths have in common: these
are the edges of a union-find that joins neighbours, the deepest edge first. Each join
makes the branching node where two subtrees meet, so a node is complete when its
component rises to its parent.

Every batch of sorted paths is a forest of its own. Only the prefixes of its first and
last path can occur in other batches, too: they are added up over all batches, less what
the edge between two neighbouring batches says was counted twice.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosemart.llm.tables import join_checked, stored

#: Bytes of a turn in a path: a digest of role and text, and the text's length.
_TURN, _LENGTH = 20, 4

_NODE = ("key binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long,"
         " n_children long, n_leaves long, cost long, once long, sequence string")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sequence`` for each conversation of ``turns`` (conv_id, turn, role, text).

    path: the digests of its turns, in their order; sequence: a digest of them all, equal
    for equal conversations. ``conversations`` (conv_id) may name more, without turns.

    A null turn comes first, turns with one number in the order of their digests. A null
    role or text is empty. Rows without a conv_id are left out. Repeated rows are turns
    of their own. Other columns are ignored. A path must fit in memory (20 bytes a turn).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    said = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * _LENGTH, "0")).alias("key"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    keys = F.transform(F.sort_array(F.collect_list("said")), lambda turn: turn["key"])
    return (rows.filter("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(keys, "")).alias("path"))
            .select("conv_id", "path", F.md5("path").alias("sequence")))


def prefix_trie(found: DataFrame) -> DataFrame:
    """The trie of ``found`` (see ``sequences``): a row for each distinct opening.

    conv_id: the smallest conversation with this opening; depth: its turns; parent_conv_id:
    the conv_id of the opening one turn shorter (null for the empty one); n_convs:
    conversations with it; n_children: ways they go on; n_leaves: openings in the subtree,
    itself included, with which nothing goes on; saved_tokens: characters that need not be
    read again if each opening of the subtree is read once; sequence: that of the conversations
    that end here (null if none). Without conversations there are no rows.
    """
    paths = found.groupBy("path", "sequence").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    nodes = stored(paths.repartitionByRange("path").sortWithinPartitions("path")
                   .mapInArrow(_forests, f"{_NODE}, batch long, first binary, last binary"), "forests")
    # One row for each batch of paths.
    edges = (nodes.filter("first is not null")
             .select("first", F.lag("last").over(Window.orderBy("batch")).alias("last"))
             .filter("last is not null").mapInArrow(_counted_twice, _NODE))
    columns = edges.columns
    outer = nodes.filter("key is not null").select(columns).union(edges)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "cost", "once")]
    merged = stored(outer.groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("sequence").alias("sequence")), "merged")
    inner = nodes.filter("key is null").select(columns)
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    below = join_checked(inner.filter("parent is not null").union(merged.select(columns)), parents, "parent", "left")
    rows = below.withColumn("parent_conv_id", F.col("above")).select(columns).union(inner.filter("parent is null"))
    return rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                       (F.col("cost") - F.col("once")).alias("saved_tokens"), "sequence")


def member_digests(found: DataFrame) -> DataFrame:
    """``sequence, ids_sha256``: the SHA-256 of the ids of all conversations with one
    sequence, ascending and parted by commas.

    Ids are sorted and joined in many tasks; only the joined texts of a sequence,
    however many there are, pass through one task, and never lie in memory together.
    """
    texts = stored(found.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id")
                   .sortWithinPartitions("sequence", "conv_id")
                   .mapInArrow(_joined_ids, "sequence string, least long, ids string"), "ids")
    return (texts.repartition("sequence").sortWithinPartitions("sequence", "least")
            .mapInArrow(_digests, "sequence string, ids_sha256 string"))


class _Node:
    __slots__ = ("depth", "path", "conv_id", "n", "children", "leaves", "cost", "once", "sequence",
                 "parent", "into", "key")

    def __init__(self, depth, path, conv_id, n, children=0, leaves=0, cost=0, once=0, sequence=None):
        self.depth, self.path, self.conv_id, self.n = depth, path, conv_id, n
        self.children, self.leaves, self.cost, self.once, self.sequence = children, leaves, cost, once, sequence
        self.parent = self.into = self.key = None

    def raised(self) -> _Node:
        """This node's parent, with no other child yet. The node itself is complete."""
        size = _length(self.path, self.depth)
        self.leaves = self.leaves or 1
        self.cost += self.n * size
        self.once += size
        self.parent = _Node(self.depth - 1, self.path, self.conv_id, self.n, 1, self.leaves, self.cost, self.once)
        return self.parent

    def join(self, other: _Node) -> None:
        """Take in a node of the same opening."""
        other.into = self
        self.conv_id = min(self.conv_id, other.conv_id)
        self.sequence = self.sequence or other.sequence
        for name in ("n", "children", "leaves", "cost", "once"):
            setattr(self, name, getattr(self, name) + getattr(other, name))

    def whole(self) -> _Node:
        """The node that took this one in, or itself."""
        node = self
        while node.into:
            node.into = node.into.into or node.into  # shortens the way for the next search
            node = node.into
        return node


def _length(path: bytes, depth: int) -> int:
    return int.from_bytes(path[depth * _TURN - _LENGTH:depth * _TURN])


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths share."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:  # comparing slices is much faster than a loop over turns
        middle = (low + high + 1) // 2
        if a[low * _TURN:middle * _TURN] == b[low * _TURN:middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def _keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0 to ``depth`` turns of a path."""
    digest, keys = hashlib.md5(), []
    for k in range(depth + 1):
        keys.append(digest.digest())
        digest.update(path[k * _TURN:(k + 1) * _TURN])
    return keys


def _forests(batches):
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        if batch.num_rows:
            yield _forest(batch, (task << 32) + number)


def _forest(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
    """All nodes of the sorted paths of one batch."""
    paths = batch.column("path").to_pylist()
    ends = [_Node(len(p) // _TURN, p, c, n, sequence=s) for p, s, c, n in zip(
        paths, *(batch.column(c).to_pylist() for c in ("sequence", "conv_id", "n")))]
    nodes, tops, above = list(ends), list(ends), list(range(len(ends)))

    def component(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    def lifted(node: _Node, depth: int) -> _Node:
        while node.depth > depth:
            node = node.raised()
            nodes.append(node)
        return node

    edges = [_common(a, b) for a, b in pairwise(paths)]
    for i in sorted(range(len(edges)), key=edges.__getitem__, reverse=True):
        left, right = component(i), component(i + 1)
        node = lifted(tops[left], edges[i])
        node.join(lifted(tops[right], edges[i]))
        above[right], tops[left] = left, node
    root = lifted(tops[component(0)], 0)
    root.leaves = root.leaves or 1

    for end in (ends[0], ends[-1]):
        keys, node = _keys(end.path, end.depth), end.whole()
        while node is not None:
            node.key = keys[node.depth]
            node = node.parent and node.parent.whole()
    rows = []
    for node in nodes:
        if node.into is None:
            up = node.parent and node.parent.whole()
            outer = (number, paths[0], paths[-1]) if node is root else (None, None, None)
            rows.append((node.key, up and up.key, node.depth, node.conv_id, up and up.conv_id, node.n, node.children,
                         node.leaves, node.cost, node.once, node.sequence, *outer))
    return _record_batch(rows, _SCHEMA)


def _counted_twice(batches):
    """For each opening that the last path of a batch shares with the first of the next:
    what to take off the sum over both."""
    for batch in batches:
        rows = []
        for last, first in zip(batch.column("last").to_pylist(), batch.column("first").to_pylist()):
            depth = _common(last, first)
            leaf, once = -int(depth * _TURN == len(last)), 0
            keys = _keys(last, depth)
            for k in range(depth, -1, -1):
                once -= _length(last, k) if k else 0
                rows.append((keys[k], None, k, None, None, 0, -int(k < depth), leaf, 0, once, None))
        yield _record_batch(rows, _SCHEMA[:11])


_SCHEMA = ([("key", pa.binary()), ("parent", pa.binary())]
           + [(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                        "cost", "once")]
           + [("sequence", pa.string()), ("batch", pa.int64()), ("first", pa.binary()), ("last", pa.binary())])


def _record_batch(rows: list[tuple], schema: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(values, kind) for values, (_, kind) in zip(columns, schema)],
                           [name for name, _ in schema])


def _joined_ids(batches):
    for batch in batches:
        groups: dict[str, list[int]] = {}
        for sequence, conv_id in zip(batch.column("sequence").to_pylist(), batch.column("conv_id").to_pylist()):
            groups.setdefault(sequence, []).append(conv_id)
        yield pa.record_batch([pa.array(groups, pa.string()), pa.array([ids[0] for ids in groups.values()], pa.int64()),
                               pa.array([",".join(map(str, ids)) for ids in groups.values()], pa.string())],
                              ["sequence", "least", "ids"])


def _digests(batches):
    sequence = digest = None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist()):
            if name == sequence:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((sequence, digest.hexdigest()))
            sequence, digest = name, hashlib.sha256(ids.encode())
        yield _record_batch(done, [("sequence", pa.string()), ("ids_sha256", pa.string())])
    if digest:
        yield _record_batch([(sequence, digest.hexdigest())], [("sequence", pa.string()), ("ids_sha256", pa.string())])
