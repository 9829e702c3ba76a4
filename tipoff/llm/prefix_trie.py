"""Prefix trie of conversations: which openings they share, and how much text that saves.

Conversations are sorted by the digests of their turns, so those that share an opening are
neighbours.  An edge between two neighbours is as deep as the number of turns they share.
Union-find takes the edges of a stretch of conversations from the deepest up: every merge
makes the node at which the merged conversations part, and the turns up to the next merge
are a chain of nodes with the same members.  Only nodes that reach over an end of their
stretch are incomplete; their counts are added up over all stretches by the digest of their
opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.session import cut_lineage

#: Bytes of a turn's digest; a conversation's key holds the digests of its turns one after the other.
WIDTH = 16
#: A stretch ends after so many conversations, or bytes of keys.
STRETCH, STRETCH_BYTES = 20_000, 16 << 20
NODE = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
        "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string"}
#: A row of a stretch holds finished nodes (of which ``parent`` is the opening of their parent, if
#: that is incomplete), or its share of an incomplete node with that ``opening``.
SHARE = {"opening": "binary", "parent": "binary", "conv_id": "long", "depth": "long", "n_convs": "long", "n_children": "long",
         "n_leaves": "long", "shared": "long", "above": "long", "ends": "binary", "first_end": "long"}
ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
NODE_STRUCT = f"struct<{','.join(f'{name}:{kind}' for name, kind in NODE.items())}>"
FOREST = ", ".join(f"{name} {kind}" for name, kind in SHARE.items()) + f", nodes array<{NODE_STRUCT}>"
FOREST_ARROW = pa.schema([(name, ARROW[kind]) for name, kind in SHARE.items()]
                         + [("nodes", pa.list_(pa.struct([(name, ARROW[kind]) for name, kind in NODE.items()])))])
NO_ENDS = hashlib.sha256().hexdigest()


def shared_turns(one: bytes, other: bytes) -> int:
    """Number of turns at the beginning that two keys share."""
    low, high = 0, min(len(one), len(other)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * WIDTH:middle * WIDTH] == other[low * WIDTH:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def openings(key: bytes, turns: int) -> list[bytes]:
    """Digests of the first 0 to ``turns`` turns of a key."""
    so_far = hashlib.blake2b(digest_size=WIDTH)
    found = [so_far.digest()]
    for at in range(0, turns * WIDTH, WIDTH):
        so_far.update(key[at:at + WIDTH])
        found.append(so_far.digest())
    return found


@dataclass
class Group:
    """Neighbouring conversations that share an opening: a component of the union-find."""

    first: int
    last: int
    smallest: int | None
    leaves: int
    shared: int
    #: The topmost nodes made so far; the next one becomes their parent. None for an incomplete node.
    tops: list[dict | None] = field(default_factory=list)


class Stretch:
    """Consecutive conversations of the sorted order: ids, keys and running sums of turn lengths.

    ``before`` and ``after`` say how many turns the first and the last one share with the
    conversation beyond (-1 where there is none).
    """

    def __init__(self, ids: list[int | None], keys: list[bytes], sums: list[np.ndarray], before: int, after: int):
        self._ids, self._keys, self._sums, self._before, self._after = ids, keys, sums, before, after
        self._lengths = [len(key) // WIDTH for key in keys]
        self._edges = [-1, *map(shared_turns, keys, keys[1:]), -1]
        self._from_left, self._from_right = openings(keys[0], max(before, 0)), openings(keys[-1], max(after, 0))
        self._finished: list[dict] = []

    def rows(self) -> Iterator[dict]:
        count, edges = len(self._ids), self._edges
        groups = []
        for i, (conv_id, length) in enumerate(zip(self._ids, self._lengths)):
            following = self._after if i == count - 1 else edges[i + 1]
            groups.append(Group(i, i, conv_id, int(following < length), 0))
            yield from self._chain(groups[i], length)
        up = list(range(count))

        def find(i: int) -> int:
            while up[i] != i:
                up[i] = i = up[up[i]]
            return i

        merged: list[int] = []
        deepest_first = sorted(range(1, count), key=lambda i: -edges[i])
        for number, i in enumerate(deepest_first):
            left, right = find(i - 1), find(i)
            one, other = groups[left], groups[right]
            one.last, one.smallest = other.last, smaller(one.smallest, other.smallest)
            one.leaves += other.leaves
            one.shared += other.shared + int(self._sums[i][edges[i]])
            one.tops += other.tops
            up[right] = left
            merged.append(left)
            if number + 1 == len(deepest_first) or edges[deepest_first[number + 1]] < edges[i]:
                for root in sorted({find(j) for j in merged}):
                    yield from self._chain(groups[root], edges[i])
                merged = []
            if len(self._finished) > 5000:
                yield self._take()
        self._finished += [top for top in groups[find(0)].tops if top]
        yield self._take()

    def _take(self) -> dict:
        nodes, self._finished = self._finished, []
        return {"nodes": nodes}

    def _chain(self, group: Group, depth: int) -> Iterator[dict]:
        """Make a group's nodes from ``depth`` up to where it merges with a neighbour."""
        first, last = group.first, group.last
        for depth in range(depth, max(self._edges[first], self._edges[last + 1]), -1):
            stop = first
            while stop <= last and self._lengths[stop] == depth:
                stop += 1
            ends = ",".join("" if i is None else str(i) for i in self._ids[first:stop]).encode()
            n_convs, above = last - first + 1, int(self._sums[first][max(depth - 1, 0)])
            node = {"conv_id": group.smallest, "depth": depth, "n_convs": n_convs, "n_children": len(group.tops),
                    "n_leaves": group.leaves}
            from_left = first == 0 and depth <= self._before
            if from_left or (last == len(self._ids) - 1 and depth <= self._after):
                known = self._from_left if from_left else self._from_right
                if children := [top for top in group.tops if top]:
                    yield {"parent": known[depth], "nodes": children}
                yield node | {"opening": known[depth], "parent": known[depth - 1] if depth else None, "above": above,
                              "shared": group.shared + (int(self._sums[0][self._before]) if from_left else 0),
                              "n_children": len(group.tops) - int(first == 0 and self._before > depth),
                              "ends": ends if stop > first else None, "first_end": self._ids[first] if stop > first else None}
                group.tops = [None]
            else:
                for top in group.tops:
                    top["parent_conv_id"] = group.smallest
                self._finished += group.tops
                group.tops = [node | {"saved_tokens": group.shared - (n_convs - 1) * above,
                                      "ends_sha256": hashlib.sha256(ends).hexdigest() if ends else NO_ENDS}]


def smaller(one: int | None, other: int | None) -> int | None:
    return min((i for i in (one, other) if i is not None), default=None)


def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[Stretch]:
    """Cut a partition's sorted conversations into stretches."""
    ids, keys, sums, held, before, after = [], [], [], 0, -1, -1
    for batch in batches:
        before = batch.column("before")[0].as_py() if not keys else before
        after = batch.column("after")[0].as_py()
        for conv_id, key, sizes in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "key", "sizes"))):
            if len(keys) >= STRETCH or held > STRETCH_BYTES:
                shared = shared_turns(keys[-1], key)
                yield Stretch(ids, keys, sums, before, shared)
                ids, keys, sums, held, before = [], [], [], 0, shared
            ids.append(conv_id)
            keys.append(key)
            sums.append(np.cumsum([0, *sizes], dtype=np.int64))
            held += len(key)
    if keys:
        yield Stretch(ids, keys, sums, before, after)


def sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``key`` and turn ``sizes`` in sorted order, with ``before`` and ``after`` of the partition."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(F.col("turn"), F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")).alias("digest"),
                    F.length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    keyed = listed.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("key"), F.col("said.size").alias("sizes"))
    ordered = cut_lineage(keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))
    ordered = ordered.withColumn("part", F.spark_partition_id())

    def between(batches):
        """How many turns the conversations on both sides of each partition's ends share."""
        rows = [row for batch in batches for row in batch.to_pylist()]
        shared = [-1, *(shared_turns(one["last"], other["first"]) for one, other in zip(rows, rows[1:])), -1]
        if rows:
            yield pa.RecordBatch.from_pylist([{"part": row["part"], "before": a, "after": b}
                                              for row, a, b in zip(rows, shared, shared[1:])], edge)

    edge = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("after", pa.int64())])
    ends = (ordered.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
            .repartition(1).sortWithinPartitions("part").mapInArrow(between, "part int, before long, after long"))
    return ordered.join(F.broadcast(ends), "part").select("conv_id", "key", "sizes", "before", "after")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) on.

    ``conv_id`` is the smallest conversation with that opening, ``parent_conv_id`` that of the
    opening without its last turn; ``n_convs`` counts conversations, ``n_children`` openings of
    one turn more and ``n_leaves`` openings without such ones at or below the node.
    ``saved_tokens`` are the characters that needn't be repeated at or below the node if every
    turn of the trie is held once.  ``ends_sha256`` digests the ascending ids, joined by commas,
    of the conversations that end there.

    Turns are equal if role and text are; null ones count as empty.  They go by ``turn`` (nulls
    first), those with equal ``turn`` in an order that is the same in all conversations.
    ``conversations`` adds ids that may have no turns.  Rows with a null ``conv_id`` form one
    conversation that never gives its name to a node.  An empty table gives no rows.  A
    conversation's digests (20 bytes a turn) must fit into a task, its texts need not.
    """
    def grow(batches):
        for stretch in stretches(batches):
            rows, held = [], 0
            for row in stretch.rows():
                rows.append(row)
                held += len(row.get("nodes") or ()) + 1
                if held > 5000:
                    yield pa.RecordBatch.from_pylist(rows, FOREST_ARROW)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, FOREST_ARROW)

    forest = cut_lineage(sorted_conversations(turns, conversations).mapInArrow(grow, FOREST))
    joints = cut_lineage(merged_shares(forest.filter("opening is not null").drop("nodes")))
    names = joints.select(F.col("opening").alias("parent"), F.col("conv_id").alias("named"))
    below = (forest.filter("opening is null and parent is not null").select("parent", "nodes").join(names, "parent")
             .select("named", F.inline("nodes")))
    columns = [name for name in NODE if name != "parent_conv_id"]
    order = list(NODE)
    return (forest.filter("opening is null and parent is null").select(F.inline("nodes")).select(order)
            .unionByName(below.select(*columns, F.col("named").alias("parent_conv_id")))
            .unionByName(joints.join(names, "parent", "left").select(*columns, F.col("named").alias("parent_conv_id"))))


def merged_shares(shares: DataFrame) -> DataFrame:
    """Nodes that reach over several stretches, from their shares in each."""
    def digest(batches):
        own, said = None, None
        for batch in batches:
            rows = []
            for opening, ends in zip(batch.column("opening").to_pylist(), batch.column("ends").to_pylist()):
                if opening == own:
                    said.update(b"," + ends)
                else:
                    rows += [(own, said.hexdigest())] if said else []
                    own, said = opening, hashlib.sha256(ends)
            if rows:
                yield pair(rows)
        if said:
            yield pair([(own, said.hexdigest())])

    def pair(rows):
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.binary()), pa.array([row[1] for row in rows])],
                                          ["ended", "ends_sha256"])

    ends = (shares.filter("ends is not null").select("opening", "first_end", "ends").repartition("opening")
            .sortWithinPartitions("opening", "first_end").mapInArrow(digest, "ended binary, ends_sha256 string"))
    counts = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "shared")]
    return (shares.groupBy("opening").agg(*[F.min(name).alias(name) for name in ("parent", "conv_id", "depth", "above")], *counts)
            .withColumn("saved_tokens", F.col("shared") - (F.col("n_convs") - 1) * F.col("above"))
            .join(ends, F.col("opening") == F.col("ended"), "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).drop("ended", "shared", "above"))
