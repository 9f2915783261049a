"""The tree of conversation openings, and what storing each shared turn once saves.

Every distinct sequence of first turns is a node. Conversations are sorted by
their turns, so that each stretch of the sorted rows is a shard whose nodes no
other shard has, but for those that its first and last conversation pass through.
A task packs a shard into a double-array trie: dense numbers stand for its
distinct turns, and the child of node ``s`` by turn ``t`` lies at ``BASE[s] + t``,
where ``CHECK`` holds ``s``. One walk of all conversations along the arrays counts
the nodes' members, one pass back up sums the subtrees. The few nodes on the edges
of shards are then added up over all shards.

However many conversations start alike, or are equal, they spread over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.llm.tasks import prepare
from trigrove.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARD = 1 << 20  # turns in a shard
DIGEST = 16  # bytes that stand for a turn in a path
FREE = -1


class Paths(NamedTuple):
    """A shard's conversations in the order of their turns."""

    conv: np.ndarray
    size: np.ndarray  # turns of each
    at: np.ndarray  # where each starts in the two below
    turn: np.ndarray  # dense numbers of turns
    words: np.ndarray


class DoubleArray:
    """A trie in two arrays; node 0 is the root."""

    def __init__(self, slots: int) -> None:
        self.base, self.check = np.zeros(slots + 64, np.int64), np.full(slots + 64, FREE, np.int64)
        self.check[0] = 0
        self.lowest = 1  # no slot below is free

    def _reach(self, slot: int) -> None:
        if slot >= len(self.check):
            more = slot + len(self.check) // 2 + 64 - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, FREE))

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        width = 2 * count + 64
        while True:
            self._reach(self.lowest + width)
            found = np.flatnonzero(self.check[self.lowest:self.lowest + width] == FREE)
            if len(found) >= count:
                self.lowest += int(found[0])
                return self.lowest - found[0] + found[:count]
            width *= 2

    def _family(self, turns: np.ndarray) -> np.ndarray:
        """Free slots for the children by ``turns`` of one node, which keep the distances of the turns."""
        apart = turns - turns.min()
        places = self._free(32)[:, None] + apart
        self._reach(int(places.max()))
        fitting = np.flatnonzero((self.check[places] == FREE).all(axis=1))
        if len(fitting):
            return places[fitting[0]]
        end = int(np.flatnonzero(self.check != FREE)[-1]) + 1
        self._reach(end + int(apart.max()))
        return end + apart

    def add(self, parent: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Adds a level of children, those of one parent together, and returns their slots."""
        slot = np.empty(len(turn), np.int64)
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        last = np.append(first[1:], len(parent))
        for a, z in zip(first[last - first > 1], last[last - first > 1], strict=True):
            slot[a:z] = self._family(turn[a:z])
            self.check[slot[a:z]] = parent[a]
        single = first[last - first == 1]
        if len(single):
            slot[single] = self._free(len(single))
            self.check[slot[single]] = parent[single]
        self.base[parent[first]] = slot[first] - turn[first]
        return slot

    def child(self, node: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """The child of each node by its turn, which must be in the trie."""
        slot = self.base[node] + turn
        if (self.check[slot] != node).any():
            raise KeyError("no such node")
        return slot


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys starts."""
    change = np.ones(len(keys[0]), bool)
    change[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(change)


def build(paths: Paths) -> DoubleArray:
    """The trie of sorted conversations, level by level."""
    trie = DoubleArray(len(paths.turn))
    node, depth = np.zeros(len(paths.conv), np.int64), 0
    active = np.flatnonzero(paths.size > 0)
    while len(active):
        parent, turn = node[active], paths.turn[paths.at[active] + depth]
        first = _runs(parent, turn)
        slot = trie.add(parent[first], turn[first])
        node[active] = np.repeat(slot, np.diff(np.append(first, len(active))))
        depth += 1
        active = active[paths.size[active] > depth]
    return trie


class Nodes(NamedTuple):
    """What a shard knows of its nodes, by slot; ``levels`` lists the slots in use by depth."""

    levels: list[np.ndarray]
    end: np.ndarray  # the last node of each conversation
    lowest: np.ndarray  # smallest member
    n_convs: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    member_words: np.ndarray  # words of the subtree's nodes, each counted for all of its members
    node_words: np.ndarray  # and counted once


def traverse(trie: DoubleArray, paths: Paths) -> Nodes:
    """Walks all conversations down the trie, then sums its subtrees upwards."""
    lowest, n_convs, n_children, n_leaves, member_words, node_words = np.zeros((6, len(trie.check)), np.int64)
    lowest[0], n_convs[0] = paths.conv.min(), len(paths.conv)
    node, depth, levels = np.zeros(len(paths.conv), np.int64), 0, [np.zeros(1, np.int64)]
    active = np.flatnonzero(paths.size > 0)
    while len(active):
        at = paths.at[active] + depth
        node[active] = slot = trie.child(node[active], paths.turn[at])
        first = _runs(slot)
        levels.append(slot[first])
        lowest[slot[first]] = np.minimum.reduceat(paths.conv[active], first)
        n_convs[slot[first]] = np.diff(np.append(first, len(active)))
        node_words[slot[first]] = paths.words[at[first]]
        depth += 1
        active = active[paths.size[active] > depth]
    member_words[:] = n_convs * node_words
    for level in reversed(levels):
        n_leaves[level] += n_children[level] == 0
        if level[0]:
            parent = trie.check[level]
            np.add.at(n_children, parent, 1)
            for total in (n_leaves, member_words, node_words):
                np.add.at(total, parent, total[level])
    return Nodes(levels, node, lowest, n_convs, n_children, n_leaves, member_words, node_words)


def _names(path: bytes) -> list[bytes]:
    """Names, the same in every shard, of the nodes that ``path`` passes through."""
    name, out = hashlib.md5(), []
    for at in range(0, len(path) + 1, DIGEST):
        out.append(name.digest())
        name.update(path[at:at + DIGEST])
    return out


COUNTS = ["n_convs", "n_children", "n_leaves", "member_words", "node_words"]
NODES = ("conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)
         + ", ends_sha256 string, name binary, parent binary, ends string")
EDGES = "shard long, first_path binary, first_words array<long>, last_path binary"


def _shard_rows(table: pa.Table, shard: int) -> pa.RecordBatch:
    """The nodes of one shard, and a row about its edges."""
    path, words = table.column("path").combine_chunks(), table.column("words").combine_chunks()
    turns = b"".join(path.to_pylist())
    size = np.array([len(p) // DIGEST for p in path.to_pylist()], np.int64)
    digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), len(turns) // DIGEST, [None, pa.py_buffer(turns)])
    paths = Paths(table.column("conv_id").to_numpy(), size, np.cumsum(size) - size,
                  digests.dictionary_encode().indices.to_numpy().astype(np.int64), words.flatten().to_numpy())
    trie = build(paths)
    nodes = traverse(trie, paths)

    name: dict[int, bytes] = {}
    for i in (0, len(size) - 1):
        slot = 0
        for depth, known in enumerate(_names(path[i].as_py())):
            if depth:
                slot = int(trie.base[slot] + paths.turn[paths.at[i] + depth - 1])
            name[slot] = known
    ends = {}
    first = _runs(nodes.end)
    for a, z in zip(first.tolist(), [*first[1:].tolist(), len(size)], strict=True):
        ends[int(nodes.end[a])] = ",".join(map(str, paths.conv[a:z].tolist()))

    slots = np.concatenate(nodes.levels)
    parents = trie.check[slots].tolist()
    parents[0] = None
    lowest, listed = nodes.lowest.tolist(), slots.tolist()
    columns: dict[str, Any] = {
        "conv_id": nodes.lowest[slots], "depth": np.repeat(np.arange(len(nodes.levels)), [len(x) for x in nodes.levels]),
        "parent_conv_id": [None if p is None or p in name else lowest[p] for p in parents],
        **{c: getattr(nodes, c)[slots] for c in COUNTS},
        "ends_sha256": [None if s in name else hashlib.sha256(ends.get(s, "").encode()).hexdigest() for s in listed],
        "name": [name.get(s) for s in listed], "parent": [name.get(p) for p in parents],
        "ends": [ends.get(s) if s in name else None for s in listed]}
    edge = {"shard": shard, "first_path": path[0].as_py(), "first_words": words[0].as_py(), "last_path": path[-1].as_py()}
    kinds = {"ends_sha256": pa.string(), "name": pa.binary(), "parent": pa.binary(), "ends": pa.string(),
             "shard": pa.int64(), "first_path": pa.binary(), "first_words": pa.list_(pa.int64()), "last_path": pa.binary()}
    return pa.RecordBatch.from_pydict(
        {c: pa.concat_arrays([pa.array(v, kinds.get(c, pa.int64())), pa.nulls(1, kinds.get(c, pa.int64()))]) for c, v in columns.items()}
        | {c: pa.array([None] * len(slots) + [v], kinds[c]) for c, v in edge.items()})


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of each shard of a sorted partition; a shard ends once it holds ``limit`` turns."""
    from pyspark import TaskContext

    shard, held, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        total = np.cumsum(1 + pc.list_value_length(batch.column("words")).to_numpy(zero_copy_only=False))
        at, before = 0, 0
        while at < len(batch):
            stop = min(int(np.searchsorted(total, before + limit - turns)) + 1, len(batch))
            held.append(batch.slice(at, stop - at))
            at, turns, before = stop, turns + int(total[stop - 1]) - before, int(total[stop - 1])
            if turns >= limit:
                yield _shard_rows(pa.Table.from_batches(held), shard)
                shard, held, turns = shard + 1, [], 0
    if held:
        yield _shard_rows(pa.Table.from_batches(held), shard)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring shards both count, as negative counts of the nodes above."""
    for batch in batches:
        rows = []
        for edge in batch.to_pylist():
            before, path, words = edge["before"], edge["first_path"], edge["first_words"]
            shared = 0
            while (shared + 1) * DIGEST <= min(len(before), len(path)) and \
                    before[shared * DIGEST:(shared + 1) * DIGEST] == path[shared * DIGEST:(shared + 1) * DIGEST]:
                shared += 1
            ended = len(before) == shared * DIGEST  # then the shard before took its last node for a leaf
            left = sum(words[:shared])
            for depth, name in enumerate(_names(path[:shared * DIGEST])):
                left -= words[depth - 2] if depth > 1 else 0
                rows.append({"name": name, "n_children": -int(depth < shared), "n_leaves": -int(ended), "node_words": -left})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("name", pa.binary()), ("n_children", pa.int64()),
                                                          ("n_leaves", pa.int64()), ("node_words", pa.int64())]))


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, ends_sha256) from sorted parts of the nodes' lists of ids, one part at a time."""
    name, total = None, hashlib.sha256()
    schema = pa.schema([("name", pa.binary()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for next_name, ends in zip(batch.column("name"), batch.column("ends"), strict=True):
            if next_name.as_py() != name:
                if name is not None:
                    done.append({"name": name, "ends_sha256": total.hexdigest()})
                name, total = next_name.as_py(), hashlib.sha256()
            else:
                total.update(b",")
            total.update(ends.as_py().encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if name is not None:
        yield pa.RecordBatch.from_pylist([{"name": name, "ends_sha256": total.hexdigest()}], schema)


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): each conversation's turns as digests in a row, with their numbers of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD) -> DataFrame:
    """The nodes of the tree of all conversations' first turns.

    ``turns`` has conv_id, turn, role and text, and ``conversations`` the conv_id of
    those that may have no turn. Turns are equal by role and text, null being
    empty. They are in the order of ``turn``, null first, and equal ones in any fixed
    order. Rows without a conv_id belong to no conversation. A conversation's turns
    lie in one row, at about 24 bytes each.

    Returns, for each node: conv_id, its smallest member; depth; parent_conv_id, that
    of its parent (null for the root); n_convs, its members; n_children; n_leaves, the
    childless nodes below it or itself; saved_tokens, the words of its subtree's turns
    that need not be stored again; ends_sha256, the digest of the ids, ascending and
    joined by commas, of members that end there. No conversations give no nodes.
    """
    prepare(turns.sparkSession)
    conversations = turns.select("conv_id") if conversations is None else conversations
    # Written, as sorting looks at its input twice.
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = materialize(ordered.mapInArrow(lambda batches: _shards(batches, shard_turns), f"{NODES}, {EDGES}"), "trie-shards")

    # One row for each shard of a million turns.
    edges = found.where("shard is not null").withColumn("before", F.lag("last_path").over(Window.orderBy("shard")))
    twice = edges.where("before is not null").select("before", "first_path", "first_words").mapInArrow(
        _counted_twice, "name binary, n_children long, n_leaves long, node_words long")
    nodes = found.where("shard is null")
    on_edges = nodes.where("name is not null")
    parts = on_edges.where("ends is not null").select("name", "conv_id", F.regexp_extract("ends", "^[^,]*", 0).cast("long").alias("first"), "ends")
    ends = parts.repartition("name").sortWithinPartitions("name", "first").select("name", "ends").mapInArrow(
        _joined_digests, "name binary, ends_sha256 string")
    upper = (on_edges.unionByName(twice, allowMissingColumns=True).groupBy("name")
             .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
                  *(F.sum(c).alias(c) for c in COUNTS)).join(ends, "name", "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
    upper = materialize(upper, "upper-nodes")

    parents = upper.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    lower = nodes.where("name is null")
    below = lower.unionByName(upper, allowMissingColumns=True).where("parent is not null").drop("parent_conv_id").join(parents, "parent")
    apart = lower.unionByName(upper, allowMissingColumns=True).where("parent is null")
    return apart.unionByName(below, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("member_words") - F.col("node_words")).alias("saved_tokens"), "ends_sha256")
