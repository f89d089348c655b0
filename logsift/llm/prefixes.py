"""The trie of shared conversation beginnings, with what a prefix cache would save at each node."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.rows import stored
from logsift.plans.workspace import cut_lineage

#: Bytes that stand for one turn in a conversation's path.
TURN = 16
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: A part of a node: `key` names a node that several shards share, `parent_key` a parent that they share.
PART = f"{NODE}, key binary, parent_key binary, part_no int, ends string"


def _turns_in_common(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    n = min(len(a), len(b)) // TURN * TURN
    if a[:n] == b[:n]:
        return n // TURN
    x, y = (np.frombuffer(p, np.uint8, n).reshape(-1, TURN) for p in (a, b))
    return int((x != y).any(axis=1).argmax())


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Names of the path's first nodes, from the root down to `depth`."""
    state = xxhash.xxh3_128()
    keys = [state.digest()]
    for at in range(0, depth * TURN, TURN):
        state.update(path[at: at + TURN])
        keys.append(state.digest())
    return keys


class _Node:
    """An open node of a shard's trie: sums over what the shard has read of its subtree."""

    __slots__ = ("words", "here_first", "convs", "lowest", "children", "leaves", "tokens", "ends", "done")

    def __init__(self, words: int, here_first: bool):
        self.words, self.here_first = words, here_first
        self.convs, self.lowest, self.children, self.leaves, self.tokens = 0, None, 0, 0, 0
        self.ends: list[int] = []
        self.done: list[tuple] = []  # finished children, which wait for this node's smallest member


def _shard_nodes(rows: Iterator[tuple], part_no: int, before: int, after: int) -> Iterator[tuple]:
    """The nodes of a shard, given as path, conversation and words of each turn in path order.

    The first path's nodes down to depth `before` began in an earlier shard, the last path's nodes down to `after`
    go on in a later one (-1: none). Of these, the shard gives its own part. Each of their sums is made so that the
    parts add up: a node counts for its parent where it begins, and as a leaf where it ends.
    """
    stack: list[_Node] = []
    first_keys = last_keys = previous = None

    def close(depth: int, ending: bool) -> Iterator[tuple]:
        while len(stack) > depth:
            node = stack.pop()
            at, above = len(stack), stack[-1] if stack else None
            goes_on = ending and at <= after
            if not (node.leaves or goes_on):
                node.leaves = 1
            node.tokens += (node.convs - node.here_first) * node.words
            if above:
                above.convs += node.convs
                above.leaves += node.leaves
                above.tokens += node.tokens
                above.lowest = node.lowest if above.lowest is None else min(above.lowest, node.lowest)
            sums = (node.convs, node.children, node.leaves, node.tokens)
            ends = ",".join(map(str, node.ends))
            if goes_on or not node.here_first:
                keys = last_keys if goes_on else first_keys
                for low, *rest in node.done:
                    yield (low, at + 1, None, *rest, None, keys[at], part_no, None)
                yield (node.lowest, at, None, *sums, None, keys[at], keys[at - 1] if at else None, part_no, ends)
                continue
            for low, *rest in node.done:
                yield (low, at + 1, node.lowest, *rest, None, None, part_no, None)
            own = (node.lowest, *sums, hashlib.sha256(ends.encode()).hexdigest())
            if above:
                above.done.append(own)
            else:
                yield (own[0], 0, None, *own[1:], None, None, part_no, None)

    for path, conversation, words in rows:
        if previous is None:
            common, first_keys = -1, _prefix_keys(path, before)
        else:
            common = _turns_in_common(previous, path)
            yield from close(common + 1, False)
        for depth in range(common + 1, len(path) // TURN + 1):
            here_first = previous is not None or depth > before
            if stack:
                stack[-1].children += here_first
            stack.append(_Node(int(words[depth - 1]) if depth else 0, here_first))
        node = stack[-1]
        node.convs += 1
        node.ends.append(conversation)
        node.lowest = conversation if node.lowest is None else min(node.lowest, conversation)
        previous = path
    if previous is not None:
        last_keys = _prefix_keys(previous, after)
        yield from close(0, True)


def _as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """`conv_id`, `path` (16 bytes for each turn, in order) and `words` of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.key", "")).alias("path"), F.col("t.words").alias("words"))


def _shared_depths(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, to which depth its first path is shared with the shard before, and its last with the next.

    These depths and the paths themselves, which the shards hold, make up the trie of the splitter paths.
    """
    def ends(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for part in parts:
            if len(part):
                first, last = first or part.slice(0, 1), part.slice(len(part) - 1)
        if first:
            yield pa.RecordBatch.from_arrays([first.column(0), first.column(1), last.column(1)],
                                             ["part_no", "first", "last"])

    def common(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            depths = [_turns_in_common(a, b) for a, b in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(depths, pa.int32()), part.column(3)],
                                             ["part_no", "depth", "next_no"])

    following = Window.orderBy("part_no")
    found = (ordered.select("part_no", "path").mapInArrow(ends, "part_no int, first binary, last binary")
             .select("part_no", "last", F.lead("first").over(following).alias("first"),
                     F.lead("part_no").over(following).alias("next_no"))
             .where("next_no is not null").mapInArrow(common, "part_no int, depth int, next_no int").collect())
    before, after = {r.next_no: r.depth for r in found}, {r.part_no: r.depth for r in found}
    return {n: (before.get(n, -1), after.get(n, -1)) for n in before.keys() | after.keys()}


def _joined_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Whole nodes from their parts, which come node by node in shard order. The ids are hashed as they pass."""
    key = total = digest = None

    def whole() -> tuple:
        low, depth, sums, parent = total
        return (low, depth, None, *sums, digest.hexdigest(), key, parent, None, None)

    for low, depth, _, *sums, _, this, parent, _, ends in rows:
        if this != key:
            if key is not None:
                yield whole()
            key, total, digest, started = this, (low, depth, [0] * len(sums), parent), hashlib.sha256(), False
        total = (min(total[0], low), depth, [a + b for a, b in zip(total[2], sums)], parent)
        if ends:
            digest.update(("," * started + ends).encode())
            started = True
    if key is not None:
        yield whole()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all distinct conversation beginnings.

    `turns` has `conv_id`, `turn`, `role` and `text`. A node at depth d is a distinct sequence of first d turns; the
    root has none. Its members are the conversations that begin with it. `conversations` (`conv_id`) names
    conversations that may have no turns; they are members of the root alone.

    Conversations are sorted by their paths and cut into shards. Every node that lies on no border between shards is
    finished where it is read. The borders' nodes, the skeleton, are few; their parts are added up afterwards.

    Returns per node: `conv_id`, the smallest member; `depth`; `parent_conv_id`, the parent's `conv_id`; `n_convs`,
    members; `n_children`; `n_leaves`, childless nodes in its subtree, itself included; `saved_tokens`, the words that
    needn't be read again if each turn in the subtree is read once; and `ends_sha256`, the SHA-256 of the ascending,
    comma-joined ids of the conversations that end there.

    Turns are in order of `turn`, nulls first, and in a fixed order where that is equal. Null roles and texts are
    empty. Rows without a conversation are left out. Repeated rows are further turns. An empty table has no nodes.
    Extra columns are not read. A conversation's path, 16 bytes for each turn, has to fit in memory.
    """
    ordered = cut_lineage(_paths(turns, conversations).repartitionByRange("path", "conv_id")
                          .sortWithinPartitions("path", "conv_id"))
    ordered = ordered.select(F.spark_partition_id().alias("part_no"), "path", "conv_id", "words")
    shared = _shared_depths(ordered)
    part_schema = _arrow(PART)

    def shard(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (p for p in parts if len(p))
        if (first := next(parts, None)) is not None:
            part_no = first.column(0)[0].as_py()
            rows = (row for part in chain([first], parts) for row in zip(*(c.to_pylist() for c in part.columns[1:])))
            yield from _as_batches(_shard_nodes(rows, part_no, *shared.get(part_no, (-1, -1))), part_schema)

    def join_parts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        yield from _as_batches(_joined_parts(rows), part_schema)

    nodes = stored(ordered.mapInArrow(shard, PART), "trie-nodes")
    names = [c.split()[0] for c in NODE.split(", ")]
    finished = nodes.where("key is null and parent_key is null").select(names)
    if not shared:
        return finished
    skeleton = stored(nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "part_no")
                      .mapInArrow(join_parts, PART), "trie-skeleton")
    parents = skeleton.select(F.col("key").alias("above"), F.col("conv_id").alias("above_id"))
    below = nodes.where("key is null and parent_key is not null").union(skeleton)
    below = (below.join(parents, F.col("parent_key") == F.col("above"), "left")
             .withColumn("parent_conv_id", F.col("above_id")))
    return finished.union(below.select(names))
