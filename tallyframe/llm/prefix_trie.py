"""Prefix trie of conversations, from their sorted order.

Sorted by their turns, the conversations that start with the same turns lie side by side.
With the length of the common prefix of each conversation and the one before it, the members
of a prefix reach as far left and right as no common prefix is shorter. A sparse table holds
the smallest value of every run of 2**k common prefixes; each prefix searches it for its left
and its right end on its own, so no stack is kept and all prefixes are searched at once.

The sort deals conversations over tasks, and splits even a first turn that most of them
share. Each task knows the prefixes that its first and last conversation share with its
neighbours. Only those can continue in another task; their partial sums are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table

NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, node binary, parent binary, part bigint, ends string"
)
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class SparseTable:
    """Smallest value of every run of 2**k neighbours of ``values``."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            low, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(low[:-half], low[half:]))

    def right(self, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Last row up to which all values after ``rows`` are at least ``least``."""
        rows = rows.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            fits = rows + 1 < len(level)
            fits[fits] = level[rows[fits] + 1] >= least[fits]
            rows[fits] += 2**k
        return rows

    def left(self, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """First row from which all values up to ``rows`` are at least ``least``, the first row's own left out."""
        rows = rows.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            start = rows - 2**k + 1
            fits = start >= 1  # row 0 has no neighbour before it here
            fits[fits] = self.levels[k][start[fits]] >= least[fits]
            rows[fits] -= 2**k
        return rows


def common_prefixes(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of leading turns that each row shares with the row before it; 0 for the first row."""
    lengths = np.diff(first)
    shorter = np.minimum(lengths[1:], lengths[:-1])
    out = np.zeros(len(lengths), np.int64)
    rows = np.flatnonzero(shorter)
    if len(rows):
        begins = np.cumsum(shorter[rows]) - shorter[rows]
        at = np.arange(shorter[rows].sum()) - np.repeat(begins, shorter[rows])
        same = (turns[np.repeat(first[rows + 1], shorter[rows]) + at] == turns[np.repeat(first[rows], shorter[rows]) + at]).all(axis=1)
        out[rows + 1] = np.minimum.reduceat(np.where(same, np.iinfo(np.int64).max, at), begins)
        out[1:] = np.minimum(out[1:], shorter)
    return out


def _prefix_names(turns: np.ndarray, most: int) -> list[bytes]:
    """Digest of each prefix of one conversation, from no turn to ``most`` turns."""
    state = hashlib.blake2b(digest_size=16)
    names = [state.digest()]
    for turn in turns[:most]:
        state.update(turn.tobytes())
        names.append(state.digest())
    return names


def part_nodes(part: int, ids: np.ndarray, turns: np.ndarray, sizes: np.ndarray, first: np.ndarray, before: int, after: int) -> pa.Table:
    """Trie nodes of one task's sorted conversations.

    ``turns`` has two hash columns and ``sizes`` the bytes of all turns; ``first`` is each
    conversation's first one. ``before`` and ``after`` count the turns shared with the
    conversations just outside, -1 if there is none. A node that goes on outside gets its name
    in ``node``, and its ids in ``ends`` instead of their hash; a node whose parent does so has
    the name in ``parent`` instead of ``parent_conv_id``.
    """
    n, lengths = len(ids), np.diff(first)
    shared = common_prefixes(turns, first)
    table = SparseTable(shared)
    # Prefixes that begin at a row, and those that the first row continues.
    opened = lengths - shared
    opened[0] = lengths[0] + 1  # with the prefix without a turn
    offset = np.cumsum(opened) - opened
    row = np.repeat(np.arange(n), opened)
    depth = np.arange(len(row)) - offset[row] + shared[row] + 1
    depth[: opened[0]] -= 1
    last, begin = table.right(row, depth), table.left(row, depth)
    # The parent begins where the prefix with one turn less does.
    up = np.maximum(depth - 1, 0)
    home = table.left(row, up)
    parent = offset[home] + up - shared[home] - (home > 0)

    new = (begin > 0) | (depth > before)
    children = np.bincount(parent[new & (depth > 0)], minlength=len(row))
    follows = np.append(shared[1:], after)
    leaves = np.concatenate([[0], np.cumsum(follows < lengths)])
    bytes_to = np.concatenate([[0], np.cumsum(sizes)])
    # Bytes that each conversation repeats from the one before it, and those above the node.
    repeated = bytes_to[first[:-1] + np.where(np.arange(n) > 0, shared, max(before, 0))] - bytes_to[first[:-1]]
    repeats = np.concatenate([[0], np.cumsum(repeated)])
    above = bytes_to[first[begin] + up] - bytes_to[first[begin]]
    start = begin + new  # the conversation that opens a node repeats nothing of it
    saved = repeats[last + 1] - repeats[start] - (last + 1 - start) * above
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.column_stack([begin, last + 1]).ravel())[::2]

    open_node = ~new | ((last == n - 1) & (depth <= after))
    names = [_prefix_names(turns[first[i] : first[i + 1]], max(0, most)) for i, most in ((0, before), (n - 1, after))]
    name = lambda i: names[0][depth[i]] if begin[i] == 0 and depth[i] <= before else names[1][depth[i]]
    node = [name(i) if o else None for i, o in enumerate(open_node)]
    # Conversations that end at a node come first among its members, in the order of their ids.
    runs = np.append(np.flatnonzero(np.append(True, (shared[1:] != lengths[1:]) | (lengths[1:] != lengths[:-1]))), n)  # of equal conversations
    ended = np.where(lengths[begin] == depth, runs[np.searchsorted(runs, begin, side="right")] - begin, 0)
    ends = [",".join(map(str, ids[b : b + e].tolist())) if e else "" for b, e in zip(begin, ended, strict=True)]
    nothing = hashlib.sha256().hexdigest()
    hashes = [None if o else hashlib.sha256(e.encode()).hexdigest() if e else nothing for o, e in zip(open_node, ends, strict=True)]
    has_parent = depth > 0
    known = has_parent & ~open_node[parent]
    columns = {
        "conv_id": smallest,
        "depth": depth,
        "parent_conv_id": pa.array(smallest[parent], mask=~known),
        "n_convs": last + 1 - begin,
        "n_children": children,
        "n_leaves": leaves[last + 1] - leaves[begin],
        "saved_tokens": saved,
        "ends_sha256": pa.array(hashes, pa.string()),
        "node": pa.array(node, pa.binary()),
        "parent": pa.array([node[p] if h else None for p, h in zip(parent, has_parent, strict=True)], pa.binary()),
        "part": np.full(len(row), part),
        "ends": pa.array([e if o else None for o, e in zip(open_node, ends, strict=True)], pa.string()),
    }
    return pa.table(columns)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each run of rows of a node, over their ids joined by commas."""
    held, state, started = None, hashlib.sha256(), False
    found: list[tuple] = []
    for batch in batches:
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if node != held:
                if held is not None:
                    found.append((held, state.hexdigest()))
                held, state, started = node, hashlib.sha256(), False
            if ends:
                state.update(("," * started + ends).encode())
                started = True
    if held is not None:
        found.append((held, state.hexdigest()))
    names, hashes = zip(*found, strict=True) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(hashes, pa.string())], names=["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the trie over ``conversations``: ``conv_id`` bigint, and ``turns``, an array of
    structs of two hashes ``a``, ``b`` and the bytes ``size`` of a turn's text.

    A node is a distinct sequence of first turns, from the one without a turn on. Returns, for
    each: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens`` (bytes that a cache
    of prefixes saves) over its subtree, and ``ends_sha256`` of the ids that end there. A table
    without rows has no nodes. One conversation is never cut, so it must fit in a task.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    rows = conversations.select("conv_id", "turns").orderBy("turns", "conv_id").withColumn("place", F.monotonically_increasing_id())
    rows = rows.withColumn("part", F.shiftright("place", 33)).checkpoint()
    # One row for each task's part: what its first conversation shares with the end of the part before.
    edges = rows.groupBy("part").agg(F.min_by("turns", "place").alias("head"), F.max_by("turns", "place").alias("tail"))
    tail = F.lag("tail").over(Window.orderBy("part"))
    same = F.zip_with("head", tail, lambda a, b: a.eqNullSafe(b) & a.isNotNull())
    length = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)) - 1
    shared = {r["part"]: r["shared"] for r in edges.select("part", F.when(tail.isNull(), -1).otherwise(length).alias("shared")).collect()}  # one number for each part
    parts = sorted(shared)
    around = {p: (shared[p], shared.get(after, -1)) for p, after in zip_longest(parts, parts[1:])}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(held)
            lists = table.column("turns").combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            a, b, sizes = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
            first = lists.offsets.to_numpy().astype(np.int64)
            part = table.column("part")[0].as_py()
            found = part_nodes(part, table.column("conv_id").to_numpy(), np.column_stack([a, b]), sizes, first - first[0], *around[part])
            yield from found.to_batches(max_chunksize=10_000)

    found = rows.select("conv_id", "turns", "part").mapInArrow(nodes, NODE).checkpoint()
    open_nodes = found.where("node is not null")
    sums = open_nodes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in COUNTS], F.first("parent").alias("parent")
    )
    hashes = open_nodes.select("node", "part", "ends").repartition("node").sortWithinPartitions("node", "part").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    merged = sums.join(hashes, "node").checkpoint()
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    waiting = ["conv_id", "depth", *COUNTS, "ends_sha256", "parent"]
    inner = found.where("node is null and parent is null").select(columns)
    outer = found.where("node is null and parent is not null").select(waiting).union(merged.select(waiting))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.union(outer.join(broadcast_if_small(parents), "parent", "left").select(columns))


def hashed_turns(rows: DataFrame) -> DataFrame:
    """Gather ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) to one row a conversation, in the order of turns.

    A null turn comes first; equal turns follow their role, then their hash. Null roles and
    texts are empty. Texts are hashed before the shuffle, so only their digests move. Both a
    conversation and the one it may share turns with land in the same task, by ``family``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("bigint").alias("size"))
    family = (F.col("conv_id") - F.col("conv_id") % 5).alias("family")
    narrow = rows.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn")).select(family, "*")
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size")))
    return narrow.repartition("family").groupBy("family", "conv_id").agg(ordered.alias("turns"))


def branched(conversations: DataFrame) -> DataFrame:
    """Give each conversation the opening of its family's first one, as branches of a chat share it.

    The number of shared turns, 0 to 8, comes from a checksum of the id.
    """
    count: Column = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    opening = F.max(F.when(F.col("conv_id") == F.col("family"), F.col("turns"))).over(Window.partitionBy("family"))
    none = F.array().cast(conversations.schema["turns"].dataType)
    turns = F.concat(F.slice(F.coalesce(opening, none), F.lit(1), count), F.slice("turns", count + 1, F.greatest(F.size("turns"), F.lit(1))))
    return conversations.select("conv_id", turns.alias("turns"))


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """Prefix trie of the whole ``conversations`` table, each branched off its family's first conversation."""
    return prefix_trie(branched(hashed_turns(read_table(spark, base, "conversations"))))
