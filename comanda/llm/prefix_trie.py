"""The tree of shared beginnings of a set of conversations.

Conversations that begin with the same turns share a path from the root, so a
model can process that path once for all of them.  Turns get 127-bit ids, each
conversation becomes the list of its ids, and the lists are dealt to shards by
range, so those with a common beginning are neighbours.

Within a shard the lists form padded matrices, sorted by column.  Where a
column or one before it differs from the row above, a node starts; all figures
of the nodes of a depth are then sums over runs of rows.  Only the paths on
either edge of a shard can go on in the next one.  Each row knows how many turns
it shares with the row before it, across shards too, so that the parts of such a
node simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.dimension import broadcast_if_small
from comanda.operators.session import shuffle_partitions, stored

#: Turns that a shard holds on average, at most; a task needs about 200 bytes for each.
SHARD_TURNS = 500_000
#: Columns of a matrix; longer conversations take several.
WIDTH = 32

FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PART = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, shard int, ends binary"
)


def turn_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``ids`` (two numbers a turn) and ``chars`` (code points) of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    named = turns.select(
        "conv_id",
        F.struct(
            # No first number is negative: -1 pads the matrices.
            "position", F.shiftrightunsigned(F.xxhash64(role, text), 1).alias("a"),
            F.xxhash64(F.lit("second"), text, role).alias("b"), F.length(text).cast("long").alias("chars"),
        ).alias("turn"),
    )
    lists = named.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    lists = conversations.join(lists, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.array()))
    return lists.select(
        "conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
        F.transform("turns", lambda t: t["chars"]).alias("chars"),
    )


def _block(ids: np.ndarray, begin: np.ndarray, length: np.ndarray, first: int) -> np.ndarray:
    """The ids of turns ``first`` to ``first + WIDTH`` of each row, padded with -1."""
    at = np.arange(first, min(first + WIDTH, int(length.max())))
    known = at < length[:, None]
    return np.where(known[..., None], ids[np.where(known, begin[:, None] + at, 0)], -1)


def _sorted_rows(conv: np.ndarray, ids: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Rows by their ids, a beginning before what continues it, equal ones by conversation."""
    order = np.argsort(conv, kind="stable")
    for first in reversed(range(0, int(length.max()), WIDTH)):
        longer = length[order] > first
        rows = order[longer]
        block = _block(ids, begin[rows], length[rows], first)
        columns = block.reshape(len(rows), -1).T[::-1]
        order = np.concatenate([order[~longer], rows[np.lexsort(columns)]])
    return order


def _shared_turns(ids: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many turns each row after the first shares with the row above it."""
    shared = np.zeros(len(length) - 1, np.int64)
    rows = np.arange(len(shared))
    for first in range(0, int(length.max()), WIDTH):
        rows = rows[(shared[rows] == first) & (np.minimum(length[rows], length[rows + 1]) > first)]
        if not len(rows):
            break
        both = np.concatenate([rows, rows + 1])
        above, row = np.split(_block(ids, begin[both], length[both], first), 2)
        changed = np.logical_or.accumulate((above != row).any(axis=2) | (row[..., 0] < 0), axis=1)
        shared[rows] += (~changed).sum(axis=1)
    return shared


def _path_names(ids: np.ndarray, depth: int) -> list[bytes]:
    """A name for each node on a path, from the root to ``depth``."""
    path, names = hashlib.blake2b(digest_size=16), []
    for turn in range(depth + 1):
        names.append(path.digest())
        if turn < depth:
            path.update(ids[turn].tobytes())
    return names


def _shard_nodes(edges: dict[int, tuple[int, int]]) -> Callable[[pa.Table], pa.Table]:
    """Nodes of one shard; ``edges`` has the turns that its first and last row share with other shards."""

    def nodes(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        shard = table.column("shard")[0].as_py()
        before, after = edges[shard]
        conv = table.column("conv_id").to_numpy()
        flat = lambda c: pa.concat_arrays([x.flatten() for x in table.column(c).chunks]).to_numpy(zero_copy_only=False)
        ids, chars = flat("ids").reshape(-1, 2), flat("chars")
        length = np.array([len(x) for x in table.column("chars")], np.int64)
        begin = np.cumsum(length) - length
        order = _sorted_rows(conv, ids, begin, length)
        conv, begin, length = conv[order], begin[order], length[order]
        shared = np.concatenate([[before], _shared_turns(ids, begin, length)])
        following = np.append(shared[1:], after)
        ends_leaf = following != length
        until = np.concatenate([[0], np.cumsum(chars)])  # characters before each turn of the shard
        first_path = _path_names(ids[begin[0]:begin[0] + length[0]], max(before, 0))
        last_path = _path_names(ids[begin[-1]:begin[-1] + length[-1]], max(after, 0))

        found: list[pa.RecordBatch] = []
        rows, above = np.arange(len(conv)), None
        for depth in range(int(length.max()) + 1):
            rows = rows[length[rows] >= depth]
            starts = shared[rows] < depth
            starts[0] = True
            at = np.flatnonzero(starts)
            with_previous = shared[rows]
            saved = until[begin[rows] + np.maximum(with_previous, 0)] - until[begin[rows] + max(depth - 1, 0)]
            figures = [
                np.diff(np.append(at, len(rows))),
                np.add.reduceat(((with_previous <= depth) & (length[rows] > depth)).astype(np.int64), at),
                np.add.reduceat(ends_leaf[rows].astype(np.int64), at),
                np.add.reduceat(np.where(with_previous >= depth, saved, 0), at),
            ]
            smallest = np.minimum.reduceat(conv[rows], at)
            names: list[bytes | None] = [None] * len(at)
            if rows[0] == 0 and depth <= before:
                names[0] = first_path[depth]
            if rows[-1] == len(conv) - 1 and depth <= after:
                names[-1] = last_path[depth]
            # Conversations that end in a node come first in it.
            ending = np.add.reduceat((length[rows] == depth).astype(np.int64), at)
            ends = [
                ",".join(map(str, conv[rows[a]:rows[a] + n].tolist())).encode() if n else b""
                for a, n in zip(at.tolist(), ending.tolist())
            ]
            if above is None:
                parents, parent_names = [None] * len(at), [None] * len(at)
            else:
                of = np.searchsorted(above[0], rows[at], "right") - 1
                parent_names = [above[2][i] for i in of.tolist()]
                parents = [None if name else int(above[1][i]) for i, name in zip(of.tolist(), parent_names)]
            found.append(pa.RecordBatch.from_arrays(
                [
                    pa.array(smallest), pa.array(np.full(len(at), depth)), pa.array(parents, pa.int64()),
                    *(pa.array(f.astype(np.int64)) for f in figures),
                    pa.array([None if name else hashlib.sha256(e).hexdigest() for name, e in zip(names, ends)], pa.string()),
                    pa.array(names, pa.binary()), pa.array(parent_names, pa.binary()),
                    pa.array(np.full(len(at), shard, np.int32)),
                    pa.array([e if name else None for name, e in zip(names, ends)], pa.binary()),
                ],
                names=["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256", "node", "parent", "shard", "ends"],
            ))
            above = rows[at], smallest, names
        return pa.Table.from_batches(found)

    return nodes


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of each node, which follow each other in the order of their shards."""

    def row(node: dict, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{**node, "ends_sha256": digest.hexdigest(), "ends": None}], schema)

    node = digest = schema = None
    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if node and part["node"] == node["node"]:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for figure in FIGURES:
                    node[figure] += part[figure]
            else:
                if node:
                    yield row(node, digest)
                node, digest, empty = part, hashlib.sha256(), True
            if part["ends"]:
                digest.update(part["ends"] if empty else b"," + part["ends"])
                empty = False
    if node:
        yield row(node, digest)


def _edges(placed: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, the turns its first row shares with the row before and its last with the next; -1: no such row.

    Two lists of ids a shard reach the driver, fewer than the sample that sets the ranges.
    """
    ends = placed.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last")).orderBy("shard").collect()

    def common(a: list[int], b: list[int]) -> int:
        turns = min(len(a), len(b)) // 2
        return next((i for i in range(turns) if a[2 * i:2 * i + 2] != b[2 * i:2 * i + 2]), turns)

    between = [-1, *(common(a["last"], b["first"]) for a, b in zip(ends, ends[1:])), -1]
    return {e["shard"]: (between[i], between[i + 1]) for i, e in enumerate(ends)}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning (node) of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (long), ``position`` (any order, gaps allowed),
    ``role`` and ``text``; null role or text counts as empty, further columns are
    ignored.  ``conversations`` (``conv_id``) may name conversations without turns
    too.  Rows without ``conv_id`` belong to no conversation and are left out.
    Repeated rows are turns of their own.  Without conversations there is no node.
    A conversation's ids (24 bytes a turn, not its texts) must fit into one task.

    ``conv_id`` is the smallest member and ``parent_conv_id`` the parent's (null
    for the root, depth 0); ``n_convs`` counts members, ``n_children`` children
    and ``n_leaves`` childless nodes below or at the node.  ``saved_tokens`` adds up
    what members below share: for every node of the subtree, its other members
    times the characters of its last text.  ``ends_sha256`` is the digest of the ids
    of the conversations that end in the node, ascending and joined by commas.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id IS NOT NULL")
    if conversations is None:
        conversations = turns
    conversations = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    sequences = stored(turn_sequences(turns, conversations), "turn-ids")
    size = sequences.agg(F.sum(F.size("chars"))).first()[0] or 0
    shards = max(shuffle_partitions(spark), -(-size // shard_turns))
    # The conversation is part of the range, so that equal ones may fill many shards.
    placed = stored(
        sequences.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id()), "shards"
    )
    parts = stored(placed.groupBy("shard").applyInArrow(_shard_nodes(_edges(placed)), PART), "trie-parts")

    whole = parts.where("node IS NULL")
    split = stored(
        parts.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
        .mapInArrow(_add_parts, PART),
        "split-nodes",
    )
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    found = broadcast_if_small(split.select(F.col("node").alias("parent"), F.col("conv_id").alias("found")))
    below_split = whole.union(split).where("parent IS NOT NULL").drop("parent_conv_id").join(found, "parent")
    return (
        whole.union(split).where("parent IS NULL").select(columns)
        .union(below_split.withColumnRenamed("found", "parent_conv_id").select(columns))
    )
