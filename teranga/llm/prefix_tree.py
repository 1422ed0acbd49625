"""The tree of common openings of conversations.

A node stands for conversations that begin with the same turns. The turns of a
conversation are numbers (hashes of role and text), and conversations are dealt to
shards by ranges of these sequences, so that a node lies in one shard or in
neighbouring ones. In a shard, the sequences form a padded matrix that numpy sorts.
Where a row first differs from the row before it, a node begins at that column and
at all later ones; sums over the rows between two beginnings describe the nodes of
one depth. Only nodes at the edges of shards can continue in the next one: their
parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import stored
from .words import mix

#: Columns of a padded matrix; longer conversations are sorted by the ranks of such stretches.
WIDTH = 16
#: Turns and conversations that a shard holds, about.
SHARD_TURNS = 1_000_000
#: Nodes at the edges of shards up to which they are sent to every task.
BROADCAST_NODES = 500_000

_PAD = np.iinfo(np.int64).min
_SHARD = "conv_id long, ids array<long>, sizes array<int>, shard int"
_NODES = (
    "shard int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
    "edge long, parent_edge long, ended array<long>"
)


def as_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order, as structs of ``id`` and ``size``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. The order is by ``turn``,
    NULL first; turns with equal numbers follow each other in a fixed order. A NULL role or text counts as
    empty. ``id`` is a hash of role and text, ``size`` the text's number of characters. Rows without
    ``conv_id`` take no part. The turns of one conversation have to fit into a task's memory, at about
    a hundred bytes each.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # Halved, no id equals the padding.
    turn = F.struct("turn", F.shiftright(F.xxhash64(role, text), 1).alias("id"), F.length(text).alias("size"))
    listed = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t.id.alias("id"), t["size"].alias("size"))).alias("turns"))


def sorted_order(ids: np.ndarray, offsets: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Rows of a ragged table in lexicographic order; of equal rows, those with smaller ``ties`` first."""
    lengths = np.diff(offsets)
    width = int(lengths.max(initial=0))
    if width <= WIDTH:
        return np.lexsort([ties, *_padded(ids, offsets, width)[::-1]])
    parts = -(-lengths // WIDTH)
    bounds = np.append(0, np.cumsum(parts))
    starts = np.repeat(offsets[:-1] - WIDTH * bounds[:-1], parts) + WIDTH * np.arange(bounds[-1])
    matrix = _padded(ids, np.append(starts, offsets[-1]), WIDTH, np.repeat(offsets[1:], parts))
    order = np.lexsort(matrix[::-1])
    changed = np.zeros(len(order), bool)
    for column in matrix:
        column = column[order]
        changed[1:] |= column[1:] != column[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changed)
    return sorted_order(ranks, bounds, ties)


def _padded(ids: np.ndarray, offsets: np.ndarray, width: int, ends: np.ndarray | None = None) -> np.ndarray:
    """Row k holds the k-th id after each offset, or padding."""
    ends = offsets[1:] if ends is None else ends
    matrix = np.full((width, len(ends)), _PAD)
    for k in range(width):
        at = offsets[:-1] + k
        inside = at < ends
        matrix[k, inside] = ids[at[inside]]
    return matrix


@dataclass
class Edges:
    """How a shard touches its neighbours: the number of turns shared with the conversation before and after it."""

    before: int
    after: int


def shard_nodes(conv_ids: np.ndarray, ids: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, edges: Edges) -> Iterator[dict[str, np.ndarray]]:
    """Columns of the nodes of one shard, depth by depth.

    ``edge`` marks a node that also lies in a neighbouring shard, by a hash of its turns, and
    ``parent_edge`` such a parent; their smallest member and sums are only those of this shard.
    """
    order = sorted_order(ids, offsets, conv_ids)
    conv_ids, first, lengths = conv_ids[order], offsets[:-1][order], np.diff(offsets)[order]
    n, deepest = len(order), int(lengths.max(initial=0))

    # How many turns each conversation shares with the one before it: a node begins at every later column.
    shared = np.minimum(lengths, np.append(0, lengths[:-1]))
    rows = np.flatnonzero(shared > 0)
    changed = np.zeros(n, bool)
    for column in range(deepest):
        rows = rows[shared[rows] > column]
        if not len(rows):
            break
        changed[rows] |= ids[first[rows] + column] != ids[first[rows - 1] + column]
        shared[rows[changed[rows]]] = column
        rows = rows[~changed[rows]]
    shared[0] = max(edges.before, 0)
    following = np.append(shared[1:], edges.after)
    leaf = following != lengths
    text_before = np.append(0, np.cumsum(sizes, dtype=np.int64))

    touching = ((0, 0, edges.before), (n - 1, -1, edges.after))
    paths = [_path(ids[first[row] : first[row] + max(reach, 0)]) for row, _, reach in touching]
    above = None
    rows = np.arange(n)
    for depth in range(deepest + 2):
        rows = rows[lengths[rows] >= depth]
        # The first row begins a node here even if the shard before knows that node.
        starts = np.flatnonzero((shared[rows] < depth) | (rows == 0))
        if above:
            owned = starts[(rows[starts] > 0) | (depth > edges.before)]
            parents = np.searchsorted(above["row"], rows[starts], "right") - 1
            above["n_children"] = np.bincount(np.searchsorted(above["row"], rows[owned], "right") - 1, minlength=len(above["row"]))
            yield above
        if not len(rows):
            break
        counts = np.diff(np.append(starts, len(rows)))
        column = max(depth - 1, 0)
        # A conversation saves the turns that it shares with the one before it.
        saved = text_before[first[rows] + np.maximum(shared[rows], column)] - text_before[first[rows] + column]
        ending = lengths[rows] == depth
        now = {
            "row": rows[starts],
            "conv_id": np.minimum.reduceat(conv_ids[rows], starts),
            "depth": np.full(len(starts), depth),
            "n_convs": counts,
            "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), starts),
            "saved_chars": np.add.reduceat(saved, starts),
            "ended": (conv_ids[rows[ending]], np.append(0, np.cumsum(np.add.reduceat(ending.astype(np.int64), starts)))),
            "edge": np.zeros(len(starts), np.int64),
        }
        # The last conversation lies in the last node of each of its depths.
        for (_, place, reach), path in zip(touching, paths):
            if depth <= reach:
                now["edge"][place] = path[depth]
        if above:
            now["parent_edge"] = above["edge"][parents]
            now["parent_conv_id"] = above["conv_id"][parents]
        above = now


def _path(turns: np.ndarray) -> np.ndarray:
    """A hash other than 0 for each beginning of a conversation, that without turns first."""
    states = [np.ones(1, np.uint64)]
    for turn in turns.astype(np.uint64):
        states.append(mix(states[-1] ^ turn) | np.uint64(1))
    return np.concatenate(states).view(np.int64)


def _shared_turns(a: Column, b: Column) -> Column:
    """Number of equal ids at the start of two arrays."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")


def _edges(sharded: DataFrame) -> dict[int, Edges]:
    """Every shard's edges; -1 where it has no neighbour."""
    ends = sharded.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    # One row for each shard.
    order = Window.orderBy("shard")
    before = F.when(F.lag("last").over(order).isNotNull(), _shared_turns(F.col("first"), F.lag("last").over(order)))
    found = ends.select("shard", F.coalesce(before, F.lit(-1)).alias("before")).orderBy("shard").collect()
    afters = [row["before"] for row in found[1:]] + [-1]
    return {row["shard"]: Edges(row["before"], after) for row, after in zip(found, afters)}


@dataclass
class PrefixTree:
    """``nodes`` has a row for each node, ``ended`` the conversations that end at it.

    ``nodes``: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_chars``, the characters of text that the node's subtree saves by keeping
    common turns once. ``conv_id`` and ``depth`` together name a node.

    ``ended``: ``conv_id, depth, part, conv_ids``, ascending; only nodes at which many conversations end have
    several parts.
    """

    nodes: DataFrame
    ended: DataFrame


def build_tree(sequences: DataFrame) -> PrefixTree:
    """The tree over ``conv_id, turns`` as ``as_sequences`` gives them; the root stands for all conversations.

    Each ``conv_id`` stands in one row; rows without one take no part. A conversation without turns ends at the
    root, and NULL turns count as none. An empty table has no nodes.
    """
    own = F.coalesce("turns", F.array())
    rows = sequences.where("conv_id is not null").select(
        "conv_id", F.transform(own, lambda t: t.id).alias("ids"), F.transform(own, lambda t: t["size"].cast("int")).alias("sizes")
    )
    total = rows.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    n_shards = max(sequences.sparkSession.sparkContext.defaultParallelism, -(-total // SHARD_TURNS))
    # Equal conversations are dealt by their number, so a large group of copies is spread too.
    sharded = stored(rows.repartitionByRange(n_shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id()))
    edges = _edges(sharded)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        conv_ids, ids, sizes, shard = (table.column(k).combine_chunks() for k in range(4))
        offsets = ids.offsets.to_numpy().astype(np.int64)
        shard = shard[0].as_py()
        flat = (ids.values.to_numpy(), sizes.values.to_numpy())
        for nodes in shard_nodes(conv_ids.to_numpy(), *flat, offsets, edges[shard]):
            n, (members, bounds) = len(nodes["row"]), nodes["ended"]
            long = lambda name: pa.array(nodes[name], pa.int64())
            marked = lambda name: pa.array(nodes.get(name, np.zeros(n, np.int64)), pa.int64(), mask=nodes.get(name, np.zeros(n, np.int64)) == 0)
            parents = pa.array(nodes["parent_conv_id"], pa.int64()) if "parent_conv_id" in nodes else pa.nulls(n, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, shard), pa.int32()), long("conv_id"), pa.array(nodes["depth"], pa.int32()), parents,
                    *map(long, ("n_convs", "n_children", "n_leaves", "saved_chars")), marked("edge"), marked("parent_edge"),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(members)),
                ],
                names=[field.split()[0] for field in _NODES.split(", ")],
            )

    found = stored(sharded.mapInArrow(describe, _NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    at_edges = stored(found.where("edge is not null").groupBy("edge", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_edge").alias("parent_edge"), *sums))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    parents = at_edges.select(F.col("edge").alias("parent_edge"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    if at_edges.count() <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    inner = found.where("edge is null")
    below = inner.where("parent_edge is not null").drop("parent_conv_id").unionByName(at_edges, allowMissingColumns=True)
    nodes = inner.where("parent_edge is null").select(columns).unionByName(below.join(parents, ["parent_edge", "depth"], "left").select(columns))

    named = at_edges.select("edge", "depth", F.col("conv_id").alias("named"))
    parts = found.where("edge is not null and size(ended) > 0").join(named, ["edge", "depth"])
    ended = inner.where("size(ended) > 0").unionByName(parts.drop("conv_id").withColumnRenamed("named", "conv_id"))
    return PrefixTree(nodes, ended.select("conv_id", "depth", F.col("shard").alias("part"), F.col("ended").alias("conv_ids")))


def ended_digests(tree: PrefixTree) -> DataFrame:
    """``conv_id, depth, ends_sha256``: SHA-256 of the comma-joined numbers of the conversations that end at a node.

    The parts of a node are read one after the other, however many there are.
    """
    texts = tree.ended.select("conv_id", "depth", "part", F.array_join(F.transform("conv_ids", lambda c: c.cast("string")), ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, out = None, None, []
        names = ["conv_id", "depth", "ends_sha256"]
        for batch in batches:
            for conv_id, depth, text in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
                if (conv_id, depth) == node:
                    state.update(b"," + text.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(text.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names).cast(_digests)
                out = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=names).cast(_digests)

    _digests = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
    ordered = texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.mapInArrow(digest, "conv_id long, depth int, ends_sha256 string")


def tree_report(sequences: DataFrame) -> DataFrame:
    """The nodes of ``build_tree`` with ``ends_sha256``, a digest of the conversations that end there."""
    tree = build_tree(sequences)
    digests = tree.nodes.join(ended_digests(tree), ["conv_id", "depth"], "left")
    return digests.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
