"""The trie of conversation prefixes, with counts over whole subtrees.

Conversations that start with the same turns share their first nodes; a system
that keeps computed prefixes saves the shared tokens. A node is known by the
digest of its turns. Each node belongs to the smallest conversation that runs
through it. Tasks then take whole conversations, place all their nodes in flat
arrays by a minimal perfect hash, and add up counts from the deepest nodes to
the root. A node above conversations of several tasks gets a part from each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.session import materialize, prepare

ROOT = bytes(16)
#: Prefixes that one table holds, unless a single conversation has more.
SHARD_PREFIXES = 1 << 18
#: A node with more than this share of all nodes as children is looked up apart, so there are fewer than 1 / share.
HOT_SHARE = 0.001


class NodeTable:
    """Slots 0 to n - 1 for n distinct 16-byte digests, without gaps.

    On every level the digests that land alone keep their place, and the rest
    move on to the next level.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.digests = np.zeros_like(digests)
        taken = 0
        while len(digests):
            at = self._place(digests, len(self.levels), 2 * len(digests) + 1)
            alone = np.bincount(at, minlength=2 * len(digests) + 1) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            kept = alone[at]
            self.digests[slots[at[kept]]] = digests[kept]
            taken += int(alone.sum())
            digests = digests[~kept]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests["a"] + np.uint64(level) * digests["b"]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; every one is compared with what the slot holds."""
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = slots[self._place(digests[open_], level, len(slots))]
        if (found < 0).any() or (self.digests[found] != digests).any():
            raise KeyError("digest without a slot")
        return found


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes of each conversation, from the root, and bytes of each one's last text."""
    for batch in batches:
        turns = batch.column("turns")
        said = turns.flatten()
        each = zip(*(said.field(name).cast(pa.binary()).to_pylist() for name in ("role", "text")), strict=True)
        nodes, sizes = [], []
        for length in pc.fill_null(pc.list_value_length(turns), 0).to_pylist():
            path, bytes_ = [ROOT], [0]
            for _ in range(length):
                role, text = (part or b"" for part in next(each))
                digest = hashlib.blake2b(path[-1] + len(role).to_bytes(8) + role, digest_size=16)
                digest.update(text)
                path.append(digest.digest())
                bytes_.append(len(text))
            nodes.append(path)
            sizes.append(bytes_)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(nodes, pa.list_(pa.binary())),
                                          pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "nodes", "sizes"])


_PARTS = ("node binary, conv_id long, depth long, parent binary, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long")


def add_up(conversations: list[dict]) -> pa.RecordBatch:
    """One row per node of these conversations: what the node is, if one of them owns it, and sums over their part of its subtree.

    A conversation has its ``nodes`` and ``sizes`` from the root and ``owned``,
    the last nodes of the path with their n_convs and whether they are leaves.
    """
    lengths = np.array([len(c["nodes"]) for c in conversations])
    digests = np.frombuffer(b"".join(d for c in conversations for d in c["nodes"]), [("a", np.uint64), ("b", np.uint64)])
    table = NodeTable(np.unique(digests))
    at, n = table.slots(digests), len(table.digests)
    starts = np.cumsum(lengths) - lengths
    depths = np.arange(len(at)) - np.repeat(starts, lengths)
    depth, parent = np.zeros(n, np.int64), np.full(n, -1)
    depth[at] = depths
    parent[at[depths > 0]] = at[np.flatnonzero(depths > 0) - 1]

    owner, convs, leaves, saved, head = (np.zeros(n, np.int64) for _ in range(5))
    owned = [(start + one["depth"], c["conv_id"], one["n_convs"], one["leaf"], c["sizes"][one["depth"]], i == 0)
             for start, c in zip(starts, conversations, strict=True) for i, one in enumerate(c["owned"])]
    place, *values = np.array(owned, np.int64).T
    mine = at[place]
    owner[mine], convs[mine], leaves[mine], size, head[mine] = values
    saved[mine] = (convs[mine] - 1) * size
    children = np.bincount(parent[mine][parent[mine] >= 0], minlength=n)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    name = lambda slots: pa.array([d.tobytes() for d in table.digests[slots]], pa.binary())
    others = np.ones(n, bool)
    others[mine] = False
    if_mine = lambda values: pa.array(values, mask=others)
    above = name(parent)
    return pa.RecordBatch.from_arrays(
        [name(np.arange(n)), if_mine(owner), if_mine(depth), pc.if_else(pa.array((head > 0) & (parent >= 0)), above, None),
         if_mine(convs), pa.array(children), pa.array(leaves), pa.array(saved)],
        ["node", "conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, prefixes = [], 0
    for batch in batches:
        for conversation in batch.to_pylist():
            held.append(conversation)
            prefixes += len(conversation["nodes"])
            if prefixes >= SHARD_PREFIXES:
                yield add_up(held)
                held, prefixes = [], 0
    if held:
        yield add_up(held)


class Trie(NamedTuple):
    """``nodes``: one row per node; ``ends``: conv_id and the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> Trie:
    """Build the trie of conversations, given as an id and an array of turns (role, text).

    Nodes have: node (digest of the prefix), conv_id (the smallest conversation
    that starts with it), depth (turns), parent_conv_id (conv_id of the node
    above; null for the root), n_convs, n_children, and over the subtree with
    the node itself n_leaves (nodes without children) and saved_tokens (for
    each node, its conversations less one, times the UTF-8 bytes of its last
    text).

    A conversation with a null or empty array ends at the root. Null roles and
    texts are empty. Equal conversations share all nodes. Of rows that share an
    id one counts, and rows with a null id take no part. Without conversations
    there is no node. Other columns are ignored.
    """
    prepare(conversations.sparkSession)
    turns = F.transform(F.col(turns_col), lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text")))
    paths = (conversations.select(F.col(id_col).cast("long").alias("conv_id"), turns.alias("turns")).where("conv_id is not null")
             .mapInArrow(_paths, "conv_id long, nodes array<binary>, sizes array<long>")
             .groupBy("conv_id").agg(F.min(F.struct("nodes", "sizes")).alias("path")).select("conv_id", "path.*"))
    paths = materialize(paths)

    prefixes = paths.select("conv_id", F.size("nodes").alias("length"), F.posexplode("nodes").alias("depth", "node"))
    ends_here = F.count_if(F.col("depth") + 1 == F.col("length"))
    counted = prefixes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                                           (ends_here == F.count("*")).alias("leaf"))
    owned = counted.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "n_convs", "leaf"))).alias("owned"))
    parts = paths.join(owned, "conv_id").mapInArrow(_shards, _PARTS)
    known = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent", "n_convs")]
    nodes = materialize(parts.groupBy("node").agg(*known, *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]))

    # Only the first node that a conversation owns hangs below another one's.
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.col("n_children") > HOT_SHARE * nodes.count()
    below = F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id")
    heads = nodes.where("parent is not null")
    popular = F.broadcast(owners.where(hot).drop("n_children"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    placed = (nodes.where("parent is null").withColumn("parent_conv_id", below).select(columns)
              .unionByName(heads.join(popular, "parent").select(columns))
              .unionByName(heads.join(popular, "parent", "left_anti").join(owners.where(~hot).drop("n_children"), "parent").select(columns)))
    return Trie(placed, paths.select("conv_id", F.element_at("nodes", -1).alias("node")))
