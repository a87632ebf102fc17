"""Shared beginnings of conversations as a trie: what a cache of common prefixes would hold and save.

Conversations are taken in blocks of neighbouring ids.  A block keeps vertical
bitmaps: for each turn at each position, the set of conversations that have it there.
Going down from the root, a node's conversations intersected with such a set give a
child, and the sizes of the sets its counts.  A beginning that many conversations
share occurs once per block, not once per conversation; the blocks' nodes then meet by
a hash of their turns, and what the whole trie knows about them goes back to the
blocks, where subtrees are summed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.sources.storage import stage

#: A block is full with so many conversations or turns; one longer conversation still stays whole.
BLOCK_CONVERSATIONS = 4096
BLOCK_TURNS = 50_000

_LOCAL = pa.schema([("block", pa.int64()), ("at", pa.int32()), ("last", pa.int32()), ("parent", pa.int32()), ("depth", pa.int64()),
                    ("first_conv", pa.int64()), ("path", pa.binary()), ("n", pa.int64()), ("size", pa.int64()), ("ends", pa.list_(pa.int64()))])
_LOCAL_DDL = ("block long, at int, last int, parent int, depth long, first_conv long, path binary, n long, size long, ends array<long>")
_PART = ("conv_id long, depth long, parent_conv_id long, block long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>")


def _lowest(members: int) -> int:
    return (members & -members).bit_length() - 1


def block_nodes(conversations: list[tuple[int, list[bytes], list[int]]]) -> list[dict]:
    """The trie of one block in depth-first order; ``conversations`` are (id, hashes of the turns, their bytes) by ascending id."""
    having, ending = defaultdict(int), defaultdict(int)
    for k, (_, turns, _) in enumerate(conversations):
        ending[len(turns)] |= 1 << k
        for position, turn in enumerate(turns):
            having[position, turn] |= 1 << k
    nodes, open_nodes = [], [((1 << len(conversations)) - 1, 0, b"", 0, -1)]
    while open_nodes:
        members, depth, path, size, parent = open_nodes.pop()
        first, done = _lowest(members), members & ending.get(depth, 0)
        ends, left = [], done
        while left:
            ends.append(conversations[_lowest(left)][0])
            left &= left - 1
        at = len(nodes)
        nodes.append({"block": conversations[0][0], "at": at, "last": at, "parent": parent, "depth": depth, "first_conv": conversations[first][0],
                      "path": path, "n": members.bit_count(), "size": size, "ends": ends})
        left = members ^ done
        while left:
            _, turns, sizes = conversations[_lowest(left)]
            child = left & having[depth, turns[depth]]
            left ^= child
            open_nodes.append((child, depth + 1, xxhash.xxh3_128_digest(path + turns[depth]), sizes[depth], at))
    for node in reversed(nodes[1:]):
        above = nodes[node["parent"]]
        above["last"] = max(above["last"], node["last"])
    return nodes


def _blocks(source: Iterator[pa.RecordBatch], most: int, most_turns: int) -> Iterator[list[tuple[int, list[bytes], list[int]]]]:
    block, n_turns = [], 0
    for batch in source:
        for conv_id, turn, size in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
            if not block or block[-1][0] != conv_id:
                if len(block) >= most or n_turns >= most_turns:
                    yield block
                    block, n_turns = [], 0
                block.append((conv_id, [], []))
            if turn is not None:
                block[-1][1].append(turn)
                block[-1][2].append(size)
                n_turns += 1
    if block:
        yield block


def _local_tries(turns: DataFrame, ids: DataFrame | None, most: int, most_turns: int) -> DataFrame:
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(source, most, most_turns):
            yield pa.RecordBatch.from_pylist(block_nodes(block), _LOCAL)

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null")
    # two hashes of 64 bits, since tables hold enough turns for two of them to share one
    hashed = known.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in (
        F.xxhash64(role, text), F.xxhash64(F.lit(1), role, text))))).alias("code"), F.octet_length(text).cast("long").alias("size"), "turn")
    if ids is not None:
        hashed = hashed.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    ordered = stage(hashed, "turns").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "code")
    return ordered.select("conv_id", "code", "size").mapInArrow(batches, _LOCAL_DDL)


def _sum_subtrees(nodes: pa.Table) -> pa.Table:
    """Parts of each node's totals from one block: what its smallest conversations stand for."""
    nodes = nodes.sort_by("at")
    last, parent = (nodes[c].to_numpy() for c in ("last", "parent"))
    conv, n, size = (nodes[c].to_numpy() for c in ("conv_id", "n_convs", "size"))
    # every node of the whole trie counts in one block, that of its smallest conversation
    own = (nodes["first_conv"].to_numpy() == conv).astype(np.int64)

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[last + 1] - total[:-1]

    children = np.bincount(parent[1:], own[1:], len(own)).astype(np.int64)
    above = pa.array(conv[parent], pa.int64(), mask=parent < 0)
    return pa.table({"conv_id": nodes["conv_id"], "depth": nodes["depth"], "parent_conv_id": above, "block": nodes["block"], "n_convs": nodes["n_convs"],
                     "n_children": children, "n_leaves": below(own * (nodes["n_ends"].to_numpy() == n)), "saved_tokens": below(own * (n - 1) * size), "ends": nodes["ends"]})


def trie_parts(turns: DataFrame, ids: DataFrame | None = None, block_conversations: int = BLOCK_CONVERSATIONS, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie over ``turns`` (conv_id, turn, role, text), one row per node and block of conversations that reach it.

    A node is known by its smallest conversation and its depth; :func:`trie_nodes`
    adds its parts up, and ``ends`` holds, by block, the ids of the conversations that
    end there.  Turns go by ``turn``, null first; equal numbers by a hash of role and
    text.  Null roles and texts are empty.  Rows without conv_id are in no conversation.
    ``ids`` (conv_id) names conversations that count even without turns.  Other
    columns are ignored.  No conversations make no nodes.
    """
    local = stage(_local_tries(turns, ids, block_conversations, block_turns), "local-tries")
    whole = local.groupBy("path").agg(F.min("first_conv").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum(F.size("ends")).alias("n_ends"))
    return stage(local.drop("n").join(whole, "path").drop("path").groupBy("block").applyInArrow(_sum_subtrees, _PART), "trie-parts")


def trie_nodes(parts: DataFrame) -> DataFrame:
    """Per node: its smallest conversation, depth, the parent's smallest conversation (null for the root), and counts of
    conversations, children and, over its subtree, leaves and the bytes of turns that need not be kept again."""
    return parts.groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
                                                 *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))


def end_digests(parts: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of the nodes where conversations end: a digest of their ids, ascending, joined by commas.

    Blocks hold ascending ranges of ids, so a node's lists are read one after the other and never held together.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}])

        for batch in source:
            done = []
            for conv_id, depth, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                joined = ",".join(map(str, ends)).encode()
                if node == (conv_id, depth):
                    digest.update(b"," + joined)
                else:
                    if node:
                        done.append(row())
                    node, digest = (conv_id, depth), hashlib.sha256(joined)
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
        if node:
            yield row()

    ordered = parts.where(F.size("ends") > 0).repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    return ordered.select("conv_id", "depth", "ends").mapInArrow(batches, "conv_id long, depth long, ends_sha256 string")
