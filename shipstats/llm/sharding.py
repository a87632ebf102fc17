"""Balanced shards of whole groups: the smallest possible largest shard, found by binary search.

Texts that are equal always share a shard.  Groups are put in the order of a hash
of their text, neighbouring groups are summed into at most ``ATOMS`` atomic sizes,
and the order is cut into contiguous shards.  A capacity is feasible when filling
shard after shard up to it uses no more shards than there are; the smallest
feasible capacity is found by binary search.  Only the atomic sizes, whose number
is fixed, reach the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipstats.sources.storage import stage

SHARDS = 16
ATOMS = 1 << 16
#: Rows of a shard are numbered in this many independent parts, so no task sorts a whole shard.
PARTS = 1024


def _shards_needed(prefix: list[int], start: int, capacity: int, most: int) -> int:
    """How many shards hold the sizes from ``start`` on, each filled as far as it goes; ``most`` + 1 if more than that."""
    used = 0
    while start < len(prefix) - 1 and used <= most:
        start = bisect_right(prefix, prefix[start] + capacity) - 1
        used += 1
    return used


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard ends in ``sizes``, so that the largest sum is as small as it can be.

    Within that bound, each cut is made as near as possible to an equal share of what is left.
    """
    if not sizes:
        return [0] * shards
    prefix = [0, *accumulate(sizes)]
    low, high = max(sizes), prefix[-1]
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(prefix, 0, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    cuts, at = [], 0
    for left in range(shards, 0, -1):
        full = bisect_right(prefix, prefix[at] + low) - 1
        share = prefix[at] + (prefix[-1] - prefix[at]) / left
        below = min(bisect_right(prefix, share) - 1, full)
        options = [k for k in (below, below + 1) if at <= k <= full and _shards_needed(prefix, k, low, left - 1) <= left - 1]
        at = min(options, key=lambda k: abs(prefix[k] - share)) if options else full
        cuts.append(at)
    return cuts


def plan_shards(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards for atoms {position: size}: atoms that get one of their own, and the first position of each further shard.

    An atom of at least an equal share of what is left fills a shard alone, so that it doesn't leave the others uneven.
    """
    alone: dict[int, int] = {}
    left = sum(sizes.values())
    for atom in sorted(sizes, key=lambda a: (-sizes[a], a)):
        if len(alone) == shards - 1 or sizes[atom] * (shards - len(alone)) < left:
            break
        alone[atom] = len(alone)
        left -= sizes[atom]
    rest = sorted(a for a in sizes if a not in alone)
    cuts = minimax_cuts([sizes[a] for a in rest], shards - len(alone))
    return alone, [rest[k] if k < len(rest) else ATOMS for k in cuts[:-1]]


def _shard_of(atom: Column, alone: dict[int, int], starts: list[int]) -> Column:
    shard = F.lit(len(alone))
    for start in starts:
        shard = shard + (atom >= start).cast("int")
    for position, number in alone.items():
        shard = F.when(atom == position, number).otherwise(shard)
    return shard


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row's shard and its place there: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 length plus one.  Shards are near equal in bytes,
    as far as groups of equal texts allow: they stay together, so a group larger
    than an equal share fills a shard alone.  Null and empty texts are one group.
    ``slot`` counts from 0 without gaps, repeated rows included; an empty table
    gives no rows.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stage(docs.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    ).withColumn("atom", F.shiftrightunsigned("text_hash", 48).cast("int")), "sizes")
    sizes = {r.atom: int(r.size) for r in sized.groupBy("atom").agg(F.sum("size").alias("size")).collect()}
    placed = sized.withColumn("shard", _shard_of(F.col("atom"), *plan_shards(sizes, shards))).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS)).cast("int"))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash")
    # at most shards * PARTS rows, whatever the input
    return (placed.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(offsets), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))
