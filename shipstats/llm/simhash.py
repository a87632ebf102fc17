"""Near-duplicate groups by SimHash fingerprints, found with the pigeonring principle.

A fingerprint has 64 bits.  Two texts are linked when their fingerprints differ
in at most ``MAX_BITS`` bits, and groups are the connected components of links.

The bits are cut into ``MAX_BITS + 1`` segments placed on a ring.  If two
fingerprints differ in at most d bits overall, some segment starts a chain whose
first l segments together differ in at most ``l * d / segments`` bits, for every l.
For l = 1 that is no difference, for l = 2 at most one.  So every fingerprint is
stored under its five (segment, next segment) values and looked up under the same
values with at most one bit of the second segment flipped; longer chains and then
the whole distance prune what the lookup returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.llm.components import connected_components
from shipstats.sources.storage import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: More stored fingerprints than this under one lookup value are linked by shared midpoints instead of pairs.
CROWD = 1000

_LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit values have each bit set; 255 values at a time are added byte by byte."""
    blocks = np.pad(hashes, (0, -len(hashes) % 255)).reshape(-1, 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = ((blocks >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of a text; 0 when it has no words.

    A-Z are lower-cased, words are split at ASCII white space, and every run of
    ``shingle_words`` words counts as often as it occurs.  A shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist(), strict=True)),
        np.uint64, len(starts))
    bits = _bit_counts(hashes) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row, fp) for every row of ``docs``.

    ``fp`` is the fingerprint as a signed long; ``row``, a hash of the text, tells rows apart that share a doc_id.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values.view(np.int64))], ["doc_id", "row", "fp"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
            .mapInArrow(batches, "doc_id long, row long, fp long"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments; one more than the bits that may differ."""
    n = max_bits + 1
    edges = [-(-64 * k // n) for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _chain_masks(segments: list[tuple[int, int]], length: int) -> list[int]:
    """For each starting segment, the bits of the chain of ``length`` segments from it around the ring."""
    n = len(segments)
    return [_signed(sum(((1 << w) - 1) << a for a, w in (segments[(i + k) % n] for k in range(length)))) for i in range(n)]


def _pick(values: list[int], start: str):
    return F.element_at(F.array(*map(F.lit, values)), F.col(start) + 1)


def links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per distinct fingerprint ``fp``.  Where no more than
    ``crowd`` fingerprints share a lookup value, each linked pair is an edge.
    Fingerprints in a crowd are linked through midpoints: two of them are at most
    2r bits apart exactly when some value lies within r bits of both (r + 1 on one
    side when ``max_bits`` is odd), so everything that touches a midpoint forms a
    star and no pairs are made.
    """
    segments = _segments(max_bits)
    n = len(segments)
    masks = _chain_masks(segments, min(2, n))
    flips = [[0] + [_signed(1 << (a + k)) for a, w in [segments[(i + 1) % n]] for k in range(w)] for i in range(n)]

    def values(variants: list[list[int]]) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(masks[i]).bitwiseXOR(F.lit(flip)).alias("value"))
                for i in range(n) for flip in variants[i]]
        return prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.start", "k.value")

    stored, looked_up = values([[0]] * n), values(flips)
    crowded = stage(stored.groupBy("start", "value").count().where(F.col("count") > crowd).select("start", "value"), "crowds")
    if crowded.isEmpty():
        return _pairs(stored, looked_up, segments, max_bits)
    keys = ["start", "value"]
    pairs = _pairs(stored.join(crowded, keys, "left_anti"), looked_up, segments, max_bits)
    members = looked_up.join(crowded, keys, "left_semi").select("fp").distinct()
    return pairs.unionByName(_midpoint_stars(members, max_bits))


def _pairs(stored: DataFrame, looked_up: DataFrame, segments: list[tuple[int, int]], max_bits: int) -> DataFrame:
    n = len(segments)
    # Spark takes an exploded table for as small as its source and would broadcast it.
    other = looked_up.withColumnRenamed("fp", "other").hint("merge")
    found = stored.join(other, ["start", "value"]).where(F.col("fp") < F.col("other"))
    found = found.withColumn("diff", F.col("fp").bitwiseXOR(F.col("other")))
    for length in range(3, n):
        chain = F.bit_count(F.col("diff").bitwiseAND(_pick(_chain_masks(segments, length), "start")))
        found = found.where(chain <= length * max_bits // n)
    return found.where(F.bit_count("diff") <= max_bits).select(F.col("fp").alias("a"), F.col("other").alias("b"))


def _midpoint_stars(members: DataFrame, max_bits: int) -> DataFrame:
    """Edges that join all of ``members`` that are at most ``max_bits`` apart, as stars around shared midpoints."""
    bits = F.array(*[F.lit(_signed(1 << k)) for k in range(64)])
    ring = inner = reached = members.select("fp", F.col("fp").alias("mid"), F.lit(-1).alias("last"))
    for radius in range(1, (max_bits + 1) // 2 + 1):
        ring = (ring.select("fp", "mid", "last", F.posexplode(bits).alias("pos", "flip")).where(F.col("pos") > F.col("last"))
                .select("fp", F.col("mid").bitwiseXOR(F.col("flip")).alias("mid"), F.col("pos").alias("last")))
        reached = reached.unionByName(ring)
        if radius <= max_bits // 2:
            inner = reached
    hubs = inner.groupBy("mid").agg(F.min("fp").alias("hub"))
    return (reached.join(hubs.hint("merge"), "mid").where(F.col("fp") != F.col("hub"))
            .select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          crowd: int = CROWD) -> DataFrame:
    """Each document's fingerprint and group: (doc_id, row, fp, component_id, first_row).

    ``docs`` needs doc_id and text; other columns are ignored.  One row comes back
    per row of ``docs``, repeated rows included.  ``component_id`` is the smallest
    doc_id that links lead to, the document's own included, and ``first_row`` the
    text hash of that document.  Texts without words (null, empty, blank) have
    fingerprint 0 and are linked like any other; a null doc_id never names a group
    unless the group has no other.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first")
    distinct = stage(prints.groupBy("fp").agg(first), "distinct-fingerprints")
    roots = connected_components(links(distinct.select("fp"), max_bits, crowd)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = rooted.select("fp", "root").join(named, "root").select(
        "fp", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row"))
    return prints.join(groups, "fp").select("doc_id", "row", "fp", "component_id", "first_row")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: that of its smallest doc_id, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.select(F.col("component_id").alias("__id"), F.col("first_row").alias("__first")).distinct()
    keyed = docs.withColumn("__row", F.xxhash64("text"))
    return (keyed.join(kept, (F.col("__row") == F.col("__first")) & F.col("doc_id").cast("long").eqNullSafe(F.col("__id")), "left_semi")
            .dropDuplicates(["doc_id", "__row"]).drop("__row"))
