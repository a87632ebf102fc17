"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected on a few random directions and ordered along a Hilbert curve
through the cells of that projection.  Several such orders, each with its own
directions and cell borders, are cut into ranges.  A query looks at its range and
the neighbouring ones on every curve; what it finds there is merged and ranked by
the exact inner product.  Directions and borders come from a sample; all vectors are indexed.

How much of a curve a query must see depends on the vectors.  Where they lie in
clusters a small share is enough; where they fill their space evenly, as random
vectors do, only a large part of the table holds most of the true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipstats.sources.storage import stage

CURVES = 14
#: Projected dimensions, and bits of each that the curve follows.
DIMENSIONS, BITS = 8, 3
RANGES = 30
#: A query sees this share of the ranges on either side of its own, one at least.
REACH = 0.04
#: Ranges are made larger rather than hold fewer vectors than this, and more of them are made rather than hold more.
LEAST_ROWS, MOST_ROWS = 100, 50_000
SAMPLE_VECTORS = 10_000
#: Queries that an exact search compares with one block of MOST_ROWS vectors at a time.
MOST_QUERIES = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell coordinates (0 to 2**bits - 1) on the Hilbert curve through all cells."""
    x = cells.astype(np.int64).copy()
    dims, top = x.shape[1], 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for k in range(dims):
            high = (x[:, k] & bit) > 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, k]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            x[:, k] ^= swap
        bit >>= 1
    for k in range(1, dims):
        x[:, k] ^= x[:, k - 1]
    turn, bit = np.zeros(len(x), np.int64), top
    while bit > 1:
        turn ^= np.where((x[:, -1] & bit) > 0, bit - 1, 0)
        bit >>= 1
    x ^= turn[:, None]
    keys = np.zeros(len(x), np.int64)
    for b in range(bits - 1, -1, -1):
        for k in range(dims):
            keys = keys << 1 | (x[:, k] >> b & 1)
    return keys


@dataclass(frozen=True)
class Curve:
    directions: np.ndarray
    borders: np.ndarray
    cuts: np.ndarray

    def keys(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Places on the curve; vectors in one cell are spread by their ids, so that a full cell can be cut."""
        projected = vectors @ self.directions
        cells = np.stack([np.searchsorted(b, p) for b, p in zip(self.borders, projected.T, strict=True)], axis=1)
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        return hilbert_keys(cells, BITS) << 20 | spread.astype(np.int64)

    def ranges(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, self.keys(vectors, ids), "right")


def lay_curves(sample: np.ndarray, ids: np.ndarray, ranges: int, curves: int = CURVES, seed: int = 17) -> list[Curve]:
    """Curves whose cells and ranges hold about equally many of the sample's vectors."""
    rng, laid = np.random.default_rng(seed), []
    width = sample.shape[1]
    for _ in range(curves):
        directions = np.linalg.qr(rng.normal(size=(width, width)))[0][:, :DIMENSIONS]
        shift = rng.uniform(-0.5, 0.5, directions.shape[1])
        steps = np.arange(1, 1 << BITS)
        borders = np.stack([np.quantile(p, np.clip((steps + s) / (1 << BITS), 0, 1)) for p, s in zip((sample @ directions).T, shift, strict=True)])
        curve = Curve(directions, borders, np.zeros(0, np.int64))
        keys = np.sort(curve.keys(sample, ids))
        laid.append(Curve(directions, borders, keys[np.arange(1, ranges) * len(keys) // ranges]))
    return laid


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _usable(vectors: DataFrame) -> DataFrame:
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("embedding") == (width.width if width else 0)).distinct()


def _search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if queries.num_rows and rows.num_rows:
            wanted, vectors = _matrix(queries["embedding"]), _matrix(rows["embedding"])
            query_ids, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
            for start in range(0, len(wanted), 256):
                block = wanted[start:start + 256] @ vectors.T
                least = np.partition(block, max(block.shape[1] - k, 0), axis=1)[:, max(block.shape[1] - k, 0)]
                for row, products in enumerate(block):
                    # the fast product may differ in the last bits, so ties are settled by the exact one
                    near = np.flatnonzero(products >= least[row] - 1e-9 * (1 + abs(least[row])))
                    scores = (vectors[near] * wanted[start + row]).sum(axis=1)
                    best = np.lexsort((ids[near], -scores))[:k]
                    found[0].append(np.full(len(best), query_ids[start + row]))
                    found[1].append(ids[near][best])
                    found[2].append(scores[best])
        columns = [np.concatenate(f) if f else np.zeros(0) for f in found]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return search


def _in_blocks(searched: DataFrame, candidates: DataFrame, most_queries: int, most_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both tables in blocks of bounded size, each once for every block of the other; ``range`` numbers the pairs of blocks."""
    across, down = (max(1, -(-df.count() // most)) for df, most in ((searched, most_queries), (candidates, most_rows)))

    def own(column: str, blocks: int):
        return F.pmod(F.xxhash64(column), F.lit(blocks))

    looking = searched.select("query_id", "embedding", F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("there"))
    rows = candidates.select("vec_id", "embedding", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("there"))
    looking = looking.select((F.col("there") * across + own("query_id", across)).alias("range"), "query_id", "embedding")
    rows = rows.select((own("vec_id", down) * across + F.col("there")).alias("range"), "vec_id", "embedding")
    return looking, rows


def nearest(vectors: DataFrame, is_query, k: int = 20, curves: int = CURVES, exact: bool = False) -> DataFrame:
    """The ``k`` nearest vectors found for each query: (query_id, rank, vec_id, score).

    ``is_query`` is a condition on vec_id.  ``score`` is the inner product in double
    precision; ties go to the smaller vec_id.  A vector never finds itself.  Vectors
    that are null, zero, or hold null or non-finite numbers take no part, nor do those
    of another length than most.  Repeated rows count once.

    Of equal vectors only the k + 1 with the smallest ids can be among anyone's
    nearest, so the others are searched for but not searched; equal queries share one search.

    With ``exact`` every query is compared with every vector, block by block, and no curve is laid.
    """
    usable = stage(_usable(vectors), "vectors")
    empty = "query_id long, rank int, vec_id long, score double"
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = stage(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "candidates")
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).collect()
    if not sample:
        return usable.sparkSession.createDataFrame([], empty)
    n = candidates.count()
    ranges = max(1, min(RANGES, n // LEAST_ROWS), n // MOST_ROWS)
    reach = max(1, round(ranges * REACH))
    laid = lay_curves(np.array([r.embedding for r in sample], float), np.array([r.vec_id for r in sample]), ranges, 0 if exact else curves)

    def along_curves(steps: range):
        def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in source:
                matrix, ids = _matrix(batch.column(1)), batch.column(0).to_numpy()
                for number, curve in enumerate(laid):
                    own = curve.ranges(matrix, ids) if len(ids) else np.zeros(0, np.int64)
                    for step in steps:
                        there = (own + step >= 0) & (own + step < ranges)
                        part = batch.filter(pa.array(there))
                        yield pa.RecordBatch.from_arrays([pa.array((number * ranges + own + step)[there], pa.int64()), *part.columns], ["range", *batch.schema.names])
        return batches

    queries = usable.where(is_query)
    searched = stage(queries.groupBy("embedding").agg(F.min("vec_id").alias("query_id")), "queries")
    if exact:
        looking, rows = _in_blocks(searched, candidates, MOST_QUERIES, MOST_ROWS)
    else:
        rows = candidates.mapInArrow(along_curves(range(1)), "range long, vec_id long, embedding array<float>")
        looking = searched.select("query_id", "embedding").mapInArrow(along_curves(range(-reach, reach + 1)), "range long, query_id long, embedding array<float>")
    found = (looking.groupBy("range").cogroup(rows.groupBy("range")).applyInArrow(_search(k + 1), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = [F.desc("score"), F.col("vec_id")]
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k + 1)
    neighbours = best.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    sharing = queries.select(F.col("vec_id").alias("own"), "embedding").join(searched, "embedding").select("own", "query_id")
    others = F.slice(F.filter("found", lambda f: f.vec_id != F.col("own")), 1, k)
    return (sharing.join(neighbours, "query_id").select(F.col("own").alias("query_id"), F.posexplode(others).alias("place", "f"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "f.vec_id", "f.score"))
