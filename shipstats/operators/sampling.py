"""Seeded exact-size samples that do not depend on partitioning.

Each row gets a 64-bit hash of (seed, key).  Ordering by that hash is a
uniformly random permutation fixed by the seed, so the first ``n`` rows are a
sample without replacement in which every row has the same chance.

Rows are first thinned by a hash threshold: with ``N`` rows, keeping those
whose hash falls in the lowest fraction ``(n + 8 sqrt(n) + 64) / N`` leaves
slightly more than ``n`` candidates (checked, and widened if short), so the
final cut never sees more than about ``n`` rows however many partitions the
input has.  Candidates are then counted per hash bucket; every bucket below the
boundary bucket is taken whole and only the boundary bucket is sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16


def _hash(seed: int, key: str):
    return F.xxhash64(F.lit(int(seed)), F.lit("sample"), F.col(key))


def _unit(h):
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def exact_sample(df: DataFrame, key: str = "order_id", n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows of ``df``; ``key`` must identify rows."""
    columns = df.columns
    total = df.count()
    if total <= n:
        return df
    h = df.withColumn("__h", _hash(seed, key))
    fraction = min(1.0, (n + 8 * math.sqrt(n) + 64) / total)
    while True:
        candidates = h.filter(_unit(F.col("__h")) < F.lit(fraction))
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 2)
    bucket = F.shiftright(F.col("__h"), 64 - _BUCKET_BITS)
    candidates = candidates.withColumn("__b", bucket)
    counts = candidates.groupBy("__b").agg(F.count(F.lit(1)).alias("c"))
    rows = sorted(counts.collect(), key=lambda r: r["__b"])
    upto = 0
    for r in rows:
        if upto + r["c"] >= n:
            cut, need = r["__b"], n - upto
            break
        upto += r["c"]
    whole = candidates.filter(F.col("__b") < F.lit(cut))
    rank = Window.partitionBy("__b").orderBy("__h", key)
    part = (
        candidates.filter(F.col("__b") == F.lit(cut))
        .withColumn("__r", F.row_number().over(rank))
        .filter(F.col("__r") <= need)
    )
    return whole.select(*columns).unionByName(part.select(*columns))


def cost_sample(df: DataFrame, n: int = 2000, seed: int = 42, ratio: float = 0.10) -> DataFrame:
    """Sampled orders against the ``ratio`` of value line (scatter panel)."""
    s = exact_sample(df, "order_id", n, seed)
    threshold = F.lit(ratio) * F.col("order_value")
    return s.select(
        "order_id", "carrier", "order_value", "freight_cost",
        threshold.alias("threshold"),
        (F.col("freight_cost") > threshold).alias("above_threshold"),
    )



