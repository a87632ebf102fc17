"""Exact interpolated medians that hold no group in one task.

Spark's ``median`` keeps every distinct value of a group in one aggregation
buffer; for a hot group of a very large table that is a single task holding most
of the data.  Here each group's value range is cut into equal buckets, and rows are
counted by (group, bucket), which Spark combines before the shuffle.  The bucket
holding the middle ranks becomes the next range, until the middle values are
known.  A round narrows the range by the number of buckets, so two or three are
usual, whatever the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipstats.functions.smalltables import join_small, materialize_small

BUCKETS = 1024
_V = "__value"


def exact_medians(df: DataFrame, value: str, keys: list[str] | tuple[str, ...] = (), buckets: int = BUCKETS) -> DataFrame:
    """Exact median of ``value`` per group of ``keys``; NULL and NaN are skipped.

    Returns ``keys + [value_count, median]``; groups without a value are absent.
    NULL keys form groups of their own.
    """
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias(_V)).filter(F.col(_V).isNotNull() & ~F.isnan(_V))
    whole = v.groupBy(*keys).agg(
        F.count(_V).alias("n"), F.lit(0).cast("long").alias("below"), F.min(_V).alias("lo"), F.max(_V).alias("hi"),
        F.when(F.min(_V) == F.max(_V), F.min(_V)).alias("median"),
    )
    ranges = materialize_small(whole.filter(F.col("n") > 0))
    found = []
    while True:
        found.append(ranges.filter(F.col("median").isNotNull()).select(*keys, F.col("n").alias("value_count"), "median"))
        wide = ranges.filter(F.col("median").isNull())
        if wide.isEmpty():
            return reduce(DataFrame.unionByName, found)
        ranges = materialize_small(_narrowed(v, wide, keys, buckets))


def _bucket(buckets: int) -> Column:
    """Place of a value in its range; the lowest and the highest value never share a bucket, so every round narrows.
    Halves keep the width of a range finite."""
    v, lo, hi = F.col(_V) / 2, F.col("lo") / 2, F.col("hi") / 2
    place = F.floor(F.nanvl(F.coalesce(F.try_divide(v - lo, hi - lo), F.lit(0.0)), F.lit(0.0)) * buckets)
    return F.when(F.col(_V) == F.col("hi"), buckets).when(F.col(_V) == F.col("lo"), -1).otherwise(F.least(place, F.lit(buckets - 1)))


def _narrowed(v: DataFrame, ranges: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """The part of each range that holds the middle ranks, with the median where that part settles it."""
    inside = join_small(v, ranges.select(*keys, "n", "below", "lo", "hi"), keys, how="inner", null_safe=True)
    counted = inside.filter(F.col(_V).between(F.col("lo"), F.col("hi"))).groupBy(*keys, _bucket(buckets).alias("bucket")).agg(
        F.first("n").alias("n"), F.first("below").alias("below"), F.count(F.lit(1)).alias("c"), F.min(_V).alias("lo"), F.max(_V).alias("hi")
    )
    upto = F.col("below") + F.sum("c").over(Window.partitionBy(*keys).orderBy("bucket"))
    ranked = counted.withColumn("upto", upto).withColumn("below", F.col("upto") - F.col("c"))

    def holds(rank: Column) -> Column:
        return (F.col("below") <= rank) & (rank < F.col("upto"))

    middle = ranked.filter(holds(F.floor((F.col("n") - 1) / 2)) | holds(F.floor(F.col("n") / 2)))
    # Two buckets mean that the middle values are the highest of one and the lowest of the next.
    settled = (F.count(F.lit(1)) == 2) | (F.min("lo") == F.max("hi"))
    return middle.groupBy(*keys).agg(
        F.first("n").alias("n"), F.min("below").alias("below"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.when(settled, (F.min("hi") + F.max("lo")) / 2).alias("median"),
    )


def exact_median_value(df: DataFrame, value: str) -> float | None:
    """Exact median of one column over the whole frame (None when empty)."""
    row = exact_medians(df, value).first()
    return row["median"] if row else None
