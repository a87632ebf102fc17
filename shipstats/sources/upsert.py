"""Keyed upsert of order versions into a current-orders table.

The target is stored by a partition value computed from each row: the order month
(``by_month``) or a hash bucket of the key (``by_hash``).  A batch rewrites only the
partitions that its rows go to and, where a key's partition can change between
versions, those that hold a stored version of one of its keys; only the keys of the
others are read to find these.  The new partitions
replace the old ones in one step (see :mod:`shipstats.sources.partitions`).

Within a partition, rows are stored in buckets by key.  A batch is dealt to the same
buckets, so only its own rows are shuffled; stored ones are merged where they are read.

Versions are compared by ``ingested_at``: an older version never replaces a newer
one, so applying a batch twice, or again after a failure, gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.functions.expressions import month_label
from shipstats.operators.cleaning import latest_versions, newest_rows
from shipstats.schema import RAW_SCHEMA
from shipstats.sources.partitions import MONTH, Buckets, bucketed_parts, read_parts, replace_parts


@dataclass(frozen=True)
class Layout:
    """How the target is partitioned: column name, its value per row, its type, whether a key always
    lands in the same partition, and the number of buckets in each.

    A task merges one bucket of all partitions that a batch changes, so the number should grow
    with the table; a table whose number changes is shuffled once, as its partitions change.
    """

    column: str
    value: Column
    dtype: T.DataType
    fixed_per_key: bool
    buckets: int = 8


def by_hash(buckets: int, key: str = "order_id") -> Layout:
    return Layout("order_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"), T.IntegerType(), True)


def by_month(date_column: str = "order_date", buckets: int = 8) -> Layout:
    return Layout(MONTH, month_label(date_column), T.StringType(), False, buckets)


def _with_part(schema: T.StructType, layout: Layout) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(layout.column, layout.dtype)])


def _touched(spark: SparkSession, target: str, batch: DataFrame, layout: Layout, key: str) -> list:
    """Partitions to rewrite for ``batch``; at most as many as there are months or buckets."""
    own = {r[0] for r in batch.select(layout.value).distinct().collect()}
    if layout.fixed_per_key:
        return [*own]
    keys = _with_part(T.StructType([batch.schema[key]]), layout)
    with bucketed_parts(spark, target, keys, layout.column, Buckets(key, layout.buckets), but=own) as others:
        return [*own, *(r[0] for r in others.join(batch.select(key), key, "left_semi").select(layout.column).distinct().collect())]


def stored_versions(spark: SparkSession, target: str, batch: DataFrame, layout: Layout, key: str = "order_id") -> DataFrame:
    """The stored rows of the keys in ``batch``, reading only the partitions that can hold them."""
    parts = _touched(spark, target, batch, layout, key)
    stored = read_parts(spark, target, _with_part(batch.schema, layout), layout.column, parts)
    return stored.drop(layout.column).join(batch.select(key), key, "left_semi")


def apply_batch(spark: SparkSession, target: str, batch: DataFrame, layout: Layout, key: str = "order_id") -> None:
    """Upsert ``batch`` into ``target``."""
    buckets = Buckets(key, layout.buckets)
    incoming = latest_versions(batch, key, partitions=buckets.count).persist()
    try:
        parts = _touched(spark, target, incoming, layout, key)
        with bucketed_parts(spark, target, _with_part(batch.schema, layout), layout.column, buckets, parts) as stored:
            replace_parts(merged(stored, incoming, layout, key), target, layout.column, parts, buckets)
    finally:
        incoming.unpersist()


def merged(stored: DataFrame, incoming: DataFrame, layout: Layout, key: str = "order_id") -> DataFrame:
    """The newest version of every key among ``stored`` rows, which have their partition's column, and ``incoming`` ones, which get it.

    Shuffles neither side if both are dealt by the same buckets.
    """
    return newest_rows(stored.unionByName(incoming.withColumn(layout.column, layout.value)), key)


def read_target(spark: SparkSession, target: str, layout: Layout, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    return read_parts(spark, target, _with_part(schema, layout), layout.column).drop(layout.column)
