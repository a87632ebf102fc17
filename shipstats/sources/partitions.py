"""Tables stored by partition that change by switching partitions to new versions.

A change writes its partitions into a folder of its own and then publishes a new
list of where each partition's current rows lie.  Until that list is complete,
readers see the table as it was, so a job that stops halfway loses nothing.
Folders that the list no longer names stay for readers still at work, and for
whoever keeps the table to remove.  One job at a time may change a table.

Partitions can also be stored in buckets: files by the hash of a key, as Spark's
bucketed tables have them.  Rows read from these are already dealt by that key, so
joining or grouping by it moves none of them.  Spark takes the buckets of a table
from its catalog, so the files are entered there under a passing name while a job
reads or writes them; dropping that name leaves the files alone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.functions.expressions import month_label
from shipstats.schema import CLEAN_SCHEMA
from shipstats.sources.storage import list_dirs, list_files, new_version_id, read_text, write_text

MONTH = "order_month"


@dataclass(frozen=True)
class Buckets:
    """Files by the hash of ``key`` in ``count`` buckets."""

    key: str
    count: int

    @property
    def mark(self) -> str:
        """Ends the names of versions that are stored so."""
        return f"-{self.key}-{self.count}"


def _folder(part: str, value) -> str:
    return f"{part}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _current(spark: SparkSession, root: str) -> dict[str, str]:
    """Partition folder to the version that holds its rows; as many entries as the table has partitions."""
    lists = [name for name in list_files(spark, f"{root}/lists") if name.endswith(".json")]
    return json.loads(read_text(spark, f"{root}/lists/{lists[-1]}")) if lists else {}


def _chosen(spark: SparkSession, root: str, part: str, values, but) -> dict[str, str]:
    wanted, unwanted = None if values is None else {_folder(part, v) for v in values}, {_folder(part, v) for v in but}
    return {p: v for p, v in sorted(_current(spark, root).items()) if (wanted is None or p in wanted) and p not in unwanted}


def _read(spark: SparkSession, root: str, schema: T.StructType, chosen: dict[str, str]) -> DataFrame:
    if not chosen:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/data/version={v}/{p}" for p, v in chosen.items()]
    return spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*paths).select(*schema.fieldNames())


def read_parts(spark: SparkSession, root: str, schema: T.StructType, part: str, values=None, but=()) -> DataFrame:
    """The table's rows, or those in the partitions ``values``; partitions in ``but`` are left out.  ``schema`` includes the column ``part``."""
    return _read(spark, root, schema, _chosen(spark, root, part, values, but))


@contextmanager
def _passing_name(spark: SparkSession) -> Iterator[str]:
    name = f"shipstats_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def bucketed_parts(spark: SparkSession, root: str, schema: T.StructType, part: str, buckets: Buckets, values=None, but=()) -> Iterator[DataFrame]:
    """As ``read_parts``, with the rows dealt by ``buckets``; to be used up within the block.

    Only partitions that were stored in another way are shuffled.
    """
    chosen = _chosen(spark, root, part, values, but)
    ready = {p: v for p, v in chosen.items() if v.endswith(buckets.mark)}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sorted(schema.fields, key=lambda f: f.name == part))
    with _passing_name(spark) as name:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{part}`) "
                  f"CLUSTERED BY (`{buckets.key}`) INTO {buckets.count} BUCKETS LOCATION {_text(f'{root}/data')}")
        if ready:
            held = {p: "null" if p == _folder(part, None) else _text(p.split("=", 1)[1]) for p in ready}
            spark.sql(f"ALTER TABLE {name} ADD " + " ".join(
                f"PARTITION (`{part}` = {held[p]}) LOCATION {_text(f'{root}/data/version={v}/{p}')}" for p, v in ready.items()))
        rows = spark.table(name).select(*schema.fieldNames())
        if len(ready) < len(chosen):
            others = _read(spark, root, schema, {p: v for p, v in chosen.items() if p not in ready})
            rows = rows.unionByName(others.repartition(buckets.count, buckets.key))
        yield rows


def replace_parts(df: DataFrame, root: str, part: str, values=(), buckets: Buckets | None = None) -> None:
    """Make ``df`` the content of the partitions that it has rows for; those of ``values`` without rows become empty.

    Spark splits a large partition over several tasks and files.  With ``buckets``
    each task writes its rows where it is, so ``df`` should be dealt by them.
    """
    spark, version = df.sparkSession, new_version_id() + (buckets.mark if buckets else "")
    folder = f"{root}/data/version={version}"
    if buckets:
        with _passing_name(spark) as name:
            writer = df.write.format("parquet").partitionBy(part).bucketBy(buckets.count, buckets.key)
            writer.option("path", folder).saveAsTable(name)
    else:
        df.hint("rebalance", part).write.partitionBy(part).parquet(folder)
    replaced = {_folder(part, v) for v in values}
    kept = {p: v for p, v in _current(spark, root).items() if p not in replaced}
    written = {p: version for p in list_dirs(spark, folder) if p.startswith(f"{part}=")}
    write_text(spark, f"{root}/lists/{version}.json", json.dumps(kept | written))


def republish_months(clean: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Replace ``months`` (all months present when None) with their clean orders; other months stay as they are."""
    df = clean.withColumn(MONTH, month_label("order_date"))
    if months is not None:
        df = df.filter(F.col(MONTH).isin(list(months)))
    replace_parts(df, path, MONTH, months or ())


def read_months(spark: SparkSession, path: str) -> DataFrame:
    return read_parts(spark, path, T.StructType([*CLEAN_SCHEMA.fields, T.StructField(MONTH, T.StringType())]), MONTH)
