"""Published tables that are replaced as a whole.

Each publish writes a complete new version folder; Spark's commit writes the
``_SUCCESS`` marker last, and readers resolve the newest version that has one.
A reader therefore sees either the old or the new table, never a mix, and a
failed publish leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipstats.sources.storage import list_dirs, new_version_id, path_exists


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the new current version of ``name`` and register it as a SQL view."""
    path = f"{root.rstrip('/')}/{name}/{new_version_id()}"
    df.write.mode("errorifexists").parquet(path)
    return read_published(df.sparkSession, root, name)


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    base = f"{root.rstrip('/')}/{name}"
    versions = (v for v in reversed(list_dirs(spark, base)) if v.startswith("v") and "_" not in v)
    return next((f"{base}/{v}" for v in versions if path_exists(spark, f"{base}/{v}/_SUCCESS")), None)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of ``name``, also registered as temporary view ``name``."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df
