"""Typed readers for the freight tables.

All readers apply the declared schemas from :mod:`shipstats.schema`; NaN in a
double column is read as NULL, since in the feed NaN means "missing".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipstats.functions.expressions import nan_to_null
from shipstats.schema import DOUBLE_COLUMNS, LANES_SCHEMA, RAW_SCHEMA, SERVICE_MODES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a dataset folder holding ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in the double columns; every other value is untouched."""
    return df.select(*[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in df.columns])


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Raw order feed (13 columns) from Parquet, declared schema, NaN as NULL."""
    return conform(spark.read.schema(RAW_SCHEMA).parquet(path))


def read_lanes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANES_SCHEMA).parquet(path)


def read_service_modes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SERVICE_MODES_SCHEMA).parquet(path)


def orders_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_orders(spark, table_path(data_dir, "freight_orders"))


def lanes_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lanes(spark, table_path(data_dir, "lanes"))


def service_modes_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_service_modes(spark, table_path(data_dir, "service_modes"))
