"""Per-session reuse of the cleaning run over a dataset folder.

Reports over the same raw feed share one cleaning run (staged current orders
and its statistics), the way a team publishes the clean table once and runs
every report from it.  The key includes the names, lengths and modification times
of the feed's files, so a changed feed is cleaned again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shipstats.operators.cleaning import CleaningRun
from shipstats.sources.tables import orders_in, table_path

_RUNS: dict[tuple, CleaningRun] = {}


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file under ``path`` is added, removed or rewritten; reads no file's content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{row['n']}-{(row['h'] or 0) & (1 << 64) - 1:016x}"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total length of the files under ``path``; reads no file's content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def cleaning_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    path = table_path(data_dir, "freight_orders")
    key = (spark.sparkContext.applicationId, path, fingerprint(spark, path))
    run = _RUNS.get(key)
    if run is None:
        run = CleaningRun(orders_in(spark, data_dir))
        _RUNS[key] = run
    return run


def clean(spark: SparkSession, data_dir: str):
    return cleaning_run(spark, data_dir).table


def movements(spark: SparkSession, data_dir: str):
    """Clean orders for reports on who moved what, where and when; see ``CleaningRun.movements``."""
    return cleaning_run(spark, data_dir).movements
