"""Derived statistics (one row per group) and how they are joined back.

A table such as "median cost per (mode, carrier)" is usually tiny, but nothing
about the input promises that.  ``materialize_small`` computes it once and stores
it, so that Spark knows its size from its files: it broadcasts a small one, and
shuffles for one over ``spark.sql.autoBroadcastJoinThreshold``, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.sources.storage import stage


def materialize_small(df: DataFrame) -> DataFrame:
    return stage(df, "statistics")


def join_small(df: DataFrame, small: DataFrame, keys: list[str], how: str = "left", null_safe: bool = False) -> DataFrame:
    """Join a per-group statistic table onto ``df`` by ``keys``.

    With ``null_safe`` a NULL key matches the NULL group; otherwise rows with a
    NULL key find no statistic.  Without keys ``small`` must hold one row at most.
    """
    if not keys:
        return df.join(F.broadcast(small), how=how)
    if not null_safe:
        return df.join(small, on=keys, how=how)
    renamed = small.withColumnsRenamed({k: f"__k_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(renamed[f"__k_{k}"])
    return df.join(renamed, on=cond, how=how).drop(*[f"__k_{k}" for k in keys])
