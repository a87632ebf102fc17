"""Multi-step jobs: the standard report set, the dashboard datasets and the full refresh.

The full refresh runs raw files -> typed raw table -> clean table (with its
audit and null profile) -> published table -> reports and panels.  Each step
writes its output under the run folder and is skipped when that output is
already complete (Spark's ``_SUCCESS`` marker), so rerunning after a failure
resumes at the first unfinished step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipstats.functions.smalltables import materialize_small
from shipstats.operators import cleaning, panels, sampling
from shipstats.operators.cleaning import CleaningRun
from shipstats.operators.cube import kpi_cube
from shipstats.plans.report_sql import run_reports
from shipstats.schema import CLEAN_SCHEMA, RAW_SCHEMA
from shipstats.sources.ingest import land_orders
from shipstats.sources.publish import current_version, publish, read_published
from shipstats.sources.storage import path_exists


def standard_reports(df: DataFrame) -> dict[str, DataFrame]:
    """The eight standard reports over a clean order table, by name, from one pass over the orders."""
    return run_reports(materialize_small(kpi_cube(df)))


def dashboard_datasets(df: DataFrame) -> dict[str, DataFrame]:
    """The six chart-ready tables behind the dashboard panels, by name."""
    return {
        "panel_carrier_otd": panels.carrier_panel(df),
        "panel_delay_distribution": panels.box_stats(df, "shipping_mode"),
        "panel_cost_vs_value": sampling.cost_sample(df, 2000, 42),
        "panel_monthly_trend": panels.monthly_panel(df),
        "panel_route_matrix": panels.route_matrix(df),
        "panel_segment_status": panels.status_by_segment(df),
    }


def as_rows(tables: dict[str, DataFrame], name_column: str = "report") -> DataFrame:
    """Stack named result tables as (name, row_json) so they travel as one table."""
    out = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias(name_column), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        out = part if out is None else out.unionByName(part)
    return out


def write_tables(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to ``folder/<name>`` (replacing it) and return (name, rows, path)."""
    spark = next(iter(tables.values())).sparkSession
    index = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "table_name string, row_count long, path string")


def publish_clean(run: CleaningRun, root: str, name: str = "freight_orders_clean") -> DataFrame:
    """Publish the clean table as the new version of ``name`` under ``root`` (replacing the
    previous one), write its cleaning audit and before/after null profile alongside, and
    return the published table (also registered as view ``name``)."""
    published = publish(run.table, root, name)
    version = current_version(published.sparkSession, root, name)
    run.audit().coalesce(1).write.mode("overwrite").parquet(f"{version}_audit")
    profile = cleaning.null_profile(run.raw, "raw").unionByName(cleaning.null_profile(published, "clean"))
    profile.coalesce(1).write.mode("overwrite").parquet(f"{version}_null_profile")
    return published


def _done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _step(spark: SparkSession, path: str, produce: Callable[[], DataFrame], log: list, name: str) -> DataFrame:
    if _done(spark, path):
        log.append((name, "skipped", path))
    else:
        produce().write.mode("overwrite").parquet(path)
        log.append((name, "written", path))
    return spark.read.parquet(path)


def daily_refresh(spark: SparkSession, raw_path: str, run_folder: str, fmt: str = "parquet") -> DataFrame:
    """Full, restartable refresh; returns (step, status, path) for every step."""
    root = run_folder.rstrip("/")
    log: list = []
    typed_path = f"{root}/raw_typed"
    if _done(spark, typed_path):
        log.append(("raw_typed", "skipped", typed_path))
    else:
        land_orders(spark, raw_path, fmt, typed_path, f"{root}/raw_quarantine")
        log.append(("raw_typed", "written", typed_path))
    raw = spark.read.schema(RAW_SCHEMA).parquet(typed_path)
    run = CleaningRun(raw)
    clean = _step(spark, f"{root}/clean_orders", lambda: run.table, log, "clean_orders")
    _step(spark, f"{root}/cleaning_audit", run.audit, log, "cleaning_audit")
    _step(
        spark,
        f"{root}/null_profile",
        lambda: cleaning.null_profile(raw, "raw").unionByName(cleaning.null_profile(clean, "clean")),
        log,
        "null_profile",
    )
    published_root = f"{root}/published"
    try:
        current = read_published(spark, published_root, "freight_orders_clean")
        log.append(("published", "skipped", published_root))
    except FileNotFoundError:
        current = publish(spark.read.schema(CLEAN_SCHEMA).parquet(f"{root}/clean_orders"), published_root,
                          "freight_orders_clean")
        log.append(("published", "written", published_root))
    for name, df in {**standard_reports(current), **dashboard_datasets(current)}.items():
        _step(spark, f"{root}/outputs/{name}", lambda df=df: df, log, name)
    return spark.createDataFrame(log, "step string, status string, path string")
