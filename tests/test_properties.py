"""Laws that hold on any input: partitioning does not matter, cleaning is idempotent,
and reports agree with the panels that chart them."""

import datetime as dt

from pyspark.sql import functions as F

from shipstats.functions.expressions import round2
from shipstats.operators import metrics, panels
from shipstats.operators.cleaning import CleaningRun
from shipstats.schema import CLEAN_COLUMNS
from shipstats.sources.tables import orders_in


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


def test_cleaning_does_not_depend_on_partitioning(spark, sf001):
    raw = orders_in(spark, sf001)
    a = CleaningRun(raw, stage_input=False).table
    b = CleaningRun(raw.repartition(13, "carrier"), stage_input=False).table
    assert rows(a) == rows(b)


def test_cleaning_twice_changes_nothing(spark, data_root):
    raw = orders_in(spark, f"{data_root}/odd")
    once = CleaningRun(raw).table
    again = CleaningRun(once.withColumn("ingested_at", F.lit(dt.datetime(2026, 1, 1)))).table
    assert rows(once) == rows(again)
    assert once.count() == again.count()


def test_reports_agree_with_their_panels(spark, sf001):
    df = CleaningRun(orders_in(spark, sf001)).table
    a1 = {r["carrier"]: r["on_time_percentage"] for r in metrics.on_time_rate(df, "carrier").collect()}
    d1 = {r["carrier"]: r["on_time_pct"] for r in panels.carrier_panel(df).collect()}
    assert a1 == d1
    a5 = {r["order_month"]: (r["total_orders"], r["avg_delay_days"]) for r in metrics.monthly_trend(df).collect()}
    d4 = {r[0]: (r[1], r[2]) for r in panels.monthly_panel(df).select(
        "order_month", "total_orders", round2("avg_delay")).collect()}
    assert a5 == d4
    assert df.columns == CLEAN_COLUMNS
