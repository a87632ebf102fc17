"""Small hand-made order tables with the odd rows the rules must handle."""

from __future__ import annotations

import datetime as dt

from shipstats.schema import RAW_SCHEMA

D = dt.date
T0 = dt.datetime(2025, 7, 10, 8, 0, 0)


def order(
    oid,
    mode="Standard",
    carrier="A",
    actual=D(2025, 7, 15),
    segment="Retail",
    weight=100.0,
    cost=100.0,
    order_date=D(2025, 7, 10),
    promised=D(2025, 7, 15),
    origin="Mumbai",
    destination="Pune",
    value=1000.0,
    ingested=T0,
):
    return (oid, order_date, mode, carrier, origin, destination, value, weight, segment, promised, actual, cost, ingested)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def cleaning_rows():
    """Twelve orders, all ordered on 2025-07-10, exercising every cleaning rule."""
    return [
        order("1", actual=D(2025, 7, 15), segment="Retail", weight=100.0, cost=100.0),
        order("2", actual=D(2025, 7, 16), segment="Retail", weight=200.0, cost=-300.0),
        order("3", actual=None, segment="Pharma", weight=50000.0, cost=2000000.0),
        order("4", actual=D(2025, 7, 10), segment="Pharma", weight=50000.01, cost=None),
        order("5", actual=D(2025, 7, 9), segment="Retail", weight=900.0, cost=900.0),
        order("6", mode="Express", actual=D(2025, 7, 12), segment=None, weight=300.0, cost=1000000.0),
        order("7", mode="Express", carrier="B", actual=D(2025, 7, 12), segment="Automotive", weight=400.0,
              cost=-3000000.0),
        order("8", mode="Express", carrier="B", actual=D(2025, 7, 12), segment=None, weight=None, cost=None),
        order("9", mode="Same Day", carrier="B", actual=D(2025, 7, 10), segment="Manufacturing", weight=500.0,
              cost=None),
        order("10", carrier=None, actual=D(2025, 7, 15), segment=None, weight=600.0, cost=5000000.0),
        order("11", actual=D(2025, 7, 15), segment=None, weight=50.0, cost=4000000.0),
        order("12", actual=D(2025, 7, 15), segment=None, weight=700.0, cost=1000000.01),
    ]
