"""Rounding on exact ties, and what-ifs and changes that have nothing to compare with."""

from datetime import date

from pyspark.sql import functions as F

from shipstats.functions.expressions import round2
from shipstats.operators.whatif import reallocate
from shipstats.plans.refresh import as_rows


def test_quotients_on_a_tie_round_away_from_zero(spark):
    row = spark.range(1).select(
        round2(F.lit(-41) / F.lit(40)).alias("a"), round2(F.lit(23) / F.lit(40)).alias("b"), round2(F.lit(0.004) * -1).alias("c"),
        round2(F.lit(None).cast("double")).alias("d")).first()
    assert (row.a, row.b, str(row.c), row.d) == (-1.03, 0.58, "0.0", None)


def test_nothing_moves_on_a_lane_with_one_carrier(spark):
    day = date(2025, 1, 1)
    rows = [(f"o{k}", "A", "X", "Y", day, day) for k in range(20)] + [(f"p{k}", c, "X", "Z", day, day) for k in range(20) for c in "AB"]
    orders = spark.createDataFrame(
        rows, "order_id string, carrier string, origin_region string, destination_region string, actual_delivery_date date, promised_delivery_date date")
    alone = {r.destination_region: r.moved_orders for r in reallocate(orders, "A", "X", "Y").collect()}
    shared = {r.destination_region: r.moved_orders for r in reallocate(orders, "A", "X", "Z").collect()}
    assert alone == {"Y": 0, "Z": 0} and shared["Y"] == 0 and 0 < shared["Z"] < 20


def test_reports_keep_null_fields(spark):
    frame = spark.createDataFrame([(None, 1)], "carrier string, n int")
    assert as_rows({"r": frame}).first().row_json == '{"carrier":null,"n":1}'
