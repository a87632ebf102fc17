"""The history of orders: each state with the period in which it was the known one.

Reports rebuilt from the states known at a past moment show what was reported then,
whatever has been corrected since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipstats.functions.expressions import month_label, on_time, round2
from shipstats.functions.smalltables import materialize_small
from shipstats.schema import CLEAN_COLUMNS


def order_history(raw: DataFrame) -> DataFrame:
    """One row per order and state, ``valid_from`` its arrival and ``valid_to`` the next state's (null for the last).

    A version that repeats the one before it in all but ``ingested_at`` opens no new
    period; a return to an older state does.  Re-sent rows are combined before orders
    are brought together, so an order sent again very often is no larger than another.
    """
    arrival = Window.partitionBy("order_id").orderBy("ingested_at")
    state = F.struct(*CLEAN_COLUMNS)
    changed = raw.distinct().withColumn("__same", state.eqNullSafe(F.lag(state).over(arrival))).where(~F.col("__same"))
    return changed.select(*CLEAN_COLUMNS, F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(arrival).alias("valid_to"))


def known_at(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The orders received by ``moment`` in the state that was known then."""
    t = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).drop("valid_from", "valid_to")


def _next_month_start(moment: str) -> Column:
    """The first 00:00 UTC of a month after ``moment``."""
    return F.add_months(F.trunc(F.to_utc_timestamp(moment, F.current_timezone()), "month"), 1)


def on_time_vintages(raw: DataFrame) -> DataFrame:
    """Monthly on-time rate per carrier as known at each month's end, from the first arrival to the last.

    A state counts from the month's end after it arrived until the one after it was
    replaced.  These changes are summed per carrier, order month and month's end, and
    then added up, so no order is repeated for the months it stood.  Orders delivered
    before they were placed never count.
    """
    counted = order_history(raw).where(F.col("actual_delivery_date") >= F.col("order_date")).withColumn("ok", on_time().cast("int"))
    comes = F.struct(_next_month_start("valid_from").alias("known_on"), F.lit(1).alias("n"), F.col("ok").alias("ok"))
    goes = F.struct(_next_month_start("valid_to").alias("known_on"), F.lit(-1).alias("n"), (-F.col("ok")).alias("ok"))
    keys = ["carrier", "order_month"]
    changes = materialize_small(counted.select("carrier", month_label().alias("order_month"), F.explode(F.array(comes, goes)).alias("c"))
                                .where("c.known_on is not null").groupBy(*keys, "c.known_on").agg(F.sum("c.n").alias("n"), F.sum("c.ok").alias("ok")))
    last = raw.agg(F.max("ingested_at").alias("latest")).select(_next_month_start("latest").alias("last"))
    ends = changes.groupBy(*keys).agg(F.min("known_on").alias("first")).join(F.broadcast(last)).select(
        *keys, F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("known_on"), F.lit(0).alias("n"), F.lit(0).alias("ok"))
    steps = changes.unionByName(ends).groupBy(*keys, "known_on").agg(F.sum("n").alias("n"), F.sum("ok").alias("ok"))
    so_far = Window.partitionBy(*keys).orderBy("known_on")
    known = steps.select("known_on", *keys, F.sum("n").over(so_far).alias("total_orders"), F.sum("ok").over(so_far).alias("on_time_orders"))
    return known.where("total_orders > 0").withColumn("on_time_percentage", round2(F.col("on_time_orders") / F.col("total_orders") * 100.0))


# ---------------------------------------------------------------- reference SQL (DuckDB)

OTD_REPORT_VINTAGES_SQL = """
WITH raw AS (SELECT DISTINCT order_id, order_date, carrier, promised_delivery_date, actual_delivery_date, ingested_at FROM freight_orders),
     span AS (SELECT date_trunc('month', min(ingested_at)) + INTERVAL 1 MONTH AS a, date_trunc('month', max(ingested_at)) + INTERVAL 1 MONTH AS b FROM raw),
     cuts AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS cut FROM span),
     known AS (SELECT * FROM cuts JOIN raw ON ingested_at < cut
               QUALIFY row_number() OVER (PARTITION BY cut, order_id ORDER BY ingested_at DESC) = 1)
SELECT CAST(cut AS DATE) AS known_on, carrier, strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders,
       count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) AS on_time_orders,
       CAST(round(CAST(count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) / count(*) * 100 AS DECIMAL(38, 12)), 2) AS DOUBLE) AS on_time_percentage
FROM known WHERE actual_delivery_date >= order_date GROUP BY ALL
"""

ORDER_HISTORY_SQL = """
WITH raw AS (SELECT DISTINCT order_id, order_date, shipping_mode, carrier, origin_region, destination_region,
                    CASE WHEN isnan(order_value) THEN NULL ELSE order_value END AS order_value,
                    CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
                    customer_segment, promised_delivery_date, actual_delivery_date,
                    CASE WHEN isnan(freight_cost) THEN NULL ELSE freight_cost END AS freight_cost, ingested_at
             FROM freight_orders),
     numbered AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS version FROM raw),
     states AS (SELECT n.* FROM numbered n LEFT JOIN numbered p ON p.order_id = n.order_id AND p.version = n.version - 1
                WHERE p.order_id IS NULL
                   OR (n.order_date, n.order_value, n.promised_delivery_date, n.origin_region, n.destination_region)
                      <> (p.order_date, p.order_value, p.promised_delivery_date, p.origin_region, p.destination_region)
                   OR n.shipping_mode IS DISTINCT FROM p.shipping_mode OR n.carrier IS DISTINCT FROM p.carrier
                   OR n.weight_kg IS DISTINCT FROM p.weight_kg OR n.customer_segment IS DISTINCT FROM p.customer_segment
                   OR n.actual_delivery_date IS DISTINCT FROM p.actual_delivery_date
                   OR n.freight_cost IS DISTINCT FROM p.freight_cost)
SELECT s.* EXCLUDE (ingested_at, version), s.ingested_at AS valid_from,
       (SELECT min(l.ingested_at) FROM states l WHERE l.order_id = s.order_id AND l.ingested_at > s.ingested_at) AS valid_to
FROM states s
"""
