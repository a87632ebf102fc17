"""When shipments in transit will arrive, judged by how long others of their mode and carrier took."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipstats.functions.smalltables import join_small, materialize_small
from shipstats.operators.cleaning import with_cleaning_steps

GROUP = ["shipping_mode", "carrier"]


def arrival_forecast(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Every order in transit on ``as_of`` (default: the latest order date), its likely arrival and its chance to be on time.

    Of the orders of a mode and carrier that have travelled for t days, a share arrives on
    day t; orders still in transit count for the days they have travelled so far, so slow
    shipments aren't left out.  These shares give the chance to be still under way after
    each day.  ``expected_date`` is the first day by which the order has arrived with even
    chance, null if none of its group took that long; ``on_time_chance`` is that of arriving
    by the promised date, 0 once that has passed.

    Orders of equal group, age and promise share one forecast, made from counts per group
    and age, so single orders are only counted and looked up.
    """
    day = F.lit(as_of or df.agg(F.max("order_date")).first()[0]).cast("date")
    arrived = F.coalesce(F.col("actual_delivery_date") <= day, F.lit(False))
    orders = df.where(F.col("order_date") <= day).select(
        "order_id", *GROUP, "order_date", "promised_delivery_date", arrived.alias("arrived"),
        F.datediff(F.when(arrived, F.col("actual_delivery_date")).otherwise(day), "order_date").alias("days_in_transit"),
        F.datediff("promised_delivery_date", "order_date").alias("days_promised"))

    ages = materialize_small(orders.groupBy(*GROUP, "days_in_transit").agg(F.count(F.lit(1)).alias("n"), F.count_if("arrived").alias("arrived")))
    longest_first = Window.partitionBy(*GROUP).orderBy(F.desc("days_in_transit"))
    stays = ages.withColumn("stays", 1 - F.col("arrived") / F.sum("n").over(longest_first))
    so_far = Window.partitionBy(*GROUP).orderBy("days_in_transit")
    # the chance to be under way after a day; for an order still in transit it is at least 1 / orders of its group, never 0
    left = stays.select(*GROUP, F.struct(F.col("days_in_transit").alias("day"), F.product("stays").over(so_far).alias("left")).alias("point"))
    curves = left.groupBy(*GROUP).agg(F.sort_array(F.collect_list("point")).alias("curve"))

    under_way = orders.where(~F.col("arrived"))
    cell = [*GROUP, "days_in_transit", "days_promised"]
    age, promised = F.col("days_in_transit"), F.col("days_promised")

    def left_after(days):
        return F.element_at(F.filter("curve", lambda p: p["day"] <= days), -1)["left"]

    cells = join_small(under_way.select(*cell).distinct(), curves, GROUP, null_safe=True).withColumn("now", left_after(age))
    even = F.filter("curve", lambda p: (p["day"] > age) & (F.round(1 - p["left"] / F.col("now"), 9) >= 0.5))
    chance = F.when(promised <= age, 0.0).when(promised > age, 1 - left_after(promised) / F.col("now"))
    forecasts = materialize_small(cells.select(*cell, F.get(even, F.lit(0))["day"].alias("days_expected"), chance.alias("on_time_chance")))
    return join_small(under_way, forecasts, cell, null_safe=True).select(
        "order_id", *GROUP, "promised_delivery_date", "days_in_transit",
        F.date_add("order_date", F.col("days_expected")).alias("expected_date"), "on_time_chance")


IN_TRANSIT_ARRIVAL_FORECAST_SQL = with_cleaning_steps("""
WITH t AS (SELECT max(order_date) AS as_of FROM clean_orders),
     o AS (SELECT order_id, shipping_mode, carrier, order_date, promised_delivery_date, as_of, coalesce(actual_delivery_date <= as_of, false) AS arrived,
                  CASE WHEN actual_delivery_date <= as_of THEN actual_delivery_date ELSE as_of END - order_date AS age
           FROM clean_orders, t),
     span AS (SELECT unnest(range(0, greatest(max(age), max(promised_delivery_date - order_date)) + 1)) AS d FROM o),
     groups AS (SELECT shipping_mode, carrier, age, count(*) AS n, count(*) FILTER (WHERE arrived) AS k FROM o GROUP BY ALL),
     rates AS (SELECT shipping_mode, carrier, d, coalesce(sum(k) FILTER (WHERE age = d) / nullif(sum(n) FILTER (WHERE age >= d), 0), 0) AS rate
               FROM groups, span GROUP BY ALL),
     cells AS (SELECT DISTINCT shipping_mode, carrier, age FROM o WHERE NOT arrived),
     chances AS (SELECT c.shipping_mode, c.carrier, c.age, r.d,
                        1 - product(1 - r.rate) OVER (PARTITION BY c.shipping_mode, c.carrier, c.age ORDER BY r.d) AS chance
                 FROM cells c JOIN rates r ON r.shipping_mode IS NOT DISTINCT FROM c.shipping_mode AND r.carrier IS NOT DISTINCT FROM c.carrier AND r.d > c.age)
SELECT order_id, o.shipping_mode, o.carrier, promised_delivery_date, CAST(o.age AS INT) AS days_in_transit,
       CAST(order_date + CAST(min(d) FILTER (WHERE round(chance, 9) >= 0.5) AS INT) AS DATE) AS expected_date,
       coalesce(max(chance) FILTER (WHERE order_date + CAST(d AS INT) = promised_delivery_date), 0) AS on_time_chance
FROM o LEFT JOIN chances c ON c.shipping_mode IS NOT DISTINCT FROM o.shipping_mode AND c.carrier IS NOT DISTINCT FROM o.carrier AND c.age = o.age
WHERE NOT arrived GROUP BY order_id, o.shipping_mode, o.carrier, order_date, promised_delivery_date, o.age
""")
