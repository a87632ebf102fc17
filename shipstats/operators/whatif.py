"""What-ifs: moving volume to other carriers, and Same Day orders to a slower mode.

In :func:`reallocate` the moved orders are a seeded hash sample of the carrier's delivered orders on
the lane.  They go to the lane's other carriers in proportion to the volume each
delivers there, so each counts as on time with those carriers' combined rate on
the lane.  Lane on-time rates are then recomputed: observed outcomes for the
orders that stay, expected outcomes for the moved ones.  Where no other carrier
serves the lane, nothing moves.  :func:`reallocation_plan` covers the whole network and
names the carriers that take over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipstats.functions.expressions import hash_uniform, on_time, round2
from shipstats.functions.smalltables import materialize_small
from shipstats.operators.cleaning import with_cleaning_steps
from shipstats.operators.enrich import LANE_KM_SQL, with_distance, with_rated_cost
from shipstats.operators.metrics import delivered, on_time_counts
from shipstats.schema import LANE


def reallocate(df: DataFrame, carrier: str, origin: str, destination: str, share: float = 0.5, seed: int = 42) -> DataFrame:
    d = delivered(df).withColumn("ok", on_time().cast("double"))
    on_lane = (F.col("origin_region") == F.lit(origin)) & (F.col("destination_region") == F.lit(destination))
    others = d.filter(on_lane & (F.col("carrier") != F.lit(carrier))).agg(F.avg("ok")).first()[0]
    chosen = on_lane & (F.col("carrier") == F.lit(carrier)) & (hash_uniform(seed, "reallocate", "order_id") < F.lit(share))
    moved = F.lit(False) if others is None else F.coalesce(chosen, F.lit(False))
    expected = F.when(moved, F.lit(others)).otherwise(F.col("ok"))
    agg = d.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(moved).alias("moved_orders"),
        F.avg("ok").alias("before"),
        F.avg(expected).alias("after"),
    )
    return agg.select(
        *LANE,
        F.col("delivered_orders").cast("long"),
        F.col("moved_orders").cast("long"),
        round2(F.col("before") * 100.0).alias("on_time_percentage_before"),
        round2(F.col("after") * 100.0).alias("on_time_percentage_after"),
        round2((F.col("after") - F.col("before")) * 100.0).alias("change_pp"),
    )


def reallocation_plan(df: DataFrame, limit: int = 80, share: float = 0.5, receivers: int = 2) -> DataFrame:
    """Which carriers take over ``share`` of the deliveries of every carrier whose on-time rate on a lane is below ``limit`` percent.

    Receivers are the lane's carriers at or above the limit, those with the best rates
    over the whole network first, then by name; they share equally, and one alone takes
    all.  Where there is none, ``to_carrier`` is null and nothing moves.  A moved delivery
    is expected to be on time with the receiver's network rate, where before it had the
    giver's rate on the lane.  Orders without a carrier stay, but count for the lane.

    Works on one row per carrier and lane; no order is read twice.
    """
    counts = materialize_small(on_time_counts(df, ["carrier", *LANE]).withColumnsRenamed({"total_orders": "n", "on_time_orders": "ok"}))
    named = counts.where(F.col("carrier").isNotNull())
    network = named.groupBy("carrier").agg((F.sum("ok") / F.sum("n")).alias("network_rate"))
    good = F.col("ok") * 100 >= F.col("n") * limit
    best = Window.partitionBy(*LANE).orderBy(F.col("network_rate").desc(), "carrier")
    taking = (named.where(good).join(network, "carrier").withColumn("place", F.row_number().over(best)).where(F.col("place") <= receivers)
              .select(*LANE, F.col("carrier").alias("to_carrier"), "network_rate", F.count("carrier").over(Window.partitionBy(*LANE)).alias("sharing")))
    moves = named.where(~good).join(taking, LANE, "left").withColumn(
        "moved_orders", F.coalesce(F.col("n") * F.lit(share) / F.col("sharing"), F.lit(0.0)))
    gained = F.coalesce(F.col("moved_orders") * (F.col("network_rate") - F.col("ok") / F.col("n")), F.lit(0.0))
    change = moves.select(*LANE, F.col("carrier").alias("from_carrier"), "to_carrier", "moved_orders", F.sum(gained).over(Window.partitionBy(*LANE)).alias("gained"))
    lanes = counts.groupBy(*LANE).agg(F.sum("n").alias("lane_n"), F.sum("ok").alias("lane_ok"))
    return change.join(lanes, LANE).select(
        *LANE, "from_carrier", "to_carrier", "moved_orders", (F.col("lane_ok") / F.col("lane_n") * 100.0).alias("lane_rate_before"),
        ((F.col("lane_ok") + F.col("gained")) / F.col("lane_n") * 100.0).alias("lane_rate_after"))


def slower_mode_savings(df: DataFrame, lanes: DataFrame, service_modes: DataFrame, mode: str = "Same Day", slower: str = "Standard", limit_pct: float = 10.0) -> DataFrame:
    """Freight saved per customer segment if orders of ``mode`` that cost over ``limit_pct`` % of their value went by ``slower``.

    An order switches only where the slower mode's rate card is cheaper than its bill;
    without a weight there is no price and it stays.
    """
    costly = df.where((F.col("shipping_mode") == mode) & (F.col("freight_cost") > limit_pct / 100.0 * F.col("order_value")))
    rated = with_rated_cost(with_distance(costly.withColumn("shipping_mode", F.lit(slower)), lanes), service_modes)
    switches = F.col("rated_cost") < F.col("freight_cost")

    def total(cost: str):
        return F.coalesce(F.sum(F.when(switches, F.col(cost).cast("decimal(38,6)"))).cast("double"), F.lit(0.0))

    return rated.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("costly_orders"), F.count_if(switches).alias("switched_orders"),
        total("freight_cost").alias("same_day_cost"), total("rated_cost").alias("standard_cost"),
    ).withColumn("saving", F.col("same_day_cost") - F.col("standard_cost"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LANE_REALLOCATION_PLAN_SQL = with_cleaning_steps("""
WITH counts AS (SELECT carrier, origin_region AS o, destination_region AS d, count(*) AS n,
                       count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) AS ok
                FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY ALL),
     network AS (SELECT carrier, sum(ok) / sum(n) AS r FROM counts GROUP BY carrier),
     taking AS (SELECT o, d, c.carrier, r, count(*) OVER (PARTITION BY o, d) AS sharing FROM (
                  SELECT c.*, w.r FROM counts c JOIN network w USING (carrier) WHERE c.ok * 100 >= 80 * c.n
                  QUALIFY row_number() OVER (PARTITION BY o, d ORDER BY w.r DESC, c.carrier) <= 2) c),
     moves AS (SELECT g.o, g.d, g.carrier AS giver, t.carrier AS taker, coalesce(g.n / 2 / t.sharing, 0) AS moved,
                      coalesce(g.n / 2 / t.sharing * (t.r - g.ok / g.n), 0) AS gained
               FROM counts g LEFT JOIN taking t ON (t.o, t.d) = (g.o, g.d) WHERE g.carrier IS NOT NULL AND g.ok * 100 < 80 * g.n)
SELECT o AS origin_region, d AS destination_region, giver AS from_carrier, taker AS to_carrier, moved AS moved_orders,
       (SELECT sum(ok) / sum(n) * 100 FROM counts c WHERE (c.o, c.d) = (m.o, m.d)) AS lane_rate_before,
       (SELECT (sum(ok) + (SELECT sum(gained) FROM moves x WHERE (x.o, x.d) = (m.o, m.d))) / sum(n) * 100
        FROM counts c WHERE (c.o, c.d) = (m.o, m.d)) AS lane_rate_after
FROM moves m
""")

SAME_DAY_TO_STANDARD_SAVINGS_SQL = with_cleaning_steps(f"""
WITH {LANE_KM_SQL.strip()},
     costly AS (SELECT customer_segment, freight_cost, km * (s.base_rate + weight_kg * s.weight_rate) AS standard
                FROM with_km LEFT JOIN service_modes s ON s.shipping_mode = 'Standard'
                WHERE with_km.shipping_mode = 'Same Day' AND freight_cost > 0.1 * order_value)
SELECT customer_segment, count(*) AS costly_orders, count(*) FILTER (WHERE standard < freight_cost) AS switched_orders,
       coalesce(sum(freight_cost) FILTER (WHERE standard < freight_cost), 0) AS same_day_cost,
       coalesce(sum(standard) FILTER (WHERE standard < freight_cost), 0) AS standard_cost,
       coalesce(sum(freight_cost - standard) FILTER (WHERE standard < freight_cost), 0) AS saving
FROM costly GROUP BY customer_segment
""")
