"""Enrichment from the lane and service-level / rate-card tables.

Spark knows the size of these tables from their files: it broadcasts them while
they are small and shuffles for them otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipstats.functions.expressions import round2, round_amount
from shipstats.schema import LANE

# Distance charged within one city, and for a lane missing from the lane table.
SAME_CITY_KM = 50
UNKNOWN_LANE_KM = 1000


def lane_km_table(lanes: DataFrame) -> DataFrame:
    """Directed (origin_region, destination_region, km): each listed pair in its own
    direction, plus its reverse where the reverse is not listed itself."""
    listed = lanes.select(
        F.col("origin").alias("origin_region"), F.col("destination").alias("destination_region"), "km", F.lit(0).alias("p")
    )
    mirrored = lanes.select(
        F.col("destination").alias("origin_region"), F.col("origin").alias("destination_region"), "km", F.lit(1).alias("p")
    )
    both = listed.unionByName(mirrored)
    return both.groupBy(*LANE).agg(F.min_by("km", "p").alias("listed_km"), F.min("p").alias("listed_reversed"))


def with_distance(
    df: DataFrame, lanes: DataFrame, same_city: int = SAME_CITY_KM, default: int = UNKNOWN_LANE_KM
) -> DataFrame:
    """Adds km: same city -> ``same_city``; listed pair; reversed pair; otherwise ``default``."""
    joined = df.join(lane_km_table(lanes).select(*LANE, "listed_km"), LANE, "left")
    km = (
        F.when(F.col("origin_region") == F.col("destination_region"), F.lit(same_city))
        .otherwise(F.coalesce(F.col("listed_km"), F.lit(default)))
        .cast("int")
    )
    return joined.withColumn("km", km).drop("listed_km").select(*df.columns, "km")


def lane_distances(df: DataFrame, lanes: DataFrame) -> DataFrame:
    """km for every distinct lane used by ``df``."""
    return with_distance(df.select(*LANE).distinct(), lanes).select(*LANE, "km")


def with_service_level(df: DataFrame, service_modes: DataFrame) -> DataFrame:
    """Adds sla_days and sla_promised_date = order_date + sla_days (NULL for unknown modes)."""
    return df.join(service_modes.select("shipping_mode", "sla_days"), "shipping_mode", "left").withColumn(
        "sla_promised_date", F.date_add(F.col("order_date"), F.col("sla_days"))
    ).select(*df.columns, "sla_days", "sla_promised_date")


def with_promised_check(df: DataFrame, service_modes: DataFrame) -> DataFrame:
    out = with_service_level(df, service_modes)
    return out.withColumn("matches_stored", F.col("sla_promised_date") == F.col("promised_delivery_date"))


def _rated(km_col: str = "km") -> Column:
    km = F.col(km_col).cast("double")
    w = F.col("weight_kg")
    return F.when(
        F.col("surcharge").isNotNull(),
        F.col("surcharge") + km * F.col("base_rate") + w * F.col("weight_rate"),
    ).otherwise(km * (F.col("base_rate") + w * F.col("weight_rate")))


def with_rated_cost(df_with_km: DataFrame, service_modes: DataFrame) -> DataFrame:
    """Adds the mode's rate-card columns and rated_cost from km, weight and rates, unrounded.

    A mode with a surcharge: surcharge + km * base_rate + weight * weight_rate;
    otherwise km * (base_rate + weight * weight_rate).  NULL for a NULL or
    unknown mode, or a NULL weight.
    """
    joined = df_with_km.join(service_modes, "shipping_mode", "left")
    return joined.withColumn("rated_cost", _rated())


def clamp_to_value(cost: str = "rated_cost", value: str = "order_value"):
    """Cost held at most cap% then at least floor% of value where the mode has the bound;
    a NULL bound is not applied; a NULL cost stays NULL; rounded to two decimals."""
    c = F.col(cost)
    cap = F.col(value) * F.col("value_cap_pct") / 100.0
    floor = F.col(value) * F.col("value_floor_pct") / 100.0
    capped = F.when(cap.isNotNull(), F.least(c, cap)).otherwise(c)
    floored = F.when(floor.isNotNull(), F.greatest(capped, floor)).otherwise(capped)
    return F.when(c.isNotNull(), round_amount(floored))


def priced(df: DataFrame, lanes: DataFrame, service_modes: DataFrame) -> DataFrame:
    """Adds km, sla_days, sla_promised_date, rated_cost and priced_cost to every order."""
    rated = with_rated_cost(with_distance(df, lanes), service_modes)
    return rated.withColumns(
        {
            "sla_promised_date": F.date_add(F.col("order_date"), F.col("sla_days")),
            "priced_cost": clamp_to_value(),
        }
    ).select(*df.columns, "km", "sla_days", "sla_promised_date", "rated_cost", "priced_cost")


def billing_vs_card(priced_orders: DataFrame) -> DataFrame:
    """Billed against rate-card totals per (carrier, mode) where both are known."""
    rows = priced_orders.filter(F.col("freight_cost").isNotNull() & F.col("priced_cost").isNotNull())
    # Money is summed as decimals, so totals do not depend on the order partitions are added in.
    agg = rows.groupBy("carrier", "shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("freight_cost").cast("decimal(38,6)")).cast("double").alias("billed_total"),
        F.sum(F.col("priced_cost").cast("decimal(38,6)")).cast("double").alias("priced_total"),
    )
    return agg.select(
        "carrier",
        "shipping_mode",
        F.col("orders").cast("long"),
        "billed_total",
        "priced_total",
        round2(F.try_divide(F.col("billed_total") * 100.0, F.col("priced_total"))).alias("billed_to_priced_pct"),
    )


def cost_per_km(df_with_km: DataFrame) -> DataFrame:
    """Orders and mean billed cost per km per (carrier, mode)."""
    agg = df_with_km.groupBy("carrier", "shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.try_divide(F.col("freight_cost"), F.col("km").cast("double"))).alias("cpk"),
    )
    return agg.select("carrier", "shipping_mode", F.col("orders").cast("long"), round2("cpk").alias("avg_cost_per_km"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over ``clean_orders`` (see ``cleaning.with_cleaning_steps``), ``lanes`` and ``service_modes``.

LANE_KM_SQL = """
lane_km AS (SELECT origin_region, destination_region, km FROM (
              SELECT origin AS origin_region, destination AS destination_region, km, 0 AS p FROM lanes
              UNION ALL SELECT destination, origin, km, 1 FROM lanes)
            QUALIFY row_number() OVER (PARTITION BY origin_region, destination_region ORDER BY p) = 1),
with_km AS (SELECT c.*, CAST(CASE WHEN c.origin_region = c.destination_region THEN 50
                                  ELSE coalesce(l.km, 1000) END AS INTEGER) AS km
            FROM clean_orders c LEFT JOIN lane_km l
              ON l.origin_region = c.origin_region AND l.destination_region = c.destination_region),
priced AS (SELECT w.*, m.sla_days, m.base_rate, m.weight_rate, m.surcharge, m.value_floor_pct, m.value_cap_pct,
                  CASE WHEN m.surcharge IS NOT NULL THEN m.surcharge + w.km * m.base_rate + w.weight_kg * m.weight_rate
                       ELSE w.km * (m.base_rate + w.weight_kg * m.weight_rate) END AS rated_cost
           FROM with_km w LEFT JOIN service_modes m ON m.shipping_mode = w.shipping_mode),
clamped AS (SELECT *, CASE WHEN rated_cost IS NOT NULL THEN round(100 * (
                 CASE WHEN value_floor_pct IS NOT NULL
                      THEN greatest(CASE WHEN value_cap_pct IS NOT NULL
                                         THEN least(rated_cost, order_value * value_cap_pct / 100.0)
                                         ELSE rated_cost END, order_value * value_floor_pct / 100.0)
                      ELSE CASE WHEN value_cap_pct IS NOT NULL
                                THEN least(rated_cost, order_value * value_cap_pct / 100.0)
                                ELSE rated_cost END END)) / 100 + 0.0 END AS priced_cost
            FROM priced)
"""


def _with_km(body: str) -> str:
    from shipstats.operators.cleaning import with_cleaning_steps

    return with_cleaning_steps(f"WITH {LANE_KM_SQL.strip()}\n{body}")


LANE_DISTANCE_SQL = _with_km("SELECT DISTINCT origin_region, destination_region, km FROM with_km")
PROMISED_DATE_SQL = _with_km("""
SELECT order_id, sla_days, CAST(order_date + sla_days AS DATE) AS sla_promised_date,
       CAST(order_date + sla_days AS DATE) = promised_delivery_date AS matches_stored
FROM priced
""")
RATE_CARD_COST_SQL = _with_km("SELECT order_id, km, rated_cost FROM priced")
SAME_DAY_COST_CLAMP_SQL = _with_km("SELECT order_id, priced_cost FROM clamped")
BILLING_VS_RATE_CARD_SQL = _with_km("""
SELECT carrier, shipping_mode, count(*) AS orders,
       CAST(sum(CAST(round(freight_cost * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000 AS billed_total,
       CAST(sum(CAST(round(priced_cost * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000 AS priced_total,
       CAST(round(CAST(((CAST(sum(CAST(round(freight_cost * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000) * 100.0
             / nullif(CAST(sum(CAST(round(priced_cost * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000, 0)) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0
         AS billed_to_priced_pct
FROM clamped WHERE freight_cost IS NOT NULL AND priced_cost IS NOT NULL GROUP BY carrier, shipping_mode
""")
COST_PER_KM_BY_CARRIER_SQL = _with_km("""
SELECT carrier, shipping_mode, count(*) AS orders,
       CAST(round(CAST(avg(freight_cost / CAST(km AS DOUBLE)) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS avg_cost_per_km
FROM with_km GROUP BY carrier, shipping_mode
""")
LANE_SCORECARD_SQL = _with_km("""
SELECT origin_region, destination_region, max(km) AS km, count(*) AS total_orders,
       count(*) FILTER (WHERE actual_delivery_date IS NOT NULL) AS delivered_orders,
       CAST(round(CAST((CAST(count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) AS DOUBLE) * 100.0
             / nullif(count(*) FILTER (WHERE actual_delivery_date IS NOT NULL), 0)) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS on_time_percentage,
       CAST(round(CAST(avg(datediff('day', promised_delivery_date, actual_delivery_date)) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS avg_delay_days,
       CAST(round(CAST(avg(freight_cost / CAST(km AS DOUBLE)) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS avg_cost_per_km
FROM with_km GROUP BY origin_region, destination_region
""")


def _rerate_sql() -> str:
    from shipstats.operators.cleaning import CURRENT_ORDERS_SQL

    body = LANE_KM_SQL.replace("FROM clean_orders c", "FROM cur c")
    return f"""WITH cur AS ({CURRENT_ORDERS_SQL}),
{body.strip()}
SELECT order_id, km, CAST(order_date + sla_days AS DATE) AS sla_promised_date, rated_cost, priced_cost, freight_cost
FROM clamped"""


RERATE_ORDERS_SQL = _rerate_sql()

CARRIER_COST_DRIFT_SQL = _with_km("""
, m AS (SELECT carrier, strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders,
               avg(freight_cost / CAST(km AS DOUBLE)) AS cpk
        FROM with_km WHERE freight_cost IS NOT NULL GROUP BY 1, 2)
SELECT carrier, order_month, orders, CAST(round(CAST(cpk AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS avg_cost_per_km,
       CAST(round(CAST(((cpk / lag(cpk) OVER (PARTITION BY carrier ORDER BY order_month) - 1) * 100) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0
         AS change_pct
FROM m
""")
