"""Seeded, partition-independent table perturbations.

Used to label rows, run what-if adjustments and plant defects for testing the
cleaning rules at scale.  Every random draw is a hash of (seed, purpose, key),
so the same seed and input give the same output however the data is split,
and draws for different purposes are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipstats.functions.expressions import hash_uniform, hash_uniform_open, month_index

# The standard shipping-mode mix: share of orders per mode.
DEFAULT_MODE_WEIGHTS = [("Standard", 0.55), ("Express", 0.25), ("Same Day", 0.08), ("Freight/LTL", 0.12)]


def weighted_label(u: Column, weights: list[tuple[str, float]], exclude: Column | None = None) -> Column:
    """Label for uniform ``u`` against cumulative weights; with ``exclude`` the row's own
    value is skipped and the other weights are renormalised."""
    labels = [lab for lab, _ in weights]
    if exclude is None:
        active = [F.lit(w) for _, w in weights]
    else:
        active = [F.when(F.coalesce(exclude == F.lit(lab), F.lit(False)), F.lit(0.0)).otherwise(F.lit(w))
                  for lab, w in weights]
    total = active[0]
    for a in active[1:]:
        total = total + a
    target = u * total
    expr = None
    running = None
    for lab, a in zip(labels, active):
        running = a if running is None else running + a
        cond = (target < running) & (a > 0)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    last_allowed = None
    for lab, a in zip(labels, active):
        last_allowed = F.when(a > 0, F.lit(lab)) if last_allowed is None else F.when(a > 0, F.lit(lab)).otherwise(last_allowed)
    return expr.otherwise(last_allowed)


def assign_weighted(
    df: DataFrame,
    key: str = "order_id",
    out: str = "label",
    weights: list[tuple[str, float]] | None = None,
    seed: int = 42,
    exclude: str | None = None,
) -> DataFrame:
    weights = list(weights or DEFAULT_MODE_WEIGHTS)
    u = hash_uniform(seed, f"assign:{out}", key)
    return df.withColumn(out, weighted_label(u, weights, F.col(exclude) if exclude else None))


def override_delay(df: DataFrame, where: Column, days: int) -> DataFrame:
    """Delivered rows matching ``where`` get actual = promised + ``days``."""
    hit = where & F.col("actual_delivery_date").isNotNull()
    return df.withColumn(
        "actual_delivery_date",
        F.when(F.coalesce(hit, F.lit(False)), F.date_add("promised_delivery_date", F.lit(int(days)))).otherwise(
            F.col("actual_delivery_date")
        ),
    )


def add_monthly_drift(df: DataFrame, where: Column, slope: float = 0.7, anchor: str = "2024-10") -> DataFrame:
    """Delivered rows matching ``where`` move later by trunc(slope * month_index) days."""
    shift = F.when(
        F.lit(slope) * month_index("order_date", anchor) >= 0,
        F.floor(F.lit(slope) * month_index("order_date", anchor)),
    ).otherwise(F.ceil(F.lit(slope) * month_index("order_date", anchor))).cast("int")
    hit = F.coalesce(where & F.col("actual_delivery_date").isNotNull(), F.lit(False))
    return df.withColumn(
        "actual_delivery_date",
        F.when(hit, F.date_add("actual_delivery_date", shift)).otherwise(F.col("actual_delivery_date")),
    )


def gaussian(seed: int, tag: str, key: str) -> Column:
    """Standard normal draw fixed by (seed, tag, key) (Box-Muller over two hash uniforms)."""
    u1 = hash_uniform_open(seed, f"{tag}:u1", key)
    u2 = hash_uniform(seed, f"{tag}:u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def jitter(df: DataFrame, key: str = "order_id", c: str = "freight_cost", sigma: float = 0.05, seed: int = 42) -> DataFrame:
    """Multiply ``c`` by (1 + e), e ~ Normal(0, sigma) per row; NULL stays NULL."""
    e = F.lit(sigma) * gaussian(seed, f"jitter:{c}", key)
    return df.withColumn(c, F.col(c) * (F.lit(1.0) + e))


# Share of rows hit by each planted defect, in the order they are applied.
DEFECT_RATES = {
    "null_actual": 0.015,
    "null_cost": 0.01,
    "null_segment": 0.005,
    "extreme_cost": 0.0015,
    "negated_cost": 0.0015,
    "extreme_weight": 0.001,
    "early_delivery": 0.0005,
}


def inject_defects(df: DataFrame, key: str = "order_id", seed: int = 42, rates: dict | None = None) -> DataFrame:
    """Plant the seven data defects in order, each on its own independent sample; later ones win."""
    r = {**DEFECT_RATES, **(rates or {})}

    def hit(name: str) -> Column:
        return hash_uniform(seed, f"defect:{name}", key) < F.lit(r[name])

    def draw(name: str) -> Column:
        return hash_uniform(seed, f"value:{name}", key)

    out = df.withColumn(
        "actual_delivery_date",
        F.when(hit("null_actual"), F.lit(None).cast("date")).otherwise(F.col("actual_delivery_date")),
    )
    out = out.withColumn("freight_cost", F.when(hit("null_cost"), F.lit(None).cast("double")).otherwise(F.col("freight_cost")))
    out = out.withColumn(
        "customer_segment", F.when(hit("null_segment"), F.lit(None).cast("string")).otherwise(F.col("customer_segment"))
    )
    big_cost = F.round(F.lit(2_500_000.0) + draw("extreme_cost") * F.lit(7_500_000.0), 2)
    out = out.withColumn("freight_cost", F.when(hit("extreme_cost"), big_cost).otherwise(F.col("freight_cost")))
    out = out.withColumn("freight_cost", F.when(hit("negated_cost"), -F.col("freight_cost")).otherwise(F.col("freight_cost")))
    big_weight = F.round(F.lit(2_000_000.0) + draw("extreme_weight") * F.lit(6_000_000.0), 2)
    out = out.withColumn("weight_kg", F.when(hit("extreme_weight"), big_weight).otherwise(F.col("weight_kg")))
    early = F.date_sub(F.col("order_date"), (F.lit(15) + F.floor(draw("early_delivery") * 30)).cast("int"))
    out = out.withColumn(
        "actual_delivery_date",
        F.when(F.col("actual_delivery_date").isNotNull() & hit("early_delivery"), early).otherwise(
            F.col("actual_delivery_date")
        ),
    )
    return out.select(*df.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The registered what-if queries pick their cohort from the data: the worst
# carrier-lane pair by on-time rate (at least 20 deliveries) and the busiest lane.


def _clean(body: str) -> str:
    from shipstats.operators.cleaning import with_cleaning_steps

    return with_cleaning_steps(body)


COHORT_DELAY_OVERRIDE_SQL = _clean("""
WITH rates AS (SELECT carrier, origin_region, destination_region, count(*) + 4 AS n,
                      CAST(count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) + 2 AS DOUBLE)
                      / (count(*) + 4) AS p
               FROM clean_orders WHERE actual_delivery_date IS NOT NULL AND carrier IS NOT NULL
               GROUP BY carrier, origin_region, destination_region),
pick AS (SELECT carrier, origin_region, destination_region FROM rates
         ORDER BY p + 2 * sqrt(p * (1 - p) / n), carrier, origin_region, destination_region LIMIT 1)
SELECT c.order_id,
       CASE WHEN c.actual_delivery_date IS NOT NULL AND p.carrier IS NOT NULL
            THEN CAST(c.promised_delivery_date + 0 AS DATE) ELSE c.actual_delivery_date END AS actual_delivery_date
FROM clean_orders c LEFT JOIN pick p
  ON p.carrier = c.carrier AND p.origin_region = c.origin_region AND p.destination_region = c.destination_region
""")

LANE_DELAY_DRIFT_SQL = _clean("""
WITH lane AS (SELECT origin_region, destination_region FROM clean_orders GROUP BY 1, 2
              ORDER BY count(*) DESC, origin_region, destination_region LIMIT 1)
SELECT c.order_id,
       CASE WHEN c.actual_delivery_date IS NOT NULL AND l.origin_region IS NOT NULL
            THEN CAST(c.actual_delivery_date + CAST(trunc(0.7 * ((year(c.order_date) * 12 + month(c.order_date))
                                                                  - (2024 * 12 + 10))) AS INTEGER) AS DATE)
            ELSE c.actual_delivery_date END AS actual_delivery_date
FROM clean_orders c LEFT JOIN lane l
  ON l.origin_region = c.origin_region AND l.destination_region = c.destination_region
""")
