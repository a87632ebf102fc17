"""Order, delay and cost figures that add up, kept at every level that the standard reports need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipstats.functions.expressions import delay_days, month_label, on_time, pct
from shipstats.functions.smalltables import materialize_small
from shipstats.operators.cleaning import with_cleaning_steps
from shipstats.schema import LANE

KEYS = ["carrier", *LANE, "order_month", "shipping_mode", "customer_segment"]
LEVELS = {
    "total": [],
    "carrier": ["carrier"],
    "lane": LANE,
    "order_month": ["order_month"],
    "carrier+lane": ["carrier", *LANE],
    "carrier+order_month": ["carrier", "order_month"],
    "lane+order_month": [*LANE, "order_month"],
    "carrier+lane+order_month": ["carrier", *LANE, "order_month"],
    "shipping_mode": ["shipping_mode"],
    "customer_segment": ["customer_segment"],
}


def _figures() -> dict[str, Column]:
    ratio, delivered = pct("freight_cost", "order_value"), F.col("actual_delivery_date").isNotNull()
    return {
        "total_orders": F.count(F.lit(1)),
        "delivered_orders": F.count_if(delivered),
        "on_time_orders": F.count_if(on_time()),
        "delay_days_sum": F.sum(delay_days().cast("long")),
        # money adds up exactly as decimals, in whatever order
        "cost_sum": F.sum(F.col("freight_cost").cast("decimal(38,6)")),
        "cost_orders": F.count("freight_cost"),
        "value_sum": F.sum(F.col("order_value").cast("decimal(38,6)")),
        "cost_pct_sum": F.sum(ratio),
        "cost_pct_orders": F.count(ratio),
    }


def _level_name() -> Column:
    """The level of a row by which of KEYS it was grouped on."""
    last = len(KEYS) - 1
    ids = {name: sum(1 << last - k for k, c in enumerate(KEYS) if c not in by) for name, by in LEVELS.items()}
    level = F.lit(None)
    for name, number in ids.items():
        level = F.when(F.grouping_id(*KEYS) == number, name).otherwise(level)
    return level


def kpi_cube(df: DataFrame) -> DataFrame:
    """One row per level of LEVELS and combination of its values, columns outside the level null; 'total' always has its row.

    The orders are read once, into one row per combination of all KEYS; the levels are
    summed from these.  Sums are unrounded and 0 where nothing was added.
    """
    cells = materialize_small(df.withColumn("order_month", month_label()).groupBy(*KEYS).agg(*(c.alias(name) for name, c in _figures().items())))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("double" if cells.schema[c].dataType.typeName() in ("double", "decimal") else "long").alias(c) for c in _figures()]
    total = cells.agg(*sums).select(F.lit("total").alias("level"), *(F.lit(None).cast("string").alias(k) for k in KEYS), "*")
    grouped = cells.groupingSets([by for by in LEVELS.values() if by], *KEYS).agg(_level_name().alias("level"), *sums)
    return total.unionByName(grouped)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _level_sql(name: str, by: list[str]) -> str:
    keys = ", ".join(k if k in by else f"NULL AS {k}" for k in KEYS)
    return f"""SELECT '{name}' AS level, {keys},
       count(*) AS total_orders, count(actual_delivery_date) AS delivered_orders,
       count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) AS on_time_orders,
       coalesce(sum(datediff('day', promised_delivery_date, actual_delivery_date)), 0) AS delay_days_sum,
       coalesce(sum(freight_cost), 0) AS cost_sum, count(freight_cost) AS cost_orders, coalesce(sum(order_value), 0) AS value_sum,
       coalesce(sum(freight_cost / nullif(order_value, 0) * 100), 0) AS cost_pct_sum, count(freight_cost / nullif(order_value, 0)) AS cost_pct_orders
FROM monthly {f"GROUP BY {', '.join(by)}" if by else ""}"""


KPI_CUBE_SQL = with_cleaning_steps("WITH monthly AS (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM clean_orders)\n"
                                   + "\nUNION ALL ".join(_level_sql(name, by) for name, by in LEVELS.items()))
