"""The eight standard reports as Spark SQL over the table of additive figures (see ``operators.cube``).

Percentages and day means are rounded half away from zero by their exact fraction, and
money means to the cent.  No report reads the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _r2(x: str) -> str:
    return f"(CAST(round(CAST(({x}) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0)"


def _money(total: str, n: str) -> str:
    return f"(CAST(round(CAST({total} AS DECIMAL(24, 6)) / nullif(CAST({n} AS DECIMAL(15, 0)), 0), 2) AS DOUBLE) + 0.0)"


_RATE = f"{_r2('on_time_orders / delivered_orders * 100.0')} AS on_time_percentage"
_DELAY = "delay_days_sum / nullif(delivered_orders, 0)"
_COSTS = f"{_r2('cost_pct_sum / nullif(cost_pct_orders, 0)')} AS avg_freight_cost_pct, {_money('cost_sum', 'cost_orders')} AS avg_freight_cost_inr"

STANDARD_REPORT_SQL = {
    "otd_by_carrier": f"""
        SELECT carrier, delivered_orders AS total_orders, on_time_orders, {_RATE}
        FROM {{cube}} WHERE level = 'carrier' AND delivered_orders > 0 ORDER BY on_time_percentage DESC, carrier""",
    "otd_by_mode": f"""
        SELECT shipping_mode, delivered_orders AS total_orders, on_time_orders, {_RATE}
        FROM {{cube}} WHERE level = 'shipping_mode' AND delivered_orders > 0 ORDER BY on_time_percentage DESC, shipping_mode""",
    "route_delay": f"""
        SELECT origin_region, destination_region, {_r2(_DELAY)} AS avg_delay_days, delivered_orders AS total_orders
        FROM {{cube}} WHERE level = 'lane' AND delivered_orders > 0 ORDER BY avg_delay_days DESC, origin_region, destination_region""",
    "cost_ratio_by_carrier": f"""
        SELECT carrier, {_COSTS}
        FROM {{cube}} WHERE level = 'carrier' ORDER BY avg_freight_cost_pct DESC NULLS LAST, carrier""",
    "monthly_trend": f"""
        SELECT order_month, total_orders, {_r2(_DELAY)} AS avg_delay_days
        FROM {{cube}} WHERE level = 'order_month' ORDER BY order_month""",
    "worst_routes": f"""
        SELECT origin_region, destination_region, {_r2(_DELAY)} AS avg_delay_days, delivered_orders AS total_orders,
               rank() OVER (ORDER BY {_DELAY} DESC) AS delay_rank
        FROM (SELECT * FROM {{cube}} WHERE level = 'lane' AND delivered_orders > 0
              ORDER BY {_DELAY} DESC, origin_region, destination_region LIMIT 5)
        ORDER BY delay_rank, origin_region, destination_region""",
    "rolling_carrier_delay": f"""
        SELECT carrier, order_month, {_r2(_DELAY)} AS monthly_avg_delay,
               {_r2(f"avg({_DELAY}) OVER (PARTITION BY carrier ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")} AS rolling_3m_avg_delay
        FROM {{cube}} WHERE level = 'carrier+order_month' AND delivered_orders > 0 ORDER BY carrier, order_month""",
    "cost_ratio_by_segment": f"""
        SELECT customer_segment, {_COSTS}, {_money('value_sum', 'total_orders')} AS avg_order_value_inr, total_orders
        FROM {{cube}} WHERE level = 'customer_segment' ORDER BY avg_freight_cost_pct DESC NULLS LAST, customer_segment""",
}


def run_reports(cube: DataFrame) -> dict[str, DataFrame]:
    """The eight standard reports, by name; ``cube`` should be a stored table, since each report reads it."""
    return {name: cube.sparkSession.sql(sql, cube=cube) for name, sql in STANDARD_REPORT_SQL.items()}
