"""Chart-ready datasets behind the operations dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.functions.expressions import delay_days, month_label, on_time, round2
from shipstats.functions.smalltables import join_small, materialize_small
from shipstats.operators.metrics import delivered

MAIN_SEGMENTS = ["Manufacturing", "Retail", "Automotive", "Pharma"]


def carrier_panel(df: DataFrame) -> DataFrame:
    """Unrounded on-time fraction and rounded percentage per carrier, best first."""
    agg = delivered(df).groupBy("carrier").agg(F.avg(on_time().cast("double")).alias("on_time"))
    return agg.select("carrier", "on_time", round2(F.col("on_time") * 100.0).alias("on_time_pct")).orderBy(
        F.col("on_time").desc(), F.col("carrier").asc_nulls_first()
    )


def box_stats(df: DataFrame, by: str = "shipping_mode", whis: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation) and whiskers of delivery delay per group.

    Quartiles come from Spark's exact ``percentile``, which keeps one counter
    per distinct delay value (a few hundred at most).  Whiskers need a second
    pass against the quartiles, one row per group.
    """
    d = delivered(df).select(by, delay_days().cast("double").alias("delay"))
    q = d.groupBy(by).agg(F.percentile("delay", [0.25, 0.5, 0.75]).alias("q"))
    q = q.select(by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    quartiles = materialize_small(q)
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(whis) * iqr
    hi_fence = F.col("q3") + F.lit(whis) * iqr
    w = join_small(d, quartiles, [by], how="inner", null_safe=True).groupBy(by).agg(
        F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.min(F.when(F.col("delay") >= lo_fence, F.col("delay"))).alias("lo"),
        F.max(F.when(F.col("delay") <= hi_fence, F.col("delay"))).alias("hi"),
    )
    return w.select(
        by, "q1", "median", "q3",
        F.least(F.col("lo"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("hi"), F.col("q3")).alias("whisker_high"),
    )


def monthly_panel(df: DataFrame) -> DataFrame:
    """Monthly order count (non-NULL ids, in transit included) and unrounded mean delay."""
    return df.groupBy(month_label().alias("order_month")).agg(
        F.count("order_id").cast("long").alias("total_orders"), F.avg(delay_days()).alias("avg_delay")
    ).orderBy("order_month")


def route_matrix(df: DataFrame) -> DataFrame:
    """Unrounded mean delay from each origin: a map from destination to mean, so that the
    table has the same columns whatever cities there are.  An empty cell reads as NULL."""
    cells = delivered(df).filter(F.col("destination_region").isNotNull()).groupBy("origin_region", "destination_region").agg(
        F.avg(delay_days()).alias("avg_delay"))
    rows = cells.groupBy("origin_region").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("destination_region", "avg_delay")))).alias("avg_delay_to"))
    return rows.orderBy(F.col("origin_region").asc_nulls_first())


def status_by_segment(df: DataFrame, segments: list[str] | None = None) -> DataFrame:
    """Delivered late / on-time counts for a fixed, ordered list of segments.

    Counts are 0 when a segment has delivered rows of only one status, and both
    NULL when it has none; other segments are left out.
    """
    segments = list(segments or MAIN_SEGMENTS)
    counts = (
        delivered(df)
        .filter(F.col("customer_segment").isin(segments))
        .groupBy("customer_segment")
        .agg(
            F.count_if(~on_time()).cast("long").alias("late"),
            F.count_if(on_time()).cast("long").alias("on_time"),
        )
    )
    wanted = df.sparkSession.createDataFrame([(s, i) for i, s in enumerate(segments)], "customer_segment string, pos int")
    return (
        wanted.join(counts, "customer_segment", "left")
        .orderBy("pos")
        .select("customer_segment", "late", "on_time")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _clean(body: str) -> str:
    from shipstats.operators.cleaning import with_cleaning_steps

    return with_cleaning_steps(body)


PANEL_CARRIER_OTD_SQL = _clean("""
SELECT carrier, avg(CASE WHEN actual_delivery_date <= promised_delivery_date THEN 1.0 ELSE 0.0 END) AS on_time,
       CAST(round(CAST((avg(CASE WHEN actual_delivery_date <= promised_delivery_date THEN 1.0 ELSE 0.0 END) * 100) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0
         AS on_time_pct
FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY carrier
""")

PANEL_DELAY_DISTRIBUTION_SQL = _clean("""
WITH d AS (SELECT shipping_mode, CAST(datediff('day', promised_delivery_date, actual_delivery_date) AS DOUBLE) AS delay
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL),
     q AS (SELECT shipping_mode, quantile_cont(delay, 0.25) AS q1, quantile_cont(delay, 0.5) AS median,
                  quantile_cont(delay, 0.75) AS q3 FROM d GROUP BY shipping_mode)
SELECT q.shipping_mode, q.q1, q.median, q.q3,
       least(min(d.delay) FILTER (WHERE d.delay >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS whisker_low,
       greatest(max(d.delay) FILTER (WHERE d.delay <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS whisker_high
FROM q JOIN d ON d.shipping_mode IS NOT DISTINCT FROM q.shipping_mode
GROUP BY q.shipping_mode, q.q1, q.median, q.q3
""")

PANEL_MONTHLY_TREND_SQL = _clean("""
SELECT strftime(order_date, '%Y-%m') AS order_month, count(order_id) AS total_orders,
       avg(datediff('day', promised_delivery_date, actual_delivery_date)) AS avg_delay
FROM clean_orders GROUP BY 1
""")

PANEL_SEGMENT_STATUS_SQL = _clean("""
WITH s(customer_segment, pos) AS (VALUES ('Manufacturing', 0), ('Retail', 1), ('Automotive', 2), ('Pharma', 3)),
     c AS (SELECT customer_segment,
                  count(*) FILTER (WHERE NOT (actual_delivery_date <= promised_delivery_date)) AS late,
                  count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) AS on_time
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY customer_segment)
SELECT s.customer_segment, c.late, c.on_time FROM s LEFT JOIN c USING (customer_segment) ORDER BY s.pos
""")
