"""Approximate aggregates with stated error bounds, for tables too large for exact ones.

All are single-pass sketches merged across partitions (quantile summaries and
HyperLogLog++), so memory per group is bounded regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.functions.expressions import delay_days, month_label, quarter_label
from shipstats.functions.smalltables import join_small, materialize_small
from shipstats.operators.cleaning import COST_GROUP, COST_LIMIT
from shipstats.operators.metrics import delivered
from shipstats.schema import LANE

QUANTILE_ACCURACY = 10_000
#: Size of stored delay summaries: ranks are off by about 0.1% of the deliveries, and by 1% practically never.
SUMMARY_SIZE = 2000


def delay_quantiles(df: DataFrame, by: list[str] | None = None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50 / p90 / p99 of delay per group; rank error at most n / accuracy."""
    by = list(by or LANE)
    q = delivered(df).groupBy(*by).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx(delay_days(), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        *by,
        F.col("delivered_orders").cast("long"),
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def daily_delay_summaries(df: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """Deliveries and a mergeable summary of their delays (a KLL sketch) per lane and order date.

    A summary holds every delay while there are no more than ``size``, and a bounded
    number beyond that, so a busy lane's day is no larger than another's.
    """
    return delivered(df).groupBy(*LANE, "order_date").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.kll_sketch_agg_bigint(delay_days().cast("long"), size).alias("delays"))


def period_delay_quantiles(summaries: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """Deliveries and p50, p90 and p99 of delay per lane for each month, each quarter and the whole time ('all').

    Reads ``daily_delay_summaries`` alone; a further day is one more summary to merge.
    """
    periods = F.array(month_label(), quarter_label(), F.lit("all"))
    merged = summaries.select(*LANE, F.explode(periods).alias("period"), "delivered_orders", "delays").groupBy(*LANE, "period").agg(
        F.sum("delivered_orders").alias("delivered_orders"), F.kll_merge_agg_bigint("delays", size).alias("delays"))
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return merged.select(*LANE, "period", "delivered_orders", *(
        F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).cast("int").alias(name) for name, q in ranks.items()))


def approx_replace_outliers(
    df: DataFrame, c: str = "freight_cost", above: float = COST_LIMIT, by: list[str] | None = None,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Cost outlier repair with sketch medians (rank within n / accuracy of the middle)."""
    by = list(by or COST_GROUP)
    donors = df.filter(F.col(c).isNotNull() & (F.col(c) <= F.lit(above)))
    overall = donors.agg(F.percentile_approx(c, 0.5, accuracy).alias("m")).collect()[0]["m"]
    groups = materialize_small(
        donors.groupBy(*by).agg(F.percentile_approx(c, 0.5, accuracy).alias("__group_median"))
    )
    joined = join_small(df, groups, by, how="left")
    keyed = F.lit(True)
    for k in by:
        keyed = keyed & F.col(k).isNotNull()
    hit = (F.col(c) > F.lit(above)) & keyed
    repl = F.coalesce(F.col("__group_median"), F.lit(overall).cast("double"))
    return joined.withColumn(c, F.when(hit, repl).otherwise(F.col(c))).select(*df.columns)


def distinct_orders_by_month(raw: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Stored rows and distinct order ids per order month.

    Distinct ids are a HyperLogLog++ estimate (relative standard deviation
    ``rsd``); months whose estimate is under twice ``exact_below`` are counted
    exactly instead, so small months are never estimated.
    """
    m = raw.select(month_label().alias("order_month"), "order_id")
    est = m.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.approx_count_distinct("order_id", rsd).alias("estimate")
    )
    small = est.filter(F.col("estimate") < F.lit(2 * exact_below)).select("order_month")
    exact = (
        m.join(F.broadcast(small), "order_month", "left_semi")
        .groupBy("order_month")
        .agg(F.count_distinct("order_id").alias("exact"))
    )
    return est.join(exact, "order_month", "left").select(
        "order_month",
        F.col("stored_rows").cast("long"),
        F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("distinct_orders"),
    )


def heavy_lanes(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Lanes carrying at least ``share`` of all rows, with their order counts.

    Counted with a partial aggregate per lane, so the counts are exact and the
    shuffle carries one row per lane and partition; the total is a one-row
    aggregate joined by broadcast.
    """
    counts = df.groupBy(*LANE).agg(F.count(F.lit(1)).alias("orders_estimate"))
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("orders_estimate") >= F.lit(share) * F.col("__n"))
        .select(*LANE, F.col("orders_estimate").cast("long"))
    )


def _clean(body: str) -> str:
    from shipstats.operators.cleaning import with_cleaning_steps

    return with_cleaning_steps(body)


# Heavy lanes are counted exactly, so their result has a reference statement.
APPROX_TOP_LANES_SQL = _clean("""
WITH c AS (SELECT origin_region, destination_region, count(*) AS orders_estimate FROM clean_orders GROUP BY 1, 2)
SELECT * FROM c WHERE orders_estimate >= 0.01 * (SELECT count(*) FROM clean_orders)
""")
