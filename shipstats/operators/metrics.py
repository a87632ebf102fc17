"""Service, delay and cost KPIs over clean orders.

Every operator aggregates first (partial aggregation before the shuffle, so
only one row per group and partition crosses the network) and runs windows
only on the aggregated rows, partitioned by their group where possible.
Averages and percentages are rounded half away from zero to two decimals, last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipstats.functions.expressions import (
    delay_days,
    month_index,
    money_mean2,
    month_label,
    on_time,
    pct,
    round2,
    round_amount,
    status_label,
)
from shipstats.schema import LANE


def delivered(df: DataFrame) -> DataFrame:
    """Orders that have an actual delivery date."""
    return df.filter(F.col("actual_delivery_date").isNotNull())


def with_delivery_status(df: DataFrame) -> DataFrame:
    """Adds delay_days (signed), on_time and status; all NULL in transit."""
    return df.withColumns(
        {
            "delay_days": delay_days().cast("int"),
            "on_time": on_time(),
            "status": status_label(on_time()),
        }
    )


def with_cost_ratio(df: DataFrame) -> DataFrame:
    """Adds freight_cost_pct = cost / value * 100, NULL when value is 0 or cost NULL."""
    return df.withColumn("freight_cost_pct", pct("freight_cost", "order_value"))


def with_calendar(df: DataFrame, anchor: str = "2024-10") -> DataFrame:
    """Adds order_month (yyyy-MM) and month_index (months since ``anchor``)."""
    return df.withColumns({"order_month": month_label("order_date"), "month_index": month_index("order_date", anchor)})


def _ordered(df: DataFrame, first: Column, keys: list[str]) -> DataFrame:
    return df.orderBy(first, *[F.col(k).asc_nulls_first() for k in keys])


# ---------------------------------------------------------------- on-time rates


def on_time_counts(df: DataFrame, by: list[str]) -> DataFrame:
    d = delivered(df)
    return d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(on_time()).alias("on_time_orders"),
    )


def on_time_rate(df: DataFrame, by: str | list[str] = "carrier") -> DataFrame:
    """On-time delivery rate over delivered rows per group; best first."""
    by = [by] if isinstance(by, str) else list(by)
    agg = on_time_counts(df, by).select(
        *by,
        F.col("total_orders").cast("long"),
        F.col("on_time_orders").cast("long"),
        round2(F.col("on_time_orders") / F.col("total_orders") * 100.0).alias("on_time_percentage"),
    )
    return _ordered(agg, F.col("on_time_percentage").desc(), by)


def kpi_scorecard(df: DataFrame, target: float = 85.0, warn: float = 80.0) -> DataFrame:
    """Monthly on-time rate per carrier and lane, graded against a target and a warning line."""
    by = ["carrier", *LANE, "order_month"]
    agg = on_time_counts(df.withColumn("order_month", month_label()), by)
    rate = F.col("on_time_orders") / F.col("total_orders") * 100.0
    return agg.select(
        *by,
        F.col("total_orders").cast("long"),
        F.col("on_time_orders").cast("long"),
        rate.alias("on_time_rate"),
        F.when(rate > F.lit(target), "on_target").when(rate < F.lit(warn), "warning").otherwise("below_target").alias(
            "kpi_status"
        ),
    )


def gap_to_leader(otd: DataFrame, key: str = "carrier") -> DataFrame:
    """Percentage points behind the best row of an on-time report."""
    best = otd.agg(F.max("on_time_percentage").alias("__best"))
    return (
        otd.crossJoin(F.broadcast(best))
        .select(key, "on_time_percentage", round2(F.col("__best") - F.col("on_time_percentage")).alias("gap_pp"))
        .orderBy(F.col("gap_pp").asc(), F.col(key).asc_nulls_first())
    )


# ---------------------------------------------------------------- delays


def _delay_agg(df: DataFrame, by: list[str]) -> DataFrame:
    return delivered(df).groupBy(*by).agg(
        F.avg(delay_days()).alias("avg_delay"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def average_delay(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean signed delay per group over delivered rows; worst first by the rounded mean."""
    by = list(by or LANE)
    agg = _delay_agg(df, by).select(
        *by, round2("avg_delay").alias("avg_delay_days"), F.col("total_orders").cast("long")
    )
    return _ordered(agg, F.col("avg_delay_days").desc(), by)


def worst_routes(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` worst lanes by unrounded mean delay, ranked with gaps after ties.

    Every lane with a strictly higher mean than a top-``n`` lane is itself in
    the top ``n``, so ranking after the top-``n`` cut gives the same ranks and
    the window only ever sees ``n`` rows.
    """
    top = _delay_agg(df, LANE).orderBy(F.col("avg_delay").desc(), *[F.col(k).asc() for k in LANE]).limit(n)
    ranked = top.withColumn("delay_rank", F.rank().over(Window.orderBy(F.col("avg_delay").desc())))
    return ranked.select(
        *LANE,
        round2("avg_delay").alias("avg_delay_days"),
        F.col("total_orders").cast("long"),
        F.col("delay_rank").cast("int"),
    ).orderBy("delay_rank", *LANE)


def monthly_trend(df: DataFrame) -> DataFrame:
    """Orders (in transit included) and mean delay of delivered rows per order month."""
    agg = df.groupBy(month_label().alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.avg(delay_days()).alias("avg_delay")
    )
    return agg.select(
        "order_month", F.col("total_orders").cast("long"), round2("avg_delay").alias("avg_delay_days")
    ).orderBy("order_month")


def rolling_delay(df: DataFrame, by: str = "carrier", periods: int = 3) -> DataFrame:
    """Monthly mean delay per group and the unweighted mean of the last ``periods`` months present."""
    monthly = _delay_agg(df.withColumn("order_month", month_label()), [by, "order_month"])
    w = Window.partitionBy(by).orderBy("order_month").rowsBetween(-(periods - 1), 0)
    return (
        monthly.withColumn("rolling", F.avg("avg_delay").over(w))
        .select(
            by,
            "order_month",
            round2("avg_delay").alias("monthly_avg_delay"),
            round2("rolling").alias(f"rolling_{periods}m_avg_delay"),
        )
        .orderBy(F.col(by).asc_nulls_first(), "order_month")
    )


def lane_trend(df: DataFrame) -> DataFrame:
    """Mean delay per lane and month with the change from the lane's previous month present."""
    monthly = _delay_agg(df.withColumn("order_month", month_label()), [*LANE, "order_month"])
    w = Window.partitionBy(*LANE).orderBy("order_month")
    return monthly.select(
        *LANE,
        "order_month",
        round2("avg_delay").alias("avg_delay_days"),
        F.col("total_orders").cast("long"),
        round2(F.col("avg_delay") - F.lag("avg_delay").over(w)).alias("change_from_previous"),
    )


def delay_histogram(df: DataFrame, by: str = "carrier") -> DataFrame:
    """Delivered orders per group and delay value."""
    return (
        delivered(df)
        .groupBy(by, delay_days().cast("int").alias("delay_days"))
        .agg(F.count(F.lit(1)).cast("long").alias("orders"))
    )


def lane_delay_slope(df: DataFrame, anchor: str = "2024-10") -> DataFrame:
    """Least-squares slope (days per month) of each lane's monthly mean delay, months weighted equally."""
    monthly = delivered(df).groupBy(*LANE, month_index("order_date", anchor).alias("x")).agg(
        F.avg(delay_days()).alias("m")
    )
    agg = monthly.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("months"),
        F.covar_pop(F.col("x").cast("double"), "m").alias("cov"),
        F.var_pop(F.col("x").cast("double")).alias("var"),
    )
    return agg.filter(F.col("months") >= 2).select(
        *LANE,
        F.col("months").cast("long"),
        F.when(F.col("var") > 0, F.col("cov") / F.col("var")).alias("slope"),
    )


# ---------------------------------------------------------------- cost


def cost_profile(
    df: DataFrame, by: str = "carrier", with_value: bool = False, with_count: bool = False
) -> DataFrame:
    """Mean per-row cost ratio (a mean of ratios, not a ratio of sums) and mean cost per group, all rows."""
    aggs = [
        round2(F.avg(pct("freight_cost", "order_value"))).alias("avg_freight_cost_pct"),
        money_mean2("freight_cost").alias("avg_freight_cost_inr"),
    ]
    if with_value:
        aggs.append(money_mean2("order_value").alias("avg_order_value_inr"))
    if with_count:
        aggs.append(F.count(F.lit(1)).cast("long").alias("total_orders"))
    return _ordered(df.groupBy(by).agg(*aggs), F.col("avg_freight_cost_pct").desc_nulls_last(), [by])


def over_cost_limit(df: DataFrame, mode: str = "Same Day", limit_pct: float = 10.0) -> DataFrame:
    """Orders of ``mode`` whose cost exceeds ``limit_pct`` % of their value."""
    return df.filter(
        (F.col("shipping_mode") == F.lit(mode))
        & (F.col("freight_cost") > F.lit(limit_pct / 100.0) * F.col("order_value"))
    ).select(
        "order_id", "carrier", "customer_segment", "order_value", "freight_cost",
        pct("freight_cost", "order_value").alias("freight_cost_pct"),
    )


# ---------------------------------------------------------------- scorecards


def carrier_scorecard(df: DataFrame) -> DataFrame:
    """Volume, on-time rate, mean delay, cost ratio and gap to the best carrier, per carrier."""
    is_delivered = F.col("actual_delivery_date").isNotNull()
    agg = df.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_delivered).alias("delivered_orders"),
        F.count_if(on_time()).alias("on_time_orders"),
        F.avg(delay_days()).alias("avg_delay"),
        F.avg(pct("freight_cost", "order_value")).alias("cost_pct"),
    )
    rate = round2(F.try_divide(F.col("on_time_orders") * 100.0, F.col("delivered_orders")))
    scored = agg.select(
        "carrier",
        F.col("total_orders").cast("long"),
        F.col("delivered_orders").cast("long"),
        F.when(F.col("delivered_orders") > 0, rate).alias("on_time_percentage"),
        round2("avg_delay").alias("avg_delay_days"),
        round2("cost_pct").alias("avg_freight_cost_pct"),
    )
    best = scored.agg(F.max("on_time_percentage").alias("__best"))
    return scored.crossJoin(F.broadcast(best)).select(
        *scored.columns, round2(F.col("__best") - F.col("on_time_percentage")).alias("gap_pp")
    )


def lane_scorecard(df_with_km: DataFrame) -> DataFrame:
    """Volume, on-time rate, mean delay, distance and cost per km, per directed lane."""
    is_delivered = F.col("actual_delivery_date").isNotNull()
    agg = df_with_km.groupBy(*LANE).agg(
        F.max("km").alias("km"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_delivered).alias("delivered_orders"),
        F.count_if(on_time()).alias("on_time_orders"),
        F.avg(delay_days()).alias("avg_delay"),
        F.avg(F.try_divide(F.col("freight_cost"), F.col("km"))).alias("cost_per_km"),
    )
    return agg.select(
        *LANE,
        F.col("km").cast("int"),
        F.col("total_orders").cast("long"),
        F.col("delivered_orders").cast("long"),
        round2(F.try_divide(F.col("on_time_orders") * 100.0, F.col("delivered_orders"))).alias("on_time_percentage"),
        round2("avg_delay").alias("avg_delay_days"),
        round2("cost_per_km").alias("avg_cost_per_km"),
    )


# ---------------------------------------------------------------- lists


def carrier_concentration(df: DataFrame) -> DataFrame:
    """Per lane and order month, the carrier with most orders (lowest name on ties) and its share.

    Counted per (lane, month, carrier) first, so the ranking window only sees
    one row per carrier of a lane-month.
    """
    counts = df.groupBy(*LANE, month_label().alias("order_month"), "carrier").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*LANE, "order_month")
    ranked = counts.withColumn("total", F.sum("n").over(w)).withColumn(
        "r", F.row_number().over(w.orderBy(F.col("n").desc(), F.col("carrier").asc_nulls_last()))
    )
    return ranked.filter(F.col("r") == 1).select(
        *LANE,
        "order_month",
        F.col("total").cast("long").alias("total_orders"),
        F.col("carrier").alias("top_carrier"),
        F.col("n").cast("long").alias("top_carrier_orders"),
        round2(F.col("n") / F.col("total") * 100.0).alias("top_carrier_share_pct"),
    )


def transit_ageing(df: DataFrame, as_of: str) -> DataFrame:
    """In-transit orders per carrier by days past the promised date on ``as_of``."""
    late = F.datediff(F.to_date(F.lit(as_of)), F.col("promised_delivery_date"))
    bucket = (
        F.when(late <= 0, "not_due").when(late <= 7, "1-7").when(late <= 30, "8-30").otherwise("31+")
    )
    return (
        df.filter(F.col("actual_delivery_date").isNull())
        .groupBy("carrier", bucket.alias("days_past_promise"))
        .agg(F.count(F.lit(1)).cast("long").alias("orders"), F.max(late).cast("int").alias("max_days_past_promise"))
    )


def sla_breaches(df: DataFrame) -> DataFrame:
    """Delivered orders that missed their promised date, with days late (at least 1)."""
    return df.filter(F.col("actual_delivery_date") > F.col("promised_delivery_date")).select(
        "order_id", "carrier", *LANE, "shipping_mode", "promised_delivery_date", "actual_delivery_date",
        delay_days().cast("int").alias("days_late"),
    )


def overdue_in_transit(df: DataFrame, as_of: str) -> DataFrame:
    """In-transit orders whose promised date is before ``as_of`` (yyyy-MM-dd)."""
    day = F.to_date(F.lit(as_of))
    return df.filter(F.col("actual_delivery_date").isNull() & (F.col("promised_delivery_date") < day)).select(
        "order_id", "carrier", *LANE, "shipping_mode", "promised_delivery_date",
        F.datediff(day, F.col("promised_delivery_date")).cast("int").alias("days_overdue"),
    )


def sla_penalty_exposure(
    df: DataFrame, pct_per_day: float = 0.5, cap_pct: float = 5.0, grace_days: int = 0
) -> DataFrame:
    """Contract penalty exposure per lane and quarter of the promised date.

    A late delivery costs ``pct_per_day`` % of the order value per day late
    beyond ``grace_days``, capped at ``cap_pct`` % of the value.
    """
    d = delivered(df)
    late_days = F.greatest(delay_days() - F.lit(grace_days), F.lit(0))
    penalty = F.least(late_days * F.lit(pct_per_day), F.lit(cap_pct)) / 100.0 * F.col("order_value")
    quarter = F.concat(
        F.year("promised_delivery_date").cast("string"), F.lit("-Q"), F.quarter("promised_delivery_date").cast("string")
    )
    agg = d.groupBy(*LANE, quarter.alias("quarter")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late_days > 0).alias("penalised_orders"),
        F.sum(late_days).alias("penalised_days"),
        F.sum(penalty).alias("exposure"),
        F.sum("order_value").alias("delivered_value"),
    )
    return agg.select(
        *LANE,
        "quarter",
        F.col("delivered_orders").cast("long"),
        F.col("penalised_orders").cast("long"),
        F.col("penalised_days").cast("long"),
        round_amount("exposure").alias("exposure_inr"),
        round2(F.try_divide(F.col("exposure") * 100.0, F.col("delivered_value"))).alias("exposure_pct_of_value"),
    )


def late_ingest_profile(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How late stored rows arrive after their order date, per order month."""
    day_us = 86_400 * 1_000_000
    start_us = F.unix_date("order_date").cast("long") * F.lit(day_us)
    lag = F.floor((F.unix_micros("ingested_at") - start_us) / F.lit(day_us)).cast("int")
    return raw.groupBy(month_label().alias("order_month")).agg(
        F.count(F.lit(1)).cast("long").alias("stored_rows"),
        F.count_if(lag > F.lit(late_after_days)).cast("long").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def transit_profile(df_with_sla: DataFrame) -> DataFrame:
    """Actual transit days (delivery minus order date) per lane and mode against the promise.

    Quartiles come from Spark's exact ``percentile``, which keeps one counter
    per distinct day count, so memory stays small for any group size.
    """
    d = delivered(df_with_sla)
    transit = F.datediff("actual_delivery_date", "order_date")
    promised = F.datediff("promised_delivery_date", "order_date")
    agg = d.groupBy(*LANE, "shipping_mode").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(transit).alias("mean_transit"),
        F.percentile(transit.cast("double"), [0.5, 0.9]).alias("q"),
        F.avg(promised).alias("mean_promised"),
        F.count_if(transit <= promised).alias("within"),
    )
    return agg.select(
        *LANE,
        "shipping_mode",
        F.col("delivered_orders").cast("long"),
        round2("mean_transit").alias("avg_transit_days"),
        F.col("q")[0].alias("p50_transit_days"),
        F.col("q")[1].alias("p90_transit_days"),
        round2("mean_promised").alias("avg_promised_days"),
        round2(F.col("within") / F.col("delivered_orders") * 100.0).alias("within_promise_pct"),
    )


def cost_drift(df_with_km: DataFrame) -> DataFrame:
    """Billed cost per km per carrier and order month, and its change from the carrier's previous month."""
    monthly = df_with_km.filter(F.col("freight_cost").isNotNull()).groupBy(
        "carrier", month_label().alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.try_divide(F.col("freight_cost"), F.col("km").cast("double"))).alias("cpk"),
    )
    w = Window.partitionBy("carrier").orderBy("order_month")
    return monthly.select(
        "carrier",
        "order_month",
        F.col("orders").cast("long"),
        round2("cpk").alias("avg_cost_per_km"),
        round2((F.try_divide(F.col("cpk"), F.lag("cpk").over(w)) - 1) * 100.0).alias("change_pct"),
    )


def mode_mix(df: DataFrame) -> DataFrame:
    """Each carrier's share of its orders by shipping mode per order month, and the change in
    that share from the carrier's previous month with orders of any mode.  A mode that had orders
    in that previous month and has none now has a row too."""
    counts = df.groupBy("carrier", month_label().alias("order_month"), "shipping_mode").agg(F.count(F.lit(1)).alias("orders"))
    m = counts.groupBy(F.col("carrier").alias("m_carrier"), F.col("order_month").alias("m_month")).agg(F.sum("orders").alias("now"))
    months = Window.partitionBy("m_carrier").orderBy("m_month")
    m = m.select("*", F.lag("now").over(months).alias("before"), F.lead("now").over(months).alias("next"), F.lead("m_month").over(months).alias("next_month"))
    known = counts.join(m, counts["carrier"].eqNullSafe(m["m_carrier"]) & (counts["order_month"] == m["m_month"]))
    none = F.lit(0).cast("long")
    # every count is one of its own month and one to compare with in the carrier's next month
    own = F.struct(F.col("order_month"), F.col("orders"), none.alias("earlier"), F.col("now"), F.col("before"))
    later = F.struct(F.col("next_month").alias("order_month"), none.alias("orders"), F.col("orders").alias("earlier"), F.col("next").alias("now"), F.col("now").alias("before"))
    both = known.select("carrier", "shipping_mode", F.explode(F.array(own, later)).alias("m")).select("carrier", "shipping_mode", "m.*")
    mix = both.where(F.col("order_month").isNotNull()).groupBy("carrier", "order_month", "shipping_mode").agg(
        F.sum("orders").alias("orders"), F.sum("earlier").alias("earlier"), F.max("now").alias("carrier_orders"), F.max("before").alias("before"))
    share = F.col("orders") / F.col("carrier_orders") * 100.0
    return mix.select(
        "carrier", "order_month", "shipping_mode", "orders", "carrier_orders", round2(share).alias("share_pct"),
        round2(share - F.col("earlier") / F.col("before") * 100.0).alias("share_change_pp"),
    )


def late_cost_by_segment(df: DataFrame) -> DataFrame:
    """Freight paid on late deliveries per customer segment and order month, next to all delivered freight."""
    d = delivered(df)
    late = ~on_time()
    agg = d.groupBy("customer_segment", month_label().alias("order_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, F.col("freight_cost").cast("decimal(38,6)"))).alias("late_cost"),
        F.sum(F.col("freight_cost").cast("decimal(38,6)")).alias("all_cost"),
    )
    return agg.select(
        "customer_segment",
        "order_month",
        F.col("delivered_orders").cast("long"),
        F.col("late_orders").cast("long"),
        (F.round(F.coalesce("late_cost", F.lit(0)), 2).cast("double") + F.lit(0.0)).alias("late_freight_inr"),
        round2(F.try_divide(F.coalesce("late_cost", F.lit(0)).cast("double") * 100.0, F.col("all_cost").cast("double")))
        .alias("late_freight_pct"),
    )


# ---------------------------------------------------------------- correlation


def volume_delay_correlation(monthly_panel: DataFrame) -> DataFrame:
    """Pearson correlation of monthly volume and mean delay over months with a mean delay."""
    m = monthly_panel.filter(F.col("avg_delay").isNotNull())
    agg = m.agg(
        F.count(F.lit(1)).alias("months"),
        F.covar_samp(F.col("total_orders").cast("double"), "avg_delay").alias("cov"),
        F.stddev_samp(F.col("total_orders").cast("double")).alias("sx"),
        F.stddev_samp("avg_delay").alias("sy"),
    )
    denom = F.col("sx") * F.col("sy")
    corr = F.when((F.col("months") >= 2) & (denom > 0), F.try_divide(F.col("cov"), denom))
    return agg.select(F.col("months").cast("long"), corr.alias("correlation"))


# ---------------------------------------------------------------- highlights


def _pick(df: DataFrame, report: str, role: str, subject: Column, value: str, highest: bool) -> DataFrame:
    s = F.coalesce(subject, F.lit("NULL"))
    v = F.col(value).cast("double")
    first = v.desc_nulls_last() if highest else v.asc_nulls_last()
    return (
        df.select(s.alias("subject"), v.alias("value"))
        .orderBy(first, F.col("subject").asc())
        .limit(1)
        .select(F.lit(report).alias("report"), F.lit(role).alias("role"), "subject", "value")
    )


def highlights(reports: dict[str, DataFrame]) -> DataFrame:
    """Headline row of each standard report, ten rows of (report, role, subject, value)."""
    lane = F.concat_ws(" -> ", F.col("origin_region"), F.col("destination_region"))
    rolling = F.concat(F.coalesce(F.col("carrier"), F.lit("NULL")), F.lit(" "), F.col("order_month"))
    picks = [
        _pick(reports["otd_by_carrier"], "otd_by_carrier", "best", F.col("carrier"), "on_time_percentage", True),
        _pick(reports["otd_by_carrier"], "otd_by_carrier", "worst", F.col("carrier"), "on_time_percentage", False),
        _pick(reports["otd_by_mode"], "otd_by_mode", "best", F.col("shipping_mode"), "on_time_percentage", True),
        _pick(reports["otd_by_mode"], "otd_by_mode", "worst", F.col("shipping_mode"), "on_time_percentage", False),
        _pick(reports["route_delay"], "route_delay", "worst", lane, "avg_delay_days", True),
        _pick(reports["cost_ratio_by_carrier"], "cost_ratio_by_carrier", "highest", F.col("carrier"),
              "avg_freight_cost_pct", True),
        _pick(reports["cost_ratio_by_segment"], "cost_ratio_by_segment", "highest", F.col("customer_segment"),
              "avg_freight_cost_pct", True),
        _pick(reports["worst_routes"].filter(F.col("delay_rank") == 1), "worst_routes", "rank_1", lane,
              "avg_delay_days", True),
        _pick(reports["monthly_trend"], "monthly_trend", "peak_volume", F.col("order_month"), "total_orders", True),
        _pick(reports["rolling_carrier_delay"], "rolling_carrier_delay", "peak_rolling", rolling,
              "rolling_3m_avg_delay", True),
    ]
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over the CTE ``clean_orders`` (see ``cleaning.with_cleaning_steps``).


def r2_sql(x: str) -> str:
    """DuckDB form of ``round2``."""
    return f"(CAST(round(CAST(({x}) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0)"


def money_mean2_sql(x: str) -> str:
    """Exact mean of a money column rounded half away from zero to cents (integer micro-units)."""
    s = f"sum(CAST(round(({x}) * 1000000) AS HUGEINT))"
    n = f"count({x})"
    return (f"(CAST(sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)) AS DOUBLE) / 100 + 0.0)")


DELAY_SQL = "datediff('day', promised_delivery_date, actual_delivery_date)"
ON_TIME_SQL = "actual_delivery_date <= promised_delivery_date"


def on_time_rate_sql(keys: list[str], source: str = "clean_orders") -> str:
    k = ", ".join(keys)
    return f"""
SELECT {k}, count(*) AS total_orders, count(*) FILTER (WHERE {ON_TIME_SQL}) AS on_time_orders,
       {r2_sql(f"CAST(count(*) FILTER (WHERE {ON_TIME_SQL}) AS DOUBLE) / count(*) * 100")} AS on_time_percentage
FROM {source} WHERE actual_delivery_date IS NOT NULL GROUP BY {k}
"""


def _clean(body: str) -> str:
    from shipstats.operators.cleaning import with_cleaning_steps

    return with_cleaning_steps(body)


OTD_BY_CARRIER_SQL = _clean(on_time_rate_sql(["carrier"]))
OTD_BY_MODE_SQL = _clean(on_time_rate_sql(["shipping_mode"]))
CARRIER_LANE_OTD_SQL = _clean(on_time_rate_sql(["carrier", "origin_region", "destination_region"]))
CARRIER_MONTHLY_OTD_SQL = _clean(
    "WITH m AS (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM clean_orders) "
    + on_time_rate_sql(["carrier", "order_month"], "m")
)

ROUTE_DELAY_SQL = _clean(f"""
SELECT origin_region, destination_region, {r2_sql(f"avg({DELAY_SQL})")} AS avg_delay_days, count(*) AS total_orders
FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY origin_region, destination_region
""")


def cost_profile_sql(key: str, with_value: bool = False, with_count: bool = False) -> str:
    extra = ""
    if with_value:
        extra += f", {money_mean2_sql('order_value')} AS avg_order_value_inr"
    if with_count:
        extra += ", count(*) AS total_orders"
    return _clean(f"""
SELECT {key}, {r2_sql("avg(freight_cost / nullif(order_value, 0) * 100)")} AS avg_freight_cost_pct,
       {money_mean2_sql("freight_cost")} AS avg_freight_cost_inr{extra}
FROM clean_orders GROUP BY {key}
""")


COST_RATIO_BY_CARRIER_SQL = cost_profile_sql("carrier")
COST_RATIO_BY_SEGMENT_SQL = cost_profile_sql("customer_segment", with_value=True, with_count=True)
COST_RATIO_BY_MODE_SQL = cost_profile_sql("shipping_mode", with_count=True)

MONTHLY_TREND_SQL = _clean(f"""
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders,
       {r2_sql(f"avg({DELAY_SQL})")} AS avg_delay_days
FROM clean_orders GROUP BY 1
""")

WORST_ROUTES_SQL = _clean(f"""
WITH r AS (SELECT origin_region, destination_region, avg({DELAY_SQL}) AS a, count(*) AS n
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 2)
SELECT origin_region, destination_region, {r2_sql("a")} AS avg_delay_days, n AS total_orders,
       CAST(rank() OVER (ORDER BY a DESC) AS INTEGER) AS delay_rank
FROM r ORDER BY a DESC, origin_region, destination_region LIMIT 5
""")

ROLLING_CARRIER_DELAY_SQL = _clean(f"""
WITH m AS (SELECT carrier, strftime(order_date, '%Y-%m') AS order_month, avg({DELAY_SQL}) AS a
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 2)
SELECT carrier, order_month, {r2_sql("a")} AS monthly_avg_delay,
       {r2_sql("avg(a) OVER (PARTITION BY carrier ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")}
         AS rolling_3m_avg_delay
FROM m
""")

LANE_KPI_SCORECARD_SQL = _clean(f"""
WITH g AS (SELECT carrier, origin_region, destination_region, strftime(order_date, '%Y-%m') AS order_month,
                  count(*) AS total_orders, count(*) FILTER (WHERE {ON_TIME_SQL}) AS on_time_orders
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, CAST(on_time_orders AS DOUBLE) / total_orders * 100 AS on_time_rate,
       CASE WHEN CAST(on_time_orders AS DOUBLE) / total_orders * 100 > 85 THEN 'on_target'
            WHEN CAST(on_time_orders AS DOUBLE) / total_orders * 100 < 80 THEN 'warning'
            ELSE 'below_target' END AS kpi_status
FROM g
""")

LANE_KPI_SCORECARD_SQL_WARNINGS = f"SELECT * FROM ({LANE_KPI_SCORECARD_SQL}) WHERE kpi_status = 'warning'"

LANE_MONTHLY_DELAY_SQL = _clean(f"""
WITH m AS (SELECT origin_region, destination_region, strftime(order_date, '%Y-%m') AS order_month,
                  avg({DELAY_SQL}) AS a, count(*) AS n
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT origin_region, destination_region, order_month, {r2_sql("a")} AS avg_delay_days, n AS total_orders,
       {r2_sql("a - lag(a) OVER (PARTITION BY origin_region, destination_region ORDER BY order_month)")}
         AS change_from_previous
FROM m
""")

SAME_DAY_GUARDRAIL_SQL = _clean("""
SELECT order_id, carrier, customer_segment, order_value, freight_cost,
       freight_cost / nullif(order_value, 0) * 100 AS freight_cost_pct
FROM clean_orders WHERE shipping_mode = 'Same Day' AND freight_cost > 0.1 * order_value
""")

CARRIER_GAP_TO_LEADER_SQL = _clean(
    "WITH o AS (" + on_time_rate_sql(["carrier"]) + ") "
    + f"SELECT carrier, on_time_percentage, {r2_sql('max(on_time_percentage) OVER () - on_time_percentage')} AS gap_pp "
    + "FROM o"
)

VOLUME_DELAY_CORRELATION_SQL = _clean(f"""
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(order_id) AS total_orders,
                  avg({DELAY_SQL}) AS avg_delay FROM clean_orders GROUP BY 1),
     v AS (SELECT * FROM m WHERE avg_delay IS NOT NULL)
SELECT count(*) AS months,
       CASE WHEN count(*) >= 2 AND stddev_samp(total_orders) > 0 AND stddev_samp(avg_delay) > 0
            THEN covar_samp(total_orders, avg_delay) / (stddev_samp(total_orders) * stddev_samp(avg_delay))
       END AS correlation
FROM v
""")

CARRIER_SCORECARD_SQL = _clean(f"""
WITH g AS (SELECT carrier, count(*) AS total_orders,
                  count(*) FILTER (WHERE actual_delivery_date IS NOT NULL) AS delivered_orders,
                  count(*) FILTER (WHERE {ON_TIME_SQL}) AS on_time_orders,
                  avg({DELAY_SQL}) AS a, avg(freight_cost / nullif(order_value, 0) * 100) AS c
           FROM clean_orders GROUP BY carrier),
     s AS (SELECT carrier, total_orders, delivered_orders,
                  CASE WHEN delivered_orders > 0
                       THEN {r2_sql("CAST(on_time_orders AS DOUBLE) * 100 / delivered_orders")} END AS on_time_percentage,
                  {r2_sql("a")} AS avg_delay_days, {r2_sql("c")} AS avg_freight_cost_pct FROM g)
SELECT *, {r2_sql("max(on_time_percentage) OVER () - on_time_percentage")} AS gap_pp FROM s
""")

SLA_BREACH_LIST_SQL = _clean(f"""
SELECT order_id, carrier, origin_region, destination_region, shipping_mode, promised_delivery_date,
       actual_delivery_date, CAST({DELAY_SQL} AS INTEGER) AS days_late
FROM clean_orders WHERE actual_delivery_date > promised_delivery_date
""")

OVERDUE_IN_TRANSIT_SQL = _clean("""
WITH a AS (SELECT max(order_date) + INTERVAL 1 DAY AS as_of FROM clean_orders)
SELECT order_id, carrier, origin_region, destination_region, shipping_mode, promised_delivery_date,
       CAST(datediff('day', promised_delivery_date, CAST(a.as_of AS DATE)) AS INTEGER) AS days_overdue
FROM clean_orders, a WHERE actual_delivery_date IS NULL AND promised_delivery_date < CAST(a.as_of AS DATE)
""")

DELAY_DISTRIBUTION_SQL = _clean(f"""
SELECT carrier, CAST({DELAY_SQL} AS INTEGER) AS delay_days, count(*) AS orders
FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 2
""")

LANE_DELAY_TREND_SLOPE_SQL = _clean(f"""
WITH m AS (SELECT origin_region, destination_region,
                  (year(order_date) * 12 + month(order_date)) - (2024 * 12 + 10) AS x, avg({DELAY_SQL}) AS m
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT origin_region, destination_region, count(*) AS months, regr_slope(m, x) AS slope
FROM m GROUP BY 1, 2 HAVING count(*) >= 2
""")

LATE_INGEST_PROFILE_SQL = """
WITH r AS (SELECT strftime(order_date, '%Y-%m') AS order_month,
                  CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(order_date AS TIMESTAMP))) / 86400000000.0)
                       AS INTEGER) AS lag
           FROM freight_orders)
SELECT order_month, count(*) AS stored_rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       max(lag) AS max_lag_days
FROM r GROUP BY 1
"""

SLA_PENALTY_EXPOSURE_SQL = _clean(f"""
WITH d AS (SELECT origin_region, destination_region,
                  CAST(year(promised_delivery_date) AS VARCHAR) || '-Q' || CAST(quarter(promised_delivery_date) AS VARCHAR)
                    AS quarter,
                  greatest({DELAY_SQL}, 0) AS late_days, order_value
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL)
SELECT origin_region, destination_region, quarter, count(*) AS delivered_orders,
       count(*) FILTER (WHERE late_days > 0) AS penalised_orders, sum(late_days) AS penalised_days,
       round(100 * sum(least(late_days * 0.5, 5.0) / 100.0 * order_value)) / 100 + 0.0 AS exposure_inr,
       {r2_sql("sum(least(late_days * 0.5, 5.0) / 100.0 * order_value) * 100.0 / nullif(sum(order_value), 0)")}
         AS exposure_pct_of_value
FROM d GROUP BY 1, 2, 3
""")

DELIVERED_ORDERS_SQL = _clean("SELECT * FROM clean_orders WHERE actual_delivery_date IS NOT NULL")

DELIVERY_STATUS_SQL = _clean(f"""
SELECT order_id, CAST({DELAY_SQL} AS INTEGER) AS delay_days, {ON_TIME_SQL} AS on_time,
       CASE WHEN {ON_TIME_SQL} THEN 'On-Time' WHEN NOT ({ON_TIME_SQL}) THEN 'Late' END AS status
FROM clean_orders
""")

COST_RATIO_SQL = _clean("SELECT order_id, freight_cost / nullif(order_value, 0) * 100 AS freight_cost_pct FROM clean_orders")

CALENDAR_KEYS_SQL = _clean("""
SELECT order_id, strftime(order_date, '%Y-%m') AS order_month,
       CAST((year(order_date) * 12 + month(order_date)) - (2024 * 12 + 10) AS INTEGER) AS month_index
FROM clean_orders
""")

LANE_TRANSIT_TIME_PROFILE_SQL = _clean("""
WITH d AS (SELECT origin_region, destination_region, shipping_mode,
                  datediff('day', order_date, actual_delivery_date) AS t,
                  datediff('day', order_date, promised_delivery_date) AS p
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL)
SELECT origin_region, destination_region, shipping_mode, count(*) AS delivered_orders,
       CAST(round(CAST(avg(t) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS avg_transit_days,
       quantile_cont(CAST(t AS DOUBLE), 0.5) AS p50_transit_days,
       quantile_cont(CAST(t AS DOUBLE), 0.9) AS p90_transit_days,
       CAST(round(CAST(avg(p) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS avg_promised_days,
       CAST(round(CAST((CAST(count(*) FILTER (WHERE t <= p) AS DOUBLE) / count(*) * 100) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS within_promise_pct
FROM d GROUP BY 1, 2, 3
""")

CARRIER_MODE_MIX_SHIFT_SQL = _clean("""
WITH c AS (SELECT carrier, strftime(order_date, '%Y-%m') AS m, shipping_mode, count(*) AS orders FROM clean_orders GROUP BY 1, 2, 3),
     t AS (SELECT carrier, m, sum(orders) AS n, lag(m) OVER (PARTITION BY carrier ORDER BY m) AS previous FROM c GROUP BY carrier, m),
     s AS (SELECT c.*, CAST(orders AS DOUBLE) / n * 100 AS share FROM c JOIN t ON t.carrier IS NOT DISTINCT FROM c.carrier AND t.m = c.m),
     modes AS (SELECT DISTINCT t.carrier, t.m, t.n, t.previous, c.shipping_mode
               FROM t JOIN c ON c.carrier IS NOT DISTINCT FROM t.carrier AND c.m IN (t.m, t.previous))
SELECT k.carrier, k.m AS order_month, k.shipping_mode, coalesce(s.orders, 0) AS orders, k.n AS carrier_orders,
       CAST(round(CAST(coalesce(s.share, 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS share_pct,
       CAST(round(CAST((coalesce(s.share, 0) - CASE WHEN k.previous IS NOT NULL THEN coalesce(p.share, 0) END) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0
         AS share_change_pp
FROM modes k
LEFT JOIN s ON s.carrier IS NOT DISTINCT FROM k.carrier AND s.m = k.m AND s.shipping_mode IS NOT DISTINCT FROM k.shipping_mode
LEFT JOIN s p ON p.carrier IS NOT DISTINCT FROM k.carrier AND p.m = k.previous AND p.shipping_mode IS NOT DISTINCT FROM k.shipping_mode
""")

SEGMENT_LATE_COST_SQL = _clean("""
WITH d AS (SELECT customer_segment, strftime(order_date, '%Y-%m') AS order_month,
                  NOT (actual_delivery_date <= promised_delivery_date) AS late,
                  CAST(round(freight_cost * 1000000) AS HUGEINT) AS cost_u
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL)
SELECT customer_segment, order_month, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
       CAST(round(CAST(coalesce(sum(cost_u) FILTER (WHERE late), 0) AS DOUBLE) / 10000) AS DOUBLE) / 100 + 0.0
         AS late_freight_inr,
       CAST(round(CAST((CAST(coalesce(sum(cost_u) FILTER (WHERE late), 0) AS DOUBLE) * 100.0
             / nullif(CAST(sum(cost_u) AS DOUBLE), 0)) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS late_freight_pct
FROM d GROUP BY 1, 2
""")

LANE_CAPACITY_CONCENTRATION_SQL = _clean("""
WITH c AS (SELECT origin_region, destination_region, strftime(order_date, '%Y-%m') AS order_month, carrier,
                  count(*) AS n FROM clean_orders GROUP BY 1, 2, 3, 4)
SELECT origin_region, destination_region, order_month,
       sum(n) OVER (PARTITION BY origin_region, destination_region, order_month) AS total_orders,
       carrier AS top_carrier, n AS top_carrier_orders,
       CAST(round(CAST((CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY origin_region, destination_region, order_month)
             * 100) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS top_carrier_share_pct
FROM c
QUALIFY row_number() OVER (PARTITION BY origin_region, destination_region, order_month
                           ORDER BY n DESC, carrier ASC NULLS LAST) = 1
""")

IN_TRANSIT_AGEING_SQL = _clean("""
WITH a AS (SELECT CAST(max(order_date) + INTERVAL 1 DAY AS DATE) AS as_of FROM clean_orders),
     t AS (SELECT carrier, datediff('day', promised_delivery_date, a.as_of) AS late
           FROM clean_orders, a WHERE actual_delivery_date IS NULL)
SELECT carrier,
       CASE WHEN late <= 0 THEN 'not_due' WHEN late <= 7 THEN '1-7' WHEN late <= 30 THEN '8-30' ELSE '31+' END
         AS days_past_promise,
       count(*) AS orders, CAST(max(late) AS INTEGER) AS max_days_past_promise
FROM t GROUP BY 1, 2
""")

REPORT_HIGHLIGHTS_SQL = _clean(f"""
WITH otdc AS ({on_time_rate_sql(["carrier"])}),
     otdm AS ({on_time_rate_sql(["shipping_mode"])}),
     rd AS (SELECT origin_region || ' -> ' || destination_region AS subject, {r2_sql(f"avg({DELAY_SQL})")} AS v
            FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY origin_region, destination_region),
     cc AS (SELECT coalesce(carrier, 'NULL') AS subject,
                   {r2_sql("avg(freight_cost / nullif(order_value, 0) * 100)")} AS v FROM clean_orders GROUP BY carrier),
     cs AS (SELECT coalesce(customer_segment, 'NULL') AS subject,
                   {r2_sql("avg(freight_cost / nullif(order_value, 0) * 100)")} AS v
            FROM clean_orders GROUP BY customer_segment),
     wr AS (SELECT origin_region || ' -> ' || destination_region AS subject, avg({DELAY_SQL}) AS a
            FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY origin_region, destination_region),
     mt AS (SELECT strftime(order_date, '%Y-%m') AS subject, CAST(count(*) AS DOUBLE) AS v FROM clean_orders GROUP BY 1),
     rm AS (SELECT carrier, strftime(order_date, '%Y-%m') AS order_month, avg({DELAY_SQL}) AS a
            FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 2),
     rc AS (SELECT coalesce(carrier, 'NULL') || ' ' || order_month AS subject,
                   {r2_sql("avg(a) OVER (PARTITION BY carrier ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")} AS v
            FROM rm)
SELECT * FROM (
  (SELECT 'otd_by_carrier' AS report, 'best' AS role, coalesce(carrier, 'NULL') AS subject, on_time_percentage AS value
   FROM otdc ORDER BY on_time_percentage DESC, subject LIMIT 1)
  UNION ALL (SELECT 'otd_by_carrier', 'worst', coalesce(carrier, 'NULL') AS subject, on_time_percentage
   FROM otdc ORDER BY on_time_percentage ASC, subject LIMIT 1)
  UNION ALL (SELECT 'otd_by_mode', 'best', coalesce(shipping_mode, 'NULL') AS subject, on_time_percentage
   FROM otdm ORDER BY on_time_percentage DESC, subject LIMIT 1)
  UNION ALL (SELECT 'otd_by_mode', 'worst', coalesce(shipping_mode, 'NULL') AS subject, on_time_percentage
   FROM otdm ORDER BY on_time_percentage ASC, subject LIMIT 1)
  UNION ALL (SELECT 'route_delay', 'worst', subject, v FROM rd ORDER BY v DESC, subject LIMIT 1)
  UNION ALL (SELECT 'cost_ratio_by_carrier', 'highest', subject, v FROM cc ORDER BY v DESC NULLS LAST, subject LIMIT 1)
  UNION ALL (SELECT 'cost_ratio_by_segment', 'highest', subject, v FROM cs ORDER BY v DESC NULLS LAST, subject LIMIT 1)
  UNION ALL (SELECT 'worst_routes', 'rank_1', subject, {r2_sql("a")} FROM wr ORDER BY a DESC, subject LIMIT 1)
  UNION ALL (SELECT 'monthly_trend', 'peak_volume', subject, v FROM mt ORDER BY v DESC, subject LIMIT 1)
  UNION ALL (SELECT 'rolling_carrier_delay', 'peak_rolling', subject, v FROM rc ORDER BY v DESC NULLS LAST, subject LIMIT 1)
)
""")
