"""Entry points: one function per query, each taking (spark, data_dir).

``data_dir`` is a dataset folder holding ``freight_orders.parquet``,
``lanes.parquet`` and ``service_modes.parquet``.  Queries over clean orders
share one cleaning run per session and feed (see :mod:`shipstats.plans.context`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as _dt
import hashlib

from shipstats.functions.expressions import month_label
from shipstats.operators import approx, cleaning, corridors, cube, enrich, forecast, history, metrics, models, network, panels, perturb, sampling, shifts, whatif
from shipstats.plans import refresh, report_sql
from shipstats.plans.context import clean, cleaning_run, fingerprint, movements, stored_bytes
from shipstats.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, LANE, RAW_COLUMNS
from shipstats.sources import csvio, partitions, upsert
from shipstats.sources.ingest import land_orders
from shipstats.sources.publish import publish
from shipstats.sources.storage import scratch_path, shared_root
from shipstats.sources.tables import lanes_in, orders_in, service_modes_in, table_path
from shipstats.streaming import feeds

# ---------------------------------------------------------------- cleaning


def output_root(spark: SparkSession, data_dir: str) -> str:
    """A stable output folder per dataset under the checkpoint folder, so reruns replace outputs."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/outputs-{digest}"


def run_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where ``job`` keeps its progress over the feed as it is now: called again after a stop, it goes on
    from there; a changed feed starts a new run."""
    path = table_path(data_dir, "freight_orders")
    digest = hashlib.sha1(f"{path} {fingerprint(spark, path)}".encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/{job}-{digest}"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and NULL counts per column of the raw feed and of the clean orders, to show what cleaning changed."""
    raw = cleaning.null_profile(orders_in(spark, data_dir), "raw")
    return raw.unionByName(cleaning.null_profile(clean(spark, data_dir), "clean"))


def drop_chronology_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders without those delivered before they were ordered (13 columns)."""
    return cleaning_run(spark, data_dir).through(1)


def impute_segment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2 output: NULL segments filled with the most frequent segment."""
    return cleaning_run(spark, data_dir).through(2)


def repair_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3 output: weights above 50,000 kg replaced by the median of the others."""
    return cleaning_run(spark, data_dir).through(3)


def fix_negative_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 4 output: negative costs turned positive."""
    return cleaning_run(spark, data_dir).through(4)


def repair_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 5 output: costs above 1,000,000 replaced by their (mode, carrier) donor median."""
    return cleaning_run(spark, data_dir).through(5)


def impute_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 6 output: NULL costs filled with their (mode, carrier) median after rule 5."""
    return cleaning_run(spark, data_dir).through(6)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each cleaning rule touches, counted on the table as it stands at that step."""
    return cleaning_run(spark, data_dir).audit()


def validation_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row version that breaks a data rule, with the rule's name, for review before cleaning."""
    return cleaning.validation_violations(orders_in(spark, data_dir))


def duplicate_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders stored more than once: rows, versions, arrival span and whether delivery or cost changed."""
    return cleaning.duplicate_order_versions(orders_in(spark, data_dir))


def cost_medians_by_mode_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor medians and counts the cost repair uses, per (mode, carrier), for audit."""
    return cleaning_run(spark, data_dir).cost_medians()


def repair_weight_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight repair with the segment's median instead of the overall one."""
    segmented = cleaning_run(spark, data_dir).through(2)
    fixed = cleaning.replace_outliers(
        segmented, "weight_kg", cleaning.WEIGHT_LIMIT, by=["customer_segment"], null_key_is_group=True
    )
    return fixed.select("order_id", "customer_segment", "weight_kg")


def approx_cost_outlier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost repair with sketch medians, for tables too large for exact ones."""
    return approx.approx_replace_outliers(
        cleaning_run(spark, data_dir).through(1).withColumn("freight_cost", F.abs("freight_cost"))
    ).select("order_id", "freight_cost")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed and publish it, with its audit and null profile, as the new version of
    the dataset's clean table under the checkpoint folder."""
    return refresh.publish_clean(cleaning_run(spark, data_dir), output_root(spark, data_dir))


# ---------------------------------------------------------------- derived columns


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders that have been delivered."""
    return metrics.delivered(clean(spark, data_dir))


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed delay, on-time flag and status label per clean order."""
    return metrics.with_delivery_status(movements(spark, data_dir)).select("order_id", "delay_days", "on_time", "status")


def cost_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight cost as a percentage of order value per clean order."""
    return metrics.with_cost_ratio(clean(spark, data_dir)).select("order_id", "freight_cost_pct")


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order month and month index since 2024-10 per clean order."""
    return metrics.with_calendar(movements(spark, data_dir)).select("order_id", "order_month", "month_index")


# ---------------------------------------------------------------- enrichment


def lane_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road distance of every lane the clean orders use."""
    return enrich.lane_distances(movements(spark, data_dir), lanes_in(spark, data_dir))


def promised_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised date recomputed from the mode's service level, and whether it matches the stored one."""
    out = enrich.with_promised_check(movements(spark, data_dir), service_modes_in(spark, data_dir))
    return out.select("order_id", "sla_days", "sla_promised_date", "matches_stored")


def rate_card_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-card cost of each clean order from distance, weight and the mode's rates."""
    with_km = enrich.with_distance(clean(spark, data_dir), lanes_in(spark, data_dir))
    return enrich.with_rated_cost(with_km, service_modes_in(spark, data_dir)).select("order_id", "km", "rated_cost")


def same_day_cost_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-card cost held within the mode's share-of-value band and rounded to cents."""
    p = enrich.priced(clean(spark, data_dir), lanes_in(spark, data_dir), service_modes_in(spark, data_dir))
    return p.select("order_id", "priced_cost")


def billing_vs_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed against rate-card totals per carrier and mode, to spot billing above the card."""
    p = enrich.priced(clean(spark, data_dir), lanes_in(spark, data_dir), service_modes_in(spark, data_dir))
    return enrich.billing_vs_card(p)


def cost_per_km_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean billed cost per km per carrier and mode."""
    return enrich.cost_per_km(enrich.with_distance(clean(spark, data_dir), lanes_in(spark, data_dir)))


# ---------------------------------------------------------------- standard reports


def otd_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time delivery rate per carrier over delivered clean orders, best first."""
    return metrics.on_time_rate(movements(spark, data_dir), "carrier")


def otd_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time delivery rate per shipping mode, best first."""
    return metrics.on_time_rate(movements(spark, data_dir), "shipping_mode")


def route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed delay per directed lane, worst first."""
    return metrics.average_delay(movements(spark, data_dir), LANE)


def cost_ratio_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost-to-value ratio and mean cost per carrier over all clean orders."""
    return metrics.cost_profile(clean(spark, data_dir), "carrier")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and mean delay per order month."""
    return metrics.monthly_trend(movements(spark, data_dir))


def cost_ratio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost-to-value ratio, mean cost and mean value per customer segment."""
    return metrics.cost_profile(clean(spark, data_dir), "customer_segment", with_value=True, with_count=True)


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lanes with the highest mean delay, ranked with gaps after ties."""
    return metrics.worst_routes(movements(spark, data_dir), 5)


def rolling_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean delay per carrier and the mean of its last three months with deliveries."""
    return metrics.rolling_delay(movements(spark, data_dir), "carrier", 3)


def report_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline row of each standard report."""
    return metrics.highlights(refresh.standard_reports(clean(spark, data_dir)))


# ---------------------------------------------------------------- KPIs described in the findings


def carrier_monthly_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time rate per carrier, to see service change over the year."""
    df = movements(spark, data_dir).withColumn("order_month", month_label())
    return metrics.on_time_rate(df, ["carrier", "order_month"])


def lane_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time rate per carrier and lane graded against the 85% target and 80% warning line."""
    return metrics.kpi_scorecard(movements(spark, data_dir))


def carrier_lane_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate per carrier on each lane, to find carriers failing on particular corridors."""
    return metrics.on_time_rate(movements(spark, data_dir), ["carrier", *LANE])


def lane_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per lane and month with the change from the lane's previous month."""
    return metrics.lane_trend(movements(spark, data_dir))


def cost_ratio_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost-to-value ratio per shipping mode."""
    return metrics.cost_profile(clean(spark, data_dir), "shipping_mode", with_count=True)


def same_day_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same Day orders costing more than 10% of their value, the ones needing approval."""
    return metrics.over_cost_limit(clean(spark, data_dir), "Same Day", 10.0)


def carrier_gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage points each carrier's on-time rate lies behind the best carrier."""
    return metrics.gap_to_leader(metrics.on_time_rate(movements(spark, data_dir), "carrier"))


def volume_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of monthly volume and monthly mean delay."""
    return metrics.volume_delay_correlation(panels.monthly_panel(movements(spark, data_dir)))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, on-time rate, delay, cost ratio and gap to the leader per carrier."""
    return metrics.carrier_scorecard(clean(spark, data_dir))


def lane_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, on-time rate, delay, distance and cost per km per directed lane."""
    return metrics.lane_scorecard(enrich.with_distance(clean(spark, data_dir), lanes_in(spark, data_dir)))


def sla_breach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders that missed their promised date, with days late."""
    return metrics.sla_breaches(movements(spark, data_dir))


def _day_after_latest_order(df: DataFrame) -> str:
    latest = df.agg(F.max("order_date").alias("d")).collect()[0]["d"]
    return (latest + _dt.timedelta(days=1)).isoformat() if latest else "1970-01-01"


def overdue_in_transit(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """In-transit orders overdue on ``as_of``; by default the day after the latest order date."""
    df = movements(spark, data_dir)
    return metrics.overdue_in_transit(df, as_of or _day_after_latest_order(df))


def in_transit_ageing(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """In-transit orders per carrier by days past promise on ``as_of`` (default: the day after the
    latest order date), to chase overdue shipments."""
    df = movements(spark, data_dir)
    return metrics.transit_ageing(df, as_of or _day_after_latest_order(df))


def lane_capacity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each lane's monthly orders held by its largest carrier, to judge dependence on one carrier."""
    return metrics.carrier_concentration(movements(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per carrier and delay value, for a delay histogram."""
    return metrics.delay_histogram(movements(spark, data_dir), "carrier")


def lane_delay_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each lane's monthly mean delay, to find corridors getting worse."""
    return metrics.lane_delay_slope(movements(spark, data_dir), "2024-10")


def lane_transit_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual transit days per lane and mode against the promised days."""
    return metrics.transit_profile(movements(spark, data_dir))


def carrier_cost_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed cost per km per carrier and month with its month-over-month change."""
    return metrics.cost_drift(enrich.with_distance(clean(spark, data_dir), lanes_in(spark, data_dir)))


def carrier_mode_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's monthly share of orders by shipping mode and its change from the previous month."""
    return metrics.mode_mix(movements(spark, data_dir))


def segment_late_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight paid on late deliveries per customer segment and month, for account reviews."""
    return metrics.late_cost_by_segment(clean(spark, data_dir))


def sla_penalty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated penalty exposure from late deliveries per lane and quarter."""
    return metrics.sla_penalty_exposure(movements(spark, data_dir))


def late_ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late raw rows arrive after their order date, per order month."""
    return metrics.late_ingest_profile(orders_in(spark, data_dir), 7)


# ---------------------------------------------------------------- panels and samples


def panel_carrier_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: on-time share per carrier as a fraction and a percentage."""
    return panels.carrier_panel(movements(spark, data_dir))


def panel_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: box-plot statistics of delay per shipping mode."""
    return panels.box_stats(movements(spark, data_dir), "shipping_mode")


def panel_cost_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: 2,000 seeded sample orders against the 10%-of-value line."""
    return sampling.cost_sample(clean(spark, data_dir), 2000, 42)


def panel_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: monthly order count and unrounded mean delay."""
    return panels.monthly_panel(movements(spark, data_dir))


def panel_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: origin by destination matrix of mean delay."""
    return panels.route_matrix(movements(spark, data_dir))


def panel_segment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: late and on-time deliveries for the four main segments."""
    return panels.status_by_segment(cleaning_run(spark, data_dir).through(2))


def exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of exactly 2,000 clean orders, independent of partitioning."""
    return sampling.exact_sample(clean(spark, data_dir), "order_id", 2000, 42)


# ---------------------------------------------------------------- perturbations


def weighted_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded shipping-mode label per order drawn with the standard mode mix."""
    return perturb.assign_weighted(movements(spark, data_dir), "order_id", "label", seed=42).select("order_id", "label")


def _worst_carrier_lane(df: DataFrame):
    """The pair whose on-time rate is surely low: the least upper bound, so that a few late orders don't decide.

    The bound is two standard errors over the rate, after two on-time and two late orders are added.
    """
    rates = metrics.on_time_counts(df, ["carrier", *LANE]).filter(F.col("carrier").isNotNull())
    n = F.col("total_orders") + 4
    p = (F.col("on_time_orders") + 2).cast("double") / n
    return rates.orderBy(p + 2 * F.sqrt(p * (1 - p) / n), "carrier", *LANE).first()


def _busiest_lane(df: DataFrame):
    top = df.groupBy(*LANE).count().orderBy(F.col("count").desc(), *LANE).limit(1).collect()
    return top[0] if top else None


def cohort_delay_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if on the worst carrier-lane pair: its deliveries arrive exactly on the promised date."""
    df = movements(spark, data_dir)
    pick = _worst_carrier_lane(df)
    if pick is None:
        return df.select("order_id", "actual_delivery_date")
    where = (
        (F.col("carrier") == F.lit(pick["carrier"]))
        & (F.col("origin_region") == F.lit(pick["origin_region"]))
        & (F.col("destination_region") == F.lit(pick["destination_region"]))
    )
    return perturb.override_delay(df, where, 0).select("order_id", "actual_delivery_date")


def lane_delay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if on the busiest lane: delay grows by 0.7 days a month from 2024-10."""
    df = movements(spark, data_dir)
    lane = _busiest_lane(df)
    if lane is None:
        return df.select("order_id", "actual_delivery_date")
    where = (F.col("origin_region") == F.lit(lane["origin_region"])) & (
        F.col("destination_region") == F.lit(lane["destination_region"])
    )
    return perturb.add_monthly_drift(df, where, 0.7, "2024-10").select("order_id", "actual_delivery_date")


def cost_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight costs multiplied by seeded Gaussian noise (sigma 5%)."""
    return perturb.jitter(clean(spark, data_dir), "order_id", "freight_cost", 0.05, 42).select("order_id", "freight_cost")


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders with the seven data defects planted at their rates, to test cleaning at scale."""
    return perturb.inject_defects(clean(spark, data_dir), "order_id", 42).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- approximate


def approx_delay_quantiles_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch p50, p90 and p99 delay per lane."""
    return approx.delay_quantiles(movements(spark, data_dir))


def approx_distinct_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and estimated distinct orders per order month."""
    return approx.distinct_orders_by_month(orders_in(spark, data_dir))


def approx_top_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lanes carrying at least 1% of clean orders."""
    return approx.heavy_lanes(movements(spark, data_dir), 0.01)




# ---------------------------------------------------------------- network, models and what-ifs


def lane_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest road distance between every connected pair of cities, next to the direct distance."""
    return network.shortest_paths(lanes_in(spark, data_dir))


def reroute_via_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub options for the lane that is surely the most delayed."""
    df = movements(spark, data_dir)
    lane = network.worst_lane(df)
    if lane is None:
        return network.reroute_via_hub(df.limit(0), lanes_in(spark, data_dir), "", "")
    return network.reroute_via_hub(df, lanes_in(spark, data_dir), *lane)


def rate_card_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-km and per-km-per-kg rates fitted from bills for each distance-priced mode."""
    return models.rate_card_fit(clean(spark, data_dir), lanes_in(spark, data_dir), service_modes_in(spark, data_dir))


def late_delivery_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery risk scores from a model trained on delivered orders."""
    return models.late_risk_scores(clean(spark, data_dir))


def reallocation_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move half of the worst carrier-lane pair's deliveries to the lane's other carriers."""
    df = movements(spark, data_dir)
    pick = _worst_carrier_lane(df)
    if pick is None:
        return whatif.reallocate(df.limit(0), "", "", "", 0.5)
    return whatif.reallocate(df, pick["carrier"], pick["origin_region"], pick["destination_region"], 0.5, 42)


# ---------------------------------------------------------------- files and tables


def raw_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed landed as a typed table with the declared schema."""
    out = scratch_path(spark, "raw-orders")
    return land_orders(spark, table_path(data_dir, "freight_orders"), "parquet", out, f"{out}-quarantine")


def rerate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current order priced from the lane and rate-card tables, next to its bill."""
    current = cleaning_run(spark, data_dir).flagged.select(*RAW_COLUMNS)
    p = enrich.priced(current, lanes_in(spark, data_dir), service_modes_in(spark, data_dir))
    path = scratch_path(spark, "priced-orders")
    p.select("order_id", "km", "sla_promised_date", "rated_cost", "priced_cost", "freight_cost").write.parquet(path)
    return spark.read.parquet(path)


def publish_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean orders published as a whole-table replacement and registered for SQL."""
    root = scratch_path(spark, "published")
    publish(clean(spark, data_dir), root, "freight_orders_clean")
    return spark.table("freight_orders_clean")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean orders written as CSV; the clean export read back."""
    root = scratch_path(spark, "csv-export")
    csvio.write_csv(orders_in(spark, data_dir), f"{root}/raw")
    csvio.write_csv(clean(spark, data_dir), f"{root}/clean")
    return csvio.read_csv(spark, f"{root}/clean", CLEAN_SCHEMA)


def monthly_partition_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every month, then refresh the latest month again: only that partition is replaced."""
    path = scratch_path(spark, "orders-by-month")
    df = clean(spark, data_dir)
    partitions.republish_months(df, path)
    latest = df.agg(F.max(month_label()).alias("m")).collect()[0]["m"]
    if latest is not None:
        partitions.republish_months(df, path, [latest])
    return partitions.read_months(spark, path)


def incremental_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed in arrival batches (one per ingest month) to a current-orders table
    partitioned by order month, so each batch rewrites only the months it touches."""
    raw = orders_in(spark, data_dir)
    target, layout = run_folder(spark, data_dir, "current-orders"), monthly_layout(spark, data_dir)
    months = [r[0] for r in raw.select(F.date_format("ingested_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        upsert.apply_batch(spark, target, arrivals_in_month(raw, m), layout)
    return upsert.read_target(spark, target, layout)


def monthly_layout(spark: SparkSession, data_dir: str) -> upsert.Layout:
    """Current orders by month, with a bucket for every 32 MB of the feed, so that a task's share does not grow with it."""
    return upsert.by_month(buckets=max(8, stored_bytes(spark, table_path(data_dir, "freight_orders")) >> 25))


def arrivals_in_month(raw: DataFrame, month: str) -> DataFrame:
    """Rows that arrived in ``month`` (yyyy-MM), as a range on ``ingested_at`` so the filter
    reaches the Parquet scan and skips row groups of other months."""
    year, mon = (int(x) for x in month.split("-"))
    nxt = f"{year + mon // 12:04d}-{mon % 12 + 1:02d}"
    start = F.to_timestamp(F.lit(f"{month}-01 00:00:00"))
    end = F.to_timestamp(F.lit(f"{nxt}-01 00:00:00"))
    return raw.filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))


# ---------------------------------------------------------------- composite jobs


def standard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight standard SQL reports run on the published table of additive figures, stacked as (report, row_json)."""
    return refresh.as_rows(report_sql.run_reports(kpi_cube(spark, data_dir)), "report")


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive order, delay and cost figures per carrier, lane, month, mode and segment, published for the
    standard reports, which follow from them without another look at the orders."""
    return publish(cube.kpi_cube(clean(spark, data_dir)), output_root(spark, data_dir), "kpi_cube")


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six panel tables to one folder; returns (table_name, row_count, path)."""
    return refresh.write_tables(refresh.dashboard_datasets(clean(spark, data_dir)), scratch_path(spark, "dashboard"))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full restartable refresh from the raw file to reports and panels; returns each step's status."""
    return refresh.daily_refresh(spark, table_path(data_dir, "freight_orders"), run_folder(spark, data_dir, "daily-refresh"))


# ---------------------------------------------------------------- streams


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed(spark, table_path(data_dir, "freight_orders"))


def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed streamed into a landing table, each distinct row exactly once."""
    landing = run_folder(spark, data_dir, "landing")
    feeds.ingest(_stream(spark, data_dir), landing, f"{landing}-checkpoint")
    return feeds.read_landing(spark, landing).select(*RAW_COLUMNS)


def order_stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed streamed into a current-state table, newest version per order."""
    target, layout = run_folder(spark, data_dir, "current-state"), monthly_layout(spark, data_dir)
    feeds.current_state(_stream(spark, data_dir), target, f"{target}-checkpoint", layout)
    return upsert.read_target(spark, target, layout)


def stream_carrier_monthly_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time rate per carrier kept current as the feed streams in."""
    root = run_folder(spark, data_dir, "stream-carrier-month")
    feeds.maintain(_stream(spark, data_dir), feeds.carrier_month_contribution(), root, f"{root}-checkpoint")
    return feeds.carrier_month_view(feeds.read_result(spark, root))


def stream_lane_kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier-lane-months under the 80% warning line, kept current as the feed streams in."""
    root = run_folder(spark, data_dir, "stream-lane-alerts")
    feeds.maintain(_stream(spark, data_dir), feeds.lane_month_contribution(), root, f"{root}-checkpoint",
                   views={"alerts": feeds.warnings_only})
    return feeds.lane_kpi_view(feeds.read_result(spark, root, "alerts"))


def stream_weekly_lane_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly delivered volume, late count and mean delay per lane, maintained from the stream."""
    root = run_folder(spark, data_dir, "stream-lane-week")
    feeds.maintain(_stream(spark, data_dir), feeds.lane_week_contribution(), root, f"{root}-checkpoint")
    return feeds.lane_week_view(feeds.read_result(spark, root))


# ---------------------------------------------------------------- corridor audit and history


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every order with the period in which it was the known one, written as a table
    from which any past report can be rebuilt (see ``history.known_at``)."""
    return publish(history.order_history(orders_in(spark, data_dir)), output_root(spark, data_dir), "order_history")


def hub_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders on their way to each hub on every day, next to its deliveries and late ones."""
    return corridors.hub_daily_load(movements(spark, data_dir))


def lane_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lane's mean delay split into what its hubs, carriers and modes explain and what is its own."""
    return corridors.delay_causes(movements(spark, data_dir))


def carrier_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months each carrier took on a lane to return above the 80% line after a warning month."""
    return corridors.recovery_times(movements(spark, data_dir))


def lane_reallocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who takes over half the volume of each carrier failing on a lane, and the on-time rate to expect there."""
    return whatif.reallocation_plan(movements(spark, data_dir))


def same_day_to_standard_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight saved per customer segment by sending costly Same Day orders by Standard."""
    return whatif.slower_mode_savings(clean(spark, data_dir), lanes_in(spark, data_dir), service_modes_in(spark, data_dir))


def late_delivery_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of carrier, hubs, mode and segment that are often late, with their lift over all deliveries."""
    return corridors.late_patterns(clean(spark, data_dir))


def otd_report_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time rate per carrier as it was known at each later month end, to see how reported figures changed."""
    return history.on_time_vintages(orders_in(spark, data_dir))


def lane_delay_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of delay per lane for every month, quarter and the whole time, merged from
    one stored summary per lane and day; the orders are read once, to write those."""
    daily = publish(approx.daily_delay_summaries(movements(spark, data_dir)), output_root(spark, data_dir), "lane_delay_summaries")
    return approx.period_delay_quantiles(daily)


def lane_delay_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a lane's mean delay shifted, and by how much, so that an audit knows when to look."""
    return shifts.delay_change_points(movements(spark, data_dir))


def in_transit_arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected arrival of every shipment in transit, and its chance to keep the promised date."""
    return forecast.arrival_forecast(movements(spark, data_dir))
