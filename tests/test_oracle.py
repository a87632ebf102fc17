"""Every query with a reference statement agrees with DuckDB on the shared tables and the odd ones."""

import pytest

from shipstats.operators import approx, cleaning, corridors, cube, enrich, forecast, history, metrics, models, panels, perturb, whatif
from shipstats.plans import jobs
from shipstats.streaming import feeds
from tests.oracle import assert_same

CASES = [
    (jobs.null_profile, cleaning.NULL_PROFILE_SQL),
    (jobs.drop_chronology_violations, cleaning.DROP_CHRONOLOGY_VIOLATIONS_SQL),
    (jobs.impute_segment_mode, cleaning.IMPUTE_SEGMENT_MODE_SQL),
    (jobs.repair_weight_outliers, cleaning.REPAIR_WEIGHT_OUTLIERS_SQL),
    (jobs.fix_negative_costs, cleaning.FIX_NEGATIVE_COSTS_SQL),
    (jobs.repair_cost_outliers, cleaning.REPAIR_COST_OUTLIERS_SQL),
    (jobs.impute_missing_costs, cleaning.IMPUTE_MISSING_COSTS_SQL),
    (jobs.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    (jobs.validation_violations, cleaning.VALIDATION_VIOLATIONS_SQL),
    (jobs.duplicate_order_versions, cleaning.DUPLICATE_ORDER_VERSIONS_SQL),
    (jobs.cost_medians_by_mode_carrier, cleaning.COST_MEDIANS_BY_MODE_CARRIER_SQL),
    (jobs.clean_orders, cleaning.CLEAN_ORDERS_SQL),
    (jobs.delivered_orders, metrics.DELIVERED_ORDERS_SQL),
    (jobs.delivery_status, metrics.DELIVERY_STATUS_SQL),
    (jobs.cost_ratio, metrics.COST_RATIO_SQL),
    (jobs.calendar_keys, metrics.CALENDAR_KEYS_SQL),
    (jobs.otd_by_carrier, metrics.OTD_BY_CARRIER_SQL),
    (jobs.otd_by_mode, metrics.OTD_BY_MODE_SQL),
    (jobs.route_delay, metrics.ROUTE_DELAY_SQL),
    (jobs.cost_ratio_by_carrier, metrics.COST_RATIO_BY_CARRIER_SQL),
    (jobs.monthly_trend, metrics.MONTHLY_TREND_SQL),
    (jobs.cost_ratio_by_segment, metrics.COST_RATIO_BY_SEGMENT_SQL),
    (jobs.worst_routes, metrics.WORST_ROUTES_SQL),
    (jobs.rolling_carrier_delay, metrics.ROLLING_CARRIER_DELAY_SQL),
    (jobs.report_highlights, metrics.REPORT_HIGHLIGHTS_SQL),
    (jobs.carrier_monthly_otd, metrics.CARRIER_MONTHLY_OTD_SQL),
    (jobs.lane_kpi_scorecard, metrics.LANE_KPI_SCORECARD_SQL),
    (jobs.carrier_lane_otd, metrics.CARRIER_LANE_OTD_SQL),
    (jobs.lane_monthly_delay, metrics.LANE_MONTHLY_DELAY_SQL),
    (jobs.cost_ratio_by_mode, metrics.COST_RATIO_BY_MODE_SQL),
    (jobs.same_day_guardrail, metrics.SAME_DAY_GUARDRAIL_SQL),
    (jobs.carrier_gap_to_leader, metrics.CARRIER_GAP_TO_LEADER_SQL),
    (jobs.volume_delay_correlation, metrics.VOLUME_DELAY_CORRELATION_SQL),
    (jobs.carrier_scorecard, metrics.CARRIER_SCORECARD_SQL),
    (jobs.sla_breach_list, metrics.SLA_BREACH_LIST_SQL),
    (jobs.overdue_in_transit, metrics.OVERDUE_IN_TRANSIT_SQL),
    (jobs.delay_distribution, metrics.DELAY_DISTRIBUTION_SQL),
    (jobs.lane_delay_trend_slope, metrics.LANE_DELAY_TREND_SLOPE_SQL),
    (jobs.sla_penalty_exposure, metrics.SLA_PENALTY_EXPOSURE_SQL),
    (jobs.late_ingest_profile, metrics.LATE_INGEST_PROFILE_SQL),
    (jobs.lane_distance, enrich.LANE_DISTANCE_SQL),
    (jobs.promised_date, enrich.PROMISED_DATE_SQL),
    (jobs.rate_card_cost, enrich.RATE_CARD_COST_SQL),
    (jobs.same_day_cost_clamp, enrich.SAME_DAY_COST_CLAMP_SQL),
    (jobs.billing_vs_rate_card, enrich.BILLING_VS_RATE_CARD_SQL),
    (jobs.cost_per_km_by_carrier, enrich.COST_PER_KM_BY_CARRIER_SQL),
    (jobs.lane_scorecard, enrich.LANE_SCORECARD_SQL),
    (jobs.rerate_orders, enrich.RERATE_ORDERS_SQL),
    (jobs.panel_carrier_otd, panels.PANEL_CARRIER_OTD_SQL),
    (jobs.panel_delay_distribution, panels.PANEL_DELAY_DISTRIBUTION_SQL),
    (jobs.panel_monthly_trend, panels.PANEL_MONTHLY_TREND_SQL),
    (jobs.panel_segment_status, panels.PANEL_SEGMENT_STATUS_SQL),
    (jobs.approx_top_lanes, approx.APPROX_TOP_LANES_SQL),
    (jobs.rate_card_fit, models.RATE_CARD_FIT_SQL),
    (jobs.raw_order_ingest, cleaning.RAW_ORDERS_SQL),
    (jobs.publish_orders_table, cleaning.CLEAN_ORDERS_SQL),
    (jobs.csv_export, cleaning.CLEAN_ORDERS_SQL),
    (jobs.monthly_partition_republish, cleaning.MONTHLY_PARTITIONS_SQL),
    (jobs.incremental_order_upsert, cleaning.CURRENT_ORDERS_SQL),
    (jobs.order_stream_ingest, feeds.ORDER_STREAM_INGEST_SQL),
    (jobs.order_stream_current_state, cleaning.CURRENT_ORDERS_SQL),
    (jobs.stream_carrier_monthly_otd, metrics.CARRIER_MONTHLY_OTD_SQL),
    (jobs.stream_lane_kpi_alerts, metrics.LANE_KPI_SCORECARD_SQL_WARNINGS),
    (jobs.stream_weekly_lane_delay, feeds.STREAM_WEEKLY_LANE_DELAY_SQL),
    (jobs.repair_weight_by_segment, cleaning.REPAIR_WEIGHT_BY_SEGMENT_SQL),
    (jobs.cohort_delay_override, perturb.COHORT_DELAY_OVERRIDE_SQL),
    (jobs.lane_delay_drift, perturb.LANE_DELAY_DRIFT_SQL),
    (jobs.lane_transit_time_profile, metrics.LANE_TRANSIT_TIME_PROFILE_SQL),
    (jobs.carrier_cost_drift, enrich.CARRIER_COST_DRIFT_SQL),
    (jobs.carrier_mode_mix_shift, metrics.CARRIER_MODE_MIX_SHIFT_SQL),
    (jobs.segment_late_cost, metrics.SEGMENT_LATE_COST_SQL),
    (jobs.lane_capacity_concentration, metrics.LANE_CAPACITY_CONCENTRATION_SQL),
    (jobs.in_transit_ageing, metrics.IN_TRANSIT_AGEING_SQL),
    (jobs.order_history, history.ORDER_HISTORY_SQL),
    (jobs.late_delivery_patterns, corridors.LATE_DELIVERY_PATTERNS_SQL),
    (jobs.kpi_cube, cube.KPI_CUBE_SQL),
    (jobs.otd_report_vintages, history.OTD_REPORT_VINTAGES_SQL),
    (jobs.hub_daily_load, corridors.HUB_DAILY_LOAD_SQL),
    (jobs.carrier_recovery_time, corridors.CARRIER_RECOVERY_TIME_SQL),
    (jobs.lane_reallocation_plan, whatif.LANE_REALLOCATION_PLAN_SQL),
    (jobs.same_day_to_standard_savings, whatif.SAME_DAY_TO_STANDARD_SAVINGS_SQL),
    (jobs.in_transit_arrival_forecast, forecast.IN_TRANSIT_ARRIVAL_FORECAST_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    assert_same(job(spark, data_dir), data_dir, sql)
