"""Queries whose output is open within stated bounds, checked against exact answers on real tables."""

import math

import pytest
from pyspark.sql import functions as F

from shipstats.functions.expressions import delay_days
from shipstats.operators import metrics
from shipstats.plans import jobs
from shipstats.plans.context import clean, cleaning_run
from tests.test_network_models import floyd


def test_quantiles_meet_the_rank_bound(spark, sf001):
    got = {(r[0], r[1]): r for r in jobs.approx_delay_quantiles_by_lane(spark, sf001).collect()}
    d = metrics.delivered(clean(spark, sf001)).select("origin_region", "destination_region",
                                                       delay_days().alias("d")).toPandas()
    for (o, dst), grp in d.groupby(["origin_region", "destination_region"]):
        vals = sorted(grp.d)
        n = len(vals)
        row = got[(o, dst)]
        assert row["delivered_orders"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[col]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_sketch_repair_stays_near_the_middle(spark, sf001):
    base = cleaning_run(spark, sf001).through(4)
    out = {r["order_id"]: r["freight_cost"] for r in jobs.approx_cost_outlier_repair(spark, sf001).collect()}
    rows = base.select("order_id", "shipping_mode", "carrier", "freight_cost").toPandas()
    donors = rows[rows.freight_cost <= 1_000_000]
    for _, r in rows[(rows.freight_cost > 1_000_000) & rows.shipping_mode.notna() & rows.carrier.notna()].iterrows():
        grp = donors[(donors.shipping_mode == r.shipping_mode) & (donors.carrier == r.carrier)].freight_cost
        vals = sorted(grp if len(grp) else donors.freight_cost)
        n = len(vals)
        v = out[r.order_id]
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(k - (n + 1) / 2) for k in ranks) <= 0.01 * n + 1
    untouched = rows[rows.freight_cost.isna() | (rows.freight_cost <= 1_000_000)]
    for _, r in untouched.head(500).iterrows():
        assert (out[r.order_id] is None and r.freight_cost != r.freight_cost) or out[r.order_id] == r.freight_cost


def test_distinct_estimate_within_five_percent(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        d = f"{data_root}/{sf}"
        got = {r["order_month"]: r for r in jobs.approx_distinct_orders_by_month(spark, d).collect()}
        exact = (
            spark.read.parquet(f"{d}/freight_orders.parquet")
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
            .agg(F.count_distinct("order_id").alias("n"), F.count(F.lit(1)).alias("rows"))
            .collect()
        )
        for r in exact:
            g = got[r["m"]]
            assert g["stored_rows"] == r["rows"]
            if r["n"] < 1000:
                assert g["distinct_orders"] == r["n"]
            assert abs(g["distinct_orders"] - r["n"]) <= 0.05 * r["n"]


def test_samples_are_exact_distinct_and_clean(spark, sf001):
    c = clean(spark, sf001)
    s = jobs.exact_sample(spark, sf001)
    assert s.count() == 2000 and s.select("order_id").distinct().count() == 2000
    assert s.exceptAll(c).count() == 0
    p = jobs.panel_cost_vs_value(spark, sf001)
    assert sorted(r[0] for r in p.select("order_id").collect()) == sorted(r[0] for r in s.select("order_id").collect())
    bad = p.filter(F.col("above_threshold") != (F.col("freight_cost") > 0.1 * F.col("order_value")))
    assert bad.count() == 0


def test_route_matrix_agrees_with_route_delay(spark, sf001):
    m = jobs.panel_route_matrix(spark, sf001)
    rd = {(r[0], r[1]): r for r in metrics._delay_agg(clean(spark, sf001), ["origin_region", "destination_region"]).collect()}
    dests = sorted({k[1] for k in rd})
    for row in m.collect():
        for dst in dests:
            want = rd.get((row["origin_region"], dst))
            got = row["avg_delay_to"].get(dst)
            assert (want is None and got is None) or got == pytest.approx(want["avg_delay"])


def test_labels_noise_and_defects_meet_their_bounds(spark, sf001):
    n = clean(spark, sf001).count()
    labels = {r["label"]: r["count"] for r in jobs.weighted_assignment(spark, sf001).groupBy("label").count().collect()}
    for lab, p in [("Standard", 0.55), ("Express", 0.25), ("Same Day", 0.08), ("Freight/LTL", 0.12)]:
        assert abs(labels[lab] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    before = clean(spark, sf001).select("order_id", F.col("freight_cost").alias("c0"))
    e = (jobs.cost_jitter(spark, sf001).join(before, "order_id")
         .filter(F.col("c0").isNotNull() & (F.col("c0") != 0))
         .select((F.col("freight_cost") / F.col("c0") - 1).alias("e")).toPandas().e)
    assert abs(e.mean()) <= 4 * 0.05 / math.sqrt(len(e))
    assert abs(e.std() - 0.05) <= 0.05 * 0.05
    hurt = jobs.inject_defects(spark, sf001)
    assert hurt.count() == n
    seg = hurt.filter(F.col("customer_segment").isNull()).count()
    assert abs(seg - n * 0.005) <= 4 * math.sqrt(n * 0.005 * 0.995) + 1


def test_shortest_paths_on_the_lane_table(spark, sf001):
    lanes = [tuple(r) for r in spark.read.parquet(f"{sf001}/lanes.parquet").collect()]
    got = {(r[0], r[1]): r[2] for r in jobs.lane_shortest_paths(spark, sf001).collect()}
    assert got == floyd(lanes)


def test_reallocation_changes_one_lane_only(spark, sf001):
    out = jobs.reallocation_what_if(spark, sf001)
    changed = out.filter(F.col("moved_orders") > 0).collect()
    assert len(changed) == 1
    assert out.filter((F.col("moved_orders") == 0) & (F.col("change_pp") != 0)).count() == 0
    row = changed[0]
    pick = jobs._worst_carrier_lane(clean(spark, sf001))
    assert (row["origin_region"], row["destination_region"]) == (pick["origin_region"], pick["destination_region"])
    n = pick["total_orders"]
    assert abs(row["moved_orders"] - n / 2) <= 4 * math.sqrt(n / 4) + 1
    assert 0 <= row["on_time_percentage_after"] <= 100


def test_full_refresh_restarts_where_it_stopped(spark, sf0001, scratch):
    from shipstats.plans import refresh

    first = {r["step"]: r["status"] for r in refresh.daily_refresh(spark, f"{sf0001}/freight_orders.parquet", scratch).collect()}
    assert set(first.values()) == {"written"}
    again = {r["step"]: r["status"] for r in refresh.daily_refresh(spark, f"{sf0001}/freight_orders.parquet", scratch).collect()}
    assert set(again.values()) == {"skipped"} and set(again) == set(first)
    reports = jobs.standard_reports(spark, sf0001)
    assert {r[0] for r in reports.select("report").distinct().collect()} == set(refresh.standard_reports(clean(spark, sf0001)))


def test_clean_publish_writes_audit_and_profile_alongside(spark, sf0001, scratch):
    from shipstats.operators.cleaning import CleaningRun
    from shipstats.plans import refresh
    from shipstats.sources.publish import current_version
    from shipstats.sources.tables import orders_in

    run = CleaningRun(orders_in(spark, sf0001))
    first = refresh.publish_clean(run, scratch)
    v1 = current_version(spark, scratch, "freight_orders_clean")
    refresh.publish_clean(run, scratch)
    v2 = current_version(spark, scratch, "freight_orders_clean")
    assert v1 != v2
    assert spark.read.parquet(f"{v2}_audit").count() == 8
    profile = spark.read.parquet(f"{v2}_null_profile")
    assert profile.count() == 25
    assert spark.table("freight_orders_clean").count() == first.count()
