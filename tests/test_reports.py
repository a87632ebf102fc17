import datetime as dt

import pytest


from shipstats.operators import enrich, metrics, panels
from tests.fixtures import D, frame, order


def clean_frame(spark, rows):
    return frame(spark, rows).drop("ingested_at")


def test_on_time_rate_and_monthly_trend(spark):
    rows = [
        order("1", actual=D(2025, 7, 14)), order("2", actual=D(2025, 7, 15)),
        order("3", actual=D(2025, 7, 17)), order("4", actual=None),
    ]
    df = clean_frame(spark, rows)
    otd = metrics.on_time_rate(df, "carrier").collect()
    assert [(r["total_orders"], r["on_time_orders"], r["on_time_percentage"]) for r in otd] == [(3, 2, 66.67)]
    mt = metrics.monthly_trend(df).collect()
    assert [(r["order_month"], r["total_orders"], r["avg_delay_days"]) for r in mt] == [("2025-07", 4, 0.33)]
    status = {r["order_id"]: (r["delay_days"], r["on_time"], r["status"]) for r in
              metrics.with_delivery_status(df).collect()}
    assert status["1"] == (-1, True, "On-Time") and status["3"] == (2, False, "Late")
    assert status["4"] == (None, None, None)


def test_cost_profile_is_a_mean_of_ratios_and_skips_zero_values(spark):
    rows = [order("1", cost=10.0, value=100.0), order("2", cost=100.0, value=200.0), order("3", cost=40.0, value=0.0)]
    r = metrics.cost_profile(clean_frame(spark, rows), "carrier").collect()[0]
    assert r["avg_freight_cost_pct"] == 30.0 and r["avg_freight_cost_inr"] == 50.0


def test_money_mean_rounds_an_exact_half_cent_up(spark):
    rows = [order(str(i), cost=c) for i, c in enumerate([0.01, 0.02, 0.02, 0.02])]
    r = metrics.cost_profile(clean_frame(spark, rows), "carrier").collect()[0]
    assert r["avg_freight_cost_inr"] == 0.02
    rows = [order("1", cost=1.005), order("2", cost=1.005)]
    r = metrics.cost_profile(clean_frame(spark, rows), "carrier").collect()[0]
    assert r["avg_freight_cost_inr"] == 1.01


def _lane_rows(means):
    rows, i = [], 0
    for lane, m in enumerate(means):
        rows.append(order(str(i), origin=f"O{lane}", destination="D", actual=D(2025, 7, 15) + dt.timedelta(days=m)))
        i += 1
    return rows


def test_worst_routes_rank_with_gaps_and_keep_five_rows(spark):
    df = clean_frame(spark, _lane_rows([3, 2, 2, 1, 0, 0]))
    out = metrics.worst_routes(df, 5).collect()
    assert [r["delay_rank"] for r in out] == [1, 2, 2, 4, 5]
    assert len(out) == 5


def test_rolling_delay_counts_rows_present_not_calendar_months(spark):
    def o(i, month, delay):
        od = D(2025, month, 1)
        return order(str(i), order_date=od, promised=od, actual=od + dt.timedelta(days=delay))

    rows = [o(1, 7, 0), o(2, 7, 2), o(3, 8, 4), o(4, 10, -2), o(5, 10, -2), o(6, 10, -2), o(7, 11, 7)]
    out = metrics.rolling_delay(clean_frame(spark, rows), "carrier", 3).collect()
    assert [r["monthly_avg_delay"] for r in out] == [1.0, 4.0, -2.0, 7.0]
    assert [r["rolling_3m_avg_delay"] for r in out] == [1.0, 2.5, 1.0, 3.0]


def test_box_stats_example(spark):
    rows = [order(str(d), actual=D(2025, 7, 15) + dt.timedelta(days=d)) for d in [1, 2, 3, 10]]
    r = panels.box_stats(clean_frame(spark, rows), "shipping_mode").collect()[0]
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"]) == (1.75, 2.5, 4.75, 1.0, 4.75)


def test_segment_status_keeps_four_rows(spark):
    rows = [
        order("1", segment="Retail", actual=D(2025, 7, 15)),
        order("2", segment="Pharma", actual=D(2025, 7, 16)),
        order("3", segment="Other", actual=D(2025, 7, 16)),
        order("4", segment="retail", actual=D(2025, 7, 16)),
    ]
    out = [(r["customer_segment"], r["late"], r["on_time"]) for r in
           panels.status_by_segment(clean_frame(spark, rows)).collect()]
    assert out == [("Manufacturing", None, None), ("Retail", 0, 1), ("Automotive", None, None), ("Pharma", 1, 0)]


def test_kpi_grades_at_the_boundaries(spark):
    rows = []
    for lane, (ok, n) in enumerate([(799, 1000), (4, 5), (17, 20), (851, 1000)]):
        for i in range(n):
            rows.append(order(f"{lane}-{i}", origin=f"O{lane}", actual=D(2025, 7, 15 if i < ok else 17)))
    out = {r["origin_region"]: r["kpi_status"] for r in metrics.kpi_scorecard(clean_frame(spark, rows)).collect()}
    assert out == {"O0": "warning", "O1": "below_target", "O2": "below_target", "O3": "on_target"}


def test_lane_trend_change_and_slope(spark):
    def o(i, month, delay):
        od = D(2025, month, 1)
        return order(str(i), order_date=od, promised=od, actual=od + dt.timedelta(days=delay))

    rows = [o(1, 1, 1), o(2, 3, 3), o(3, 4, 6)]
    df = clean_frame(spark, rows)
    ch = [r["change_from_previous"] for r in metrics.lane_trend(df).orderBy("order_month").collect()]
    assert ch == [None, 2.0, 3.0]
    slope = metrics.lane_delay_slope(df, "2025-01").collect()[0]
    assert slope["months"] == 3
    xs, ys = [0, 2, 3], [1, 3, 6]
    mx, my = sum(xs) / 3, sum(ys) / 3
    want = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert slope["slope"] == pytest.approx(want)


def test_correlation_is_null_for_constant_series(spark):
    mp = spark.createDataFrame([("2025-01", 5, 1.0), ("2025-02", 6, 1.0)], "order_month string, total_orders long, avg_delay double")
    r = metrics.volume_delay_correlation(mp).collect()[0]
    assert r["months"] == 2 and r["correlation"] is None


def test_pricing_examples(spark):
    lanes = spark.createDataFrame([("Mumbai", "Pune", 150), ("Delhi NCR", "Chennai", 2200)], "origin string, destination string, km int")
    modes = spark.createDataFrame(
        [("Same Day", 0, 45.0, 8.0, 8000.0, 18.0, 82.0), ("Express", 2, 3.0, 0.004, None, None, None),
         ("Standard", 5, 1.5, 0.002, None, None, None), ("Freight/LTL", 8, 0.9, 0.001, None, None, None)],
        "shipping_mode string, sla_days int, base_rate double, weight_rate double, surcharge double, "
        "value_floor_pct double, value_cap_pct double",
    )
    cases = [
        ("Mumbai", "Pune", "Standard", 1000.0, 150, 525.0),
        ("Pune", "Mumbai", "Express", 1000.0, 150, 1050.0),
        ("Chennai", "Delhi NCR", "Freight/LTL", 1000.0, 2200, 4180.0),
        ("Pune", "Pune", "Standard", 1000.0, 50, 175.0),
        ("Mumbai", "Kochi", "Standard", 1000.0, 1000, 3500.0),
        ("Mumbai", "Pune", "Same Day", 100000.0, 150, 22750.0),
        ("Mumbai", "Pune", "Same Day", 20000.0, 150, 16400.0),
        ("Mumbai", "Pune", "Same Day", 500000.0, 150, 90000.0),
        ("Mumbai", "Pune", "Rocket", 1000.0, 150, None),
    ]
    rows = [order(str(i), origin=o, destination=d, mode=m, value=v, weight=1000.0) for i, (o, d, m, v, _, _) in
            enumerate(cases)]
    out = {r["order_id"]: (r["km"], r["priced_cost"]) for r in
           enrich.priced(clean_frame(spark, rows), lanes, modes).collect()}
    for i, (_, _, _, _, km, cost) in enumerate(cases):
        assert out[str(i)] == (km, cost)


def test_reverse_listing_loses_to_own_direction(spark):
    lanes = spark.createDataFrame([("A", "B", 100), ("B", "A", 130)], "origin string, destination string, km int")
    rows = [order("1", origin="A", destination="B"), order("2", origin="B", destination="A")]
    out = {r["origin_region"]: r["km"] for r in enrich.lane_distances(clean_frame(spark, rows), lanes).collect()}
    assert out == {"A": 100, "B": 130}


def test_overdue_and_breaches(spark):
    rows = [order("1", actual=None, promised=D(2025, 7, 15)), order("2", actual=D(2025, 7, 18)),
            order("3", actual=None, promised=D(2025, 7, 30))]
    df = clean_frame(spark, rows)
    od = metrics.overdue_in_transit(df, "2025-07-20").collect()
    assert [(r["order_id"], r["days_overdue"]) for r in od] == [("1", 5)]
    br = metrics.sla_breaches(df).collect()
    assert [(r["order_id"], r["days_late"]) for r in br] == [("2", 3)]


def test_a_mode_that_a_carrier_stops_using_shows_in_its_mix(spark):
    rows = [order("1", order_date=D(2025, 1, 1)), order("2", mode="Express", order_date=D(2025, 1, 1)), order("3", order_date=D(2025, 3, 1)), order("4", order_date=D(2025, 4, 1))]
    mix = {(r.order_month, r.shipping_mode): (r.orders, r.share_pct, r.share_change_pp) for r in metrics.mode_mix(clean_frame(spark, rows)).collect()}
    assert mix == {("2025-01", "Standard"): (1, 50.0, None), ("2025-01", "Express"): (1, 50.0, None), ("2025-03", "Standard"): (1, 100.0, 50.0),
                   ("2025-03", "Express"): (0, 0.0, -50.0), ("2025-04", "Standard"): (1, 100.0, 0.0)}
