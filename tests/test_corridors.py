import datetime as dt

import numpy as np
import pytest

from shipstats.operators import corridors, history, whatif
from shipstats.plans.context import movements
from tests.fixtures import T0, D, frame, order

HOUR = dt.timedelta(hours=1)


def test_history_keeps_changes_and_returns_to_older_states(spark):
    def version(hours, cost, oid="1"):
        return order(oid, cost=cost, ingested=T0 + hours * HOUR)

    rows = [version(0, None), version(1, 5.0), version(1, 5.0), version(2, 5.0), version(3, None), version(9, 7.0), version(4, 1.0, "2")]
    states = {(r.order_id, r.valid_from): (r.freight_cost, r.valid_to) for r in history.order_history(frame(spark, rows)).collect()}
    assert states == {
        ("1", T0): (None, T0 + HOUR), ("1", T0 + HOUR): (5.0, T0 + 3 * HOUR), ("1", T0 + 3 * HOUR): (None, T0 + 9 * HOUR),
        ("1", T0 + 9 * HOUR): (7.0, None), ("2", T0 + 4 * HOUR): (1.0, None)}


def test_history_rebuilds_what_was_known_at_any_time(spark, sf0001):
    from shipstats.operators.cleaning import latest_versions
    from shipstats.sources.tables import orders_in

    raw = orders_in(spark, sf0001)
    states = history.order_history(raw).persist()
    for moment in (dt.datetime(2024, 9, 1), dt.datetime(2025, 1, 7, 12), dt.datetime(2030, 1, 1)):
        then = latest_versions(raw.where(raw.ingested_at <= moment)).drop("ingested_at")
        known = history.known_at(states, moment)
        assert known.exceptAll(then).isEmpty() and then.exceptAll(known).isEmpty()
    assert states.where("valid_to is null").count() == raw.select("order_id").distinct().count()


def test_vintages_show_what_each_month_end_knew(spark):
    june, july, september = dt.datetime(2025, 6, 30, 23), dt.datetime(2025, 7, 1), dt.datetime(2025, 9, 2)
    placed = {"order_date": D(2025, 6, 5), "promised": D(2025, 6, 9)}
    rows = [order("1", actual=D(2025, 6, 9), ingested=june, **placed), order("1", actual=D(2025, 6, 10), ingested=july, **placed),
            order("2", actual=None, ingested=june, **placed), order("2", actual=D(2025, 6, 8), ingested=september, **placed)]
    known = {r.known_on.month: (r.total_orders, r.on_time_orders, r.on_time_percentage) for r in history.on_time_vintages(frame(spark, rows)).collect()}
    assert known == {7: (1, 1, 100.0), 8: (1, 0, 0.0), 9: (1, 0, 0.0), 10: (2, 1, 50.0)}


def test_hub_load_counts_orders_from_placing_to_arrival(spark):
    rows = [order("1", order_date=D(2025, 7, 10), actual=D(2025, 7, 12), promised=D(2025, 7, 11)),
            order("2", order_date=D(2025, 7, 10), actual=D(2025, 7, 10), promised=D(2025, 7, 11)),
            order("3", order_date=D(2025, 7, 11), actual=None), order("4", order_date=D(2025, 7, 13), actual=D(2025, 7, 14), destination="Agra")]
    load = {(r.destination_region, r.day.day): (r.open_orders, r.delivered_orders, r.late_orders) for r in corridors.hub_daily_load(frame(spark, rows)).collect()}
    assert load == {("Pune", 10): (1, 1, 0), ("Pune", 11): (2, 0, 0), ("Pune", 12): (1, 1, 1), ("Pune", 13): (1, 0, 0), ("Pune", 14): (1, 0, 0),
                    ("Agra", 10): (0, 0, 0), ("Agra", 11): (0, 0, 0), ("Agra", 12): (0, 0, 0), ("Agra", 13): (1, 0, 0), ("Agra", 14): (0, 1, 0)}


def test_hub_load_obeys_its_balance(spark, sf0001):
    orders = movements(spark, sf0001)
    load = corridors.hub_daily_load(orders).toPandas().sort_values(["destination_region", "day"])
    placed = orders.groupBy("destination_region", "order_date").count().toPandas().set_index(["destination_region", "order_date"])["count"]
    assert load.delivered_orders.sum() == orders.where("actual_delivery_date is not null").count()
    assert not load.duplicated(["destination_region", "day"]).any()
    for hub, days in load.groupby("destination_region"):
        new = np.array([placed.get((hub, day), 0) for day in days.day])
        assert (np.diff(days.open_orders, prepend=0) == new - days.delivered_orders).all()


def dense_causes(orders):
    """The same split from a dense least-squares solve over single orders."""
    keys = [(c, v) for c in corridors.CAUSES for v in orders[c].drop_duplicates()]
    design = np.column_stack([(orders[c].isna() if v is None else orders[c] == v).to_numpy(float) for c, v in keys])
    delay = orders.delay.to_numpy(float)
    centred = design - design.mean(0)
    effects = np.linalg.solve(centred.T @ centred + np.eye(len(keys)), centred.T @ (delay - delay.mean()))
    for cause, part in corridors.CAUSES.items():
        orders[part] = sum(centred[:, k] * effects[k] for k, (c, _) in enumerate(keys) if c == cause)
    means = orders.groupby(["origin_region", "destination_region"])[["delay", *corridors.CAUSES.values()]].mean()
    means["lane_days"] = means.delay - delay.mean() - means[list(corridors.CAUSES.values())].sum(axis=1)
    return means


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_delay_causes_equal_a_dense_solve(spark, data_root, dataset):
    orders = movements(spark, f"{data_root}/{dataset}")
    expected = dense_causes(orders.where("actual_delivery_date is not null").selectExpr(*corridors.CAUSES, "datediff(actual_delivery_date, promised_delivery_date) AS delay").toPandas())
    found = corridors.delay_causes(orders).toPandas().set_index(["origin_region", "destination_region"])
    assert len(found) == len(expected)
    for part in (*corridors.CAUSES.values(), "lane_days"):
        assert (found[part] - expected[part]).abs().max() < 1e-6


def test_delay_causes_without_deliveries_or_differences(spark):
    assert corridors.delay_causes(frame(spark, [order("1", actual=None)])).count() == 0
    (row,) = corridors.delay_causes(frame(spark, [order("1", actual=D(2025, 7, 17)), order("2", carrier=None, actual=D(2025, 7, 17))])).collect()
    assert row.avg_delay_days == 2.0 and row.carrier_days == row.lane_days == 0.0


def _month(month, on_time, total, carrier="A"):
    """Orders of one month, the first ``on_time`` of them on time."""
    return [order(f"{carrier}{month}-{k}", carrier=carrier, order_date=D(2025, month, 1), promised=D(2025, month, 5), actual=D(2025, month, 5 if k < on_time else 9))
            for k in range(total)]


def test_recovery_spans_months_without_deliveries(spark):
    # a spell over January and March (nothing in February), back at exactly 80% in May; a second spell without end
    rows = _month(1, 0, 2) + _month(3, 3, 4) + _month(5, 4, 5) + _month(6, 1, 2) + _month(8, 0, 1) + _month(2, 0, 1, None) + _month(3, 1, 1, None) + _month(1, 1, 1, "B")
    spells = {(r.carrier, r.warning_month, r.recovery_month, r.months_to_recover) for r in corridors.recovery_times(frame(spark, rows)).collect()}
    assert spells == {("A", "2025-01", "2025-05", 4), ("A", "2025-06", None, None), (None, "2025-02", "2025-03", 1)}


def _lane(destination, carrier, on_time, total):
    return [order(f"{destination}{carrier}{k}", carrier=carrier, destination=destination, actual=D(2025, 7, 15 if k < on_time else 20)) for k in range(total)]


def test_reallocation_shares_volume_between_the_best_two(spark):
    rows = (_lane("X", "bad", 1, 4) + _lane("X", "d", 5, 5) + _lane("X", "b", 4, 5) + _lane("X", "c", 5, 5) + _lane("X", None, 0, 1)  # b, c, d: ties below
            + _lane("Y", "bad", 0, 2) + _lane("Y", "b", 1, 1)  # one receiver
            + _lane("Z", "bad", 1, 2) + _lane("Z", None, 1, 1))  # none
    plan = {(r.destination_region, r.to_carrier): r for r in whatif.reallocation_plan(frame(spark, rows)).collect()}
    assert set(plan) == {("X", "c"), ("X", "d"), ("Y", "b"), ("Z", None)}
    assert {r.from_carrier for r in plan.values()} == {"bad"}
    assert plan["X", "c"].moved_orders == plan["X", "d"].moved_orders == 1.0 and plan["Y", "b"].moved_orders == 1.0
    assert plan["X", "c"].lane_rate_before == pytest.approx(75.0)
    assert plan["X", "c"].lane_rate_after == pytest.approx((15 - 2 * 0.25 + 2 * 1.0) / 20 * 100)
    assert plan["Y", "b"].lane_rate_after == pytest.approx((1 + 5 / 6) / 3 * 100)
    assert plan["Z", None].moved_orders == 0.0 and plan["Z", None].lane_rate_after == plan["Z", None].lane_rate_before


def test_savings_count_only_cheaper_switches(spark):
    lanes = spark.createDataFrame([("Pune", "Mumbai", 100)], "origin string, destination string, km int")
    modes = spark.createDataFrame([("Standard", 5, 1.0, 0.01, None, None, None)], "shipping_mode string, sla_days int, base_rate double, weight_rate double, surcharge double, value_floor_pct double, value_cap_pct double")
    rows = [order("1", mode="Same Day", cost=500.0), order("2", mode="Same Day", cost=150.0), order("3", mode="Same Day", cost=100.0),
            order("4", mode="Same Day", cost=900.0, weight=None), order("5", mode="Standard", cost=900.0), order("6", mode="Same Day", segment=None, cost=101.0)]
    found = {r.customer_segment: tuple(r)[1:] for r in whatif.slower_mode_savings(frame(spark, rows), lanes, modes).collect()}
    assert found == {"Retail": (3, 1, 500.0, 200.0, 300.0), None: (1, 0, 0.0, 0.0, 0.0)}


def test_a_planted_combination_has_the_highest_lift(spark):
    def orders(name, carrier, mode, late, total, segment="Retail"):
        return [order(f"{name}{k}", carrier=carrier, mode=mode, segment=segment, actual=D(2025, 7, 20 if k < late else 15)) for k in range(total)]

    rows = orders("a", "A", "Express", 30, 30) + orders("b", "A", "Standard", 2, 60) + orders("c", "B", "Express", 1, 60) + orders("d", None, "Standard", 25, 50, None)
    found = {(r.carrier, r.shipping_mode): r for r in corridors.late_patterns(frame(spark, rows)).where("origin_region is null and destination_region is null and customer_segment is null").collect()}
    assert set(found) == {("A", "Express"), ("A", None), (None, "Express"), (None, "Standard")}
    top = max(found.values(), key=lambda r: r.lift)
    assert (top.carrier, top.shipping_mode, top.delivered_orders, top.late_orders) == ("A", "Express", 30, 30)
    assert top.lift == pytest.approx(200 / 58) and found[None, "Standard"].delivered_orders == 110
