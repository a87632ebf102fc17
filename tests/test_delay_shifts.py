"""Delay summaries, shifts of a lane's delay and arrival forecasts."""

import datetime as dt
import itertools
import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipstats.operators import approx, forecast, shifts
from shipstats.operators.perturb import add_monthly_drift
from shipstats.plans.context import movements
from tests.fixtures import D, frame, order


def _placed(name, day, delay, **columns):
    placed = D(2025, 1, 1) + dt.timedelta(days=day)
    return order(name, order_date=placed, promised=placed + dt.timedelta(days=5), actual=placed + dt.timedelta(days=5 + delay), **columns)


# ---------------------------------------------------------------- summaries


@pytest.mark.parametrize("dataset,size", [("sf0.01", approx.SUMMARY_SIZE), ("sf0.01", 400), ("odd", approx.SUMMARY_SIZE)])
def test_merged_summaries_give_quantiles_within_one_percent_of_ranks(spark, data_root, dataset, size):
    orders = movements(spark, f"{data_root}/{dataset}")
    lane = ["origin_region", "destination_region"]
    found = approx.period_delay_quantiles(approx.daily_delay_summaries(orders, size), size).toPandas()
    exact = orders.where("actual_delivery_date is not null").selectExpr(
        *lane, "datediff(actual_delivery_date, promised_delivery_date) AS delay",
        "explode(array(date_format(order_date, 'yyyy-MM'), concat(year(order_date), '-Q', quarter(order_date)), 'all')) AS period").toPandas()
    groups = {k: np.sort(g.delay.to_numpy()) for k, g in exact.groupby([*lane, "period"])}
    assert len(found) == len(groups)
    for r in found.itertuples():
        delays = groups[r.origin_region, r.destination_region, r.period]
        n = len(delays)
        assert r.delivered_orders == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = np.searchsorted(delays, value, "left") + 1, np.searchsorted(delays, value, "right")
            rank, error = math.ceil(round(q * n, 6)), math.ceil(0.01 * n)
            assert first <= last and first <= rank + error and last >= rank - error


# ---------------------------------------------------------------- shifts


def best_split(values, penalty):
    """Cuts of the best of all possible splits of ``values``, a list of days with the delays of each."""
    def total(cuts):
        cost = Fraction(penalty) * len(cuts)
        for a, b in itertools.pairwise([0, *cuts, len(values)]):
            run = [v for day in values[a:b] for v in day]
            mean = Fraction(sum(run), len(run))
            cost += sum((v - mean) ** 2 for v in run)
        return cost, len(cuts), cuts

    return min(total(list(c)) for k in range(len(values)) for c in itertools.combinations(range(1, len(values)), k))[2]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(-3, 6), min_size=1, max_size=3), min_size=1, max_size=8), st.sampled_from([0, 0.5, 1, 2, 8]))
def test_split_is_the_best_of_all(values, penalty):
    counts, sums = np.array([len(v) for v in values]), np.array([sum(v) for v in values])
    assert shifts.split_into_runs(counts, sums, penalty, slack=1e-9) == best_split(values, penalty)


def test_shifts_are_found_where_they_happened(spark):
    # Agra: 2 days late from day 30 on; Delhi: always 3 days late; Surat: one order
    rows = [_placed(f"a{d}-{k}", d, (2 if d >= 30 else 0) + k, destination="Agra") for d in range(60) for k in (0, 1)]
    rows += [_placed(f"d{d}", d, 3, destination="Delhi") for d in range(60)] + [_placed("s", 3, 9, destination="Surat")]
    rows += [order("t", actual=None, destination="Surat")]
    (change,) = shifts.delay_change_points(frame(spark, rows)).collect()
    assert tuple(change) == ("Mumbai", "Agra", D(2025, 1, 31), 60, 0.5, 60, 2.5)


def test_lanes_of_constant_delay_have_no_shift(spark):
    rows = [_placed(f"{to}{d}", d, late, destination=to) for to, late in (("Agra", 7), ("Delhi", -2)) for d in range(9)]
    assert shifts.delay_change_points(frame(spark, rows)).count() == 0
    assert shifts.delay_change_points(frame(spark, [order("1", actual=None)])).count() == 0


def test_a_planted_drift_is_found_on_its_lane_only(spark, data_root):
    orders = movements(spark, f"{data_root}/sf0.01")
    busiest = orders.groupBy("origin_region", "destination_region").count().orderBy("count", ascending=False).first()
    lane = (orders.origin_region == busiest[0]) & (orders.destination_region == busiest[1])

    def found(df):
        return {(r.origin_region, r.destination_region): r for r in shifts.delay_change_points(df).collect()}

    before, after = found(orders), found(add_monthly_drift(orders, lane, slope=3.0))
    assert tuple(busiest[:2]) not in before
    assert set(after) - set(before) == {tuple(busiest[:2])}
    assert after[tuple(busiest[:2])].mean_after > after[tuple(busiest[:2])].mean_before


# ---------------------------------------------------------------- forecasts


def test_forecast_follows_the_days_that_others_took(spark):
    def sent(name, days_ago, took, promised=5, **columns):
        placed = D(2025, 7, 20) - dt.timedelta(days=days_ago)
        arrives = None if took is None else placed + dt.timedelta(days=took)
        return order(name, order_date=placed, promised=placed + dt.timedelta(days=promised), actual=arrives, **columns)

    # arrivals of A after 2, 4, 4 and 8 days; one order is under way since 3 days, one since today
    rows = [sent("1", 15, 2), sent("2", 15, 4), sent("3", 15, 4), sent("4", 15, 8), sent("new", 0, None), sent("old", 3, None, promised=3),
            sent("due", 3, 6, promised=4), sent("alone", 2, None, carrier=None)]
    found = {r.order_id: tuple(r)[3:] for r in forecast.arrival_forecast(frame(spark, rows)).collect()}
    # of 6 orders that reached day 2 one arrived then, of 3 that reached day 4 two did, the last one on day 8
    assert found["new"] == (D(2025, 7, 25), 0, D(2025, 7, 24), pytest.approx(1 - 5 / 6 / 3))
    assert found["old"] == (D(2025, 7, 20), 3, D(2025, 7, 21), 0.0)
    assert found["due"] == (D(2025, 7, 21), 3, D(2025, 7, 21), pytest.approx(2 / 3))  # delivered later than the day of the forecast
    assert found["alone"] == (D(2025, 7, 23), 2, None, 0.0)
    assert len(found) == 4
    assert forecast.arrival_forecast(frame(spark, rows), D(2025, 7, 6)).count() == 4
