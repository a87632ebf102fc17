"""Reports from the table of additive figures agree with those made from the orders, row for row and in order."""

import pytest

from shipstats.functions.smalltables import materialize_small
from shipstats.operators import cube, metrics
from shipstats.plans import report_sql
from shipstats.plans.context import clean
from shipstats.schema import LANE
from tests.fixtures import frame, order


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reports_from_the_cube_equal_reports_from_orders(spark, data_root, dataset):
    table = clean(spark, f"{data_root}/{dataset}")
    from_orders = {
        "otd_by_carrier": metrics.on_time_rate(table, "carrier"),
        "otd_by_mode": metrics.on_time_rate(table, "shipping_mode"),
        "route_delay": metrics.average_delay(table, LANE),
        "cost_ratio_by_carrier": metrics.cost_profile(table, "carrier"),
        "monthly_trend": metrics.monthly_trend(table),
        "worst_routes": metrics.worst_routes(table, 5),
        "rolling_carrier_delay": metrics.rolling_delay(table, "carrier", 3),
        "cost_ratio_by_segment": metrics.cost_profile(table, "customer_segment", with_value=True, with_count=True),
    }
    from_cube = report_sql.run_reports(materialize_small(cube.kpi_cube(table)))
    assert set(from_cube) == set(from_orders)
    for name in from_orders:
        a, b = from_orders[name], from_cube[name]
        assert a.columns == b.columns, name
        assert [f.dataType for f in a.schema] == [f.dataType for f in b.schema], name
        assert a.collect() == b.collect(), name


def test_levels_add_up_and_keep_null_apart_from_all(spark):
    rows = [order("1", carrier=None, cost=1.5), order("2", carrier=None, cost=None, value=0.0), order("3", actual=None, cost=0.25, segment=None)]
    figures = [c for c in cube.kpi_cube(frame(spark, rows)).columns if c not in ("level", *cube.KEYS)]
    found = cube.kpi_cube(frame(spark, rows)).collect()
    total = next(r for r in found if r.level == "total")
    assert (total.total_orders, total.delivered_orders, total.cost_sum, total.cost_orders, total.cost_pct_orders) == (3, 2, 1.75, 2, 2)
    for level in cube.LEVELS:
        for figure in figures:
            assert sum(r[figure] for r in found if r.level == level) == pytest.approx(total[figure]), (level, figure)
    assert {r.carrier: r.total_orders for r in found if r.level == "carrier"} == {None: 2, "A": 1}


def test_no_orders_leave_the_total_row(spark):
    (row,) = cube.kpi_cube(frame(spark, [])).collect()
    assert row.level == "total" and row.total_orders == 0 and row.cost_sum == 0.0
