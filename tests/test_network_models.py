import itertools
import random

import pytest
from pyspark.sql import functions as F

from shipstats.operators import models, network
from shipstats.plans import jobs
from tests.fixtures import D, frame, order


def floyd(lanes):
    nodes = sorted({x for o, d, _ in lanes for x in (o, d)})
    inf = float("inf")
    dist = {(a, b): inf for a in nodes for b in nodes}
    listed = {(o, d): km for o, d, km in lanes}
    for (o, d), km in listed.items():
        dist[(o, d)] = min(dist[(o, d)], km)
        if (d, o) not in listed:
            dist[(d, o)] = min(dist[(d, o)], km)
    for k, i, j in itertools.product(nodes, nodes, nodes):
        if dist[(i, k)] + dist[(k, j)] < dist[(i, j)]:
            dist[(i, j)] = dist[(i, k)] + dist[(k, j)]
    return {(a, b): v for (a, b), v in dist.items() if a != b and v < inf}


def test_shortest_paths_match_floyd_warshall(spark):
    rnd = random.Random(3)
    cities = [f"C{i}" for i in range(9)] + ["Ōkanagar"]
    lanes = []
    for a, b in itertools.combinations(cities[:8], 2):
        if rnd.random() < 0.35:
            lanes.append((a, b, rnd.randint(10, 500)))
    lanes.append(("C0", "C1", 1000))
    lanes.append(("C1", "C0", 1200))
    lanes.append(("C9", "Ōkanagar", 30))
    lanes = list({(o, d): (o, d, k) for o, d, k in lanes}.values())
    df = spark.createDataFrame(lanes, "origin string, destination string, km int")
    got = {(r["origin"], r["destination"]): r for r in network.shortest_paths(df).collect()}
    want = floyd(lanes)
    assert {k: r["shortest_km"] for k, r in got.items()} == want
    listed = {(o, d): km for o, d, km in lanes}
    for (a, b), r in got.items():
        assert r["direct_km"] == listed.get((a, b), listed.get((b, a), 1000))
        assert r["shortest_km"] <= r["direct_km"] or (a, b) not in listed and (b, a) not in listed


def test_rate_card_fit_recovers_rates(spark):
    lanes = spark.createDataFrame([("A", "B", 100), ("A", "C", 350), ("B", "C", 800)], "origin string, destination string, km int")
    modes = spark.createDataFrame(
        [("Standard", 4, 1.4, 0.0022, None, None, None), ("Same Day", 0, 42.0, 7.5, 7500.0, 20.0, 80.0)],
        "shipping_mode string, sla_days int, base_rate double, weight_rate double, surcharge double, "
        "value_floor_pct double, value_cap_pct double",
    )
    rows = []
    for i, (o, d, km) in enumerate([("A", "B", 100), ("C", "A", 350), ("B", "C", 800)] * 5):
        w = 100.0 + 37 * i
        rows.append(order(str(i), origin=o, destination=d, weight=w, cost=km * (1.5 + w * 0.002)))
    rows.append(order("same", origin="A", destination="A", cost=999.0))
    fit = models.rate_card_fit(frame(spark, rows).drop("ingested_at"), lanes, modes).collect()
    assert len(fit) == 1 and fit[0]["train_rows"] == 15
    assert fit[0]["base_rate_fit"] == pytest.approx(1.5, rel=1e-9)
    assert fit[0]["weight_rate_fit"] == pytest.approx(0.002, rel=1e-9)
    one = models.rate_card_fit(frame(spark, rows[:1]).drop("ingested_at"), lanes, modes).collect()[0]
    assert one["base_rate_fit"] is None


def _auc(pdf):
    import numpy as np

    pos = pdf[pdf.late == 1].risk.values
    neg = pdf[pdf.late == 0].risk.values
    ranks = np.argsort(np.argsort(np.concatenate([pos, neg]))) + 1
    return (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_risk_model_finds_a_planted_carrier_lane_signal(spark):
    import random

    rnd = random.Random(8)
    rows = []
    for i in range(3000):
        carrier = rnd.choice(["A", "B", "C"])
        dest = rnd.choice(["Pune", "Goa"])
        p_late = 0.8 if (carrier == "B" and dest == "Goa") else 0.1
        late = rnd.random() < p_late
        rows.append(order(f"o{i}", carrier=carrier, destination=dest, actual=D(2025, 7, 18 if late else 14)))
    scores = models.late_risk_scores(frame(spark, rows).drop("ingested_at"))
    assert _auc(scores.filter(F.col("split") == "test").toPandas()) > 0.75


def test_risk_model_is_no_worse_than_the_base_rate_on_real_orders(spark, sf001):
    import numpy as np

    scores = jobs.late_delivery_risk_model(spark, sf001)
    pdf = scores.filter(F.col("split") != "open").toPandas()
    base = pdf[pdf.split == "train"].late.mean()
    test = pdf[pdf.split == "test"]
    p = test.risk.clip(1e-9, 1 - 1e-9)
    model_loss = -(test.late * np.log(p) + (1 - test.late) * np.log(1 - p)).mean()
    base_loss = -(test.late * np.log(base) + (1 - test.late) * np.log(1 - base)).mean()
    assert model_loss <= base_loss * 1.01
    assert scores.filter(F.col("split") == "open").filter(F.col("late").isNotNull()).count() == 0


def test_reroute_lists_hubs_with_both_legs(spark):
    lanes = spark.createDataFrame([("A", "B", 100), ("A", "H", 40), ("H", "B", 70)], "origin string, destination string, km int")
    rows = [
        order("1", origin="A", destination="B", actual=D(2025, 7, 19)),
        order("2", origin="A", destination="H", actual=D(2025, 7, 15)),
        order("3", origin="H", destination="B", actual=D(2025, 7, 14)),
        order("4", origin="A", destination="Z", actual=D(2025, 7, 14)),
    ]
    out = network.reroute_via_hub(frame(spark, rows).drop("ingested_at"), lanes, "A", "B").collect()
    assert [(r["hub"], r["via_km"], r["extra_km"], r["via_avg_delay_days"], r["direct_avg_delay_days"]) for r in out] == [
        ("H", 110, 10, -1.0, 4.0)
    ]
