import math

from pyspark.sql import functions as F

from shipstats.operators import perturb, sampling
from shipstats.operators.sampling import exact_sample
from tests.fixtures import D, frame, order


def ids(spark, n):
    return spark.range(n).select(F.format_string("SHP-%011d", "id").alias("order_id"), F.col("id").alias("x"))


def test_exact_sample_size_and_partition_independence(spark):
    df = ids(spark, 5000)
    a = {r[0] for r in exact_sample(df, "order_id", 300, seed=3).collect()}
    b = {r[0] for r in exact_sample(df.repartition(7), "order_id", 300, seed=3).collect()}
    assert len(a) == 300 and a == b
    assert len({r[0] for r in exact_sample(df, "order_id", 300, seed=4).collect()} & a) < 100
    assert exact_sample(df, "order_id", 9000).count() == 5000


def test_sample_is_the_rows_with_the_lowest_hashes(spark):
    df = ids(spark, 4000)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(9), F.lit("sample"), F.col("order_id")), 1)
    lowest = {r[0] for r in df.orderBy(order, "order_id").limit(1500).collect()}
    assert {r[0] for r in exact_sample(df.repartition(5), "order_id", 1500, seed=9).collect()} == lowest


def test_weighted_assignment_bounds_and_exclude(spark):
    df = ids(spark, 20000).withColumn("mode", F.when(F.col("x") % 2 == 0, "Standard").otherwise("Express"))
    weights = perturb.DEFAULT_MODE_WEIGHTS
    out = perturb.assign_weighted(df, "order_id", "label", weights, seed=1)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    n = 20000
    for lab, p in weights:
        assert abs(counts[lab] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    again = perturb.assign_weighted(df.repartition(3), "order_id", "label", weights, seed=1)
    assert sorted(out.select("order_id", "label").collect()) == sorted(again.select("order_id", "label").collect())
    ex = perturb.assign_weighted(df, "order_id", "label", weights, seed=1, exclude="mode")
    assert ex.filter(F.col("label") == F.col("mode")).count() == 0
    expected = {lab: 0.0 for lab, _ in weights}
    for own, share in [("Standard", 0.5), ("Express", 0.5)]:
        rest = sum(w for lab, w in weights if lab != own)
        for lab, w in weights:
            if lab != own:
                expected[lab] += n * share * w / rest
    got = {r["label"]: r["count"] for r in ex.groupBy("label").count().collect()}
    for lab, e in expected.items():
        p = e / n
        assert abs(got.get(lab, 0) - e) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_jitter_is_gaussian_with_sigma(spark):
    df = ids(spark, 20000).withColumn("freight_cost", F.lit(100.0))
    out = perturb.jitter(df, "order_id", "freight_cost", sigma=0.05, seed=2)
    e = out.select((F.col("freight_cost") / 100.0 - 1).alias("e")).agg(F.avg("e"), F.stddev("e")).collect()[0]
    assert abs(e[0]) <= 4 * 0.05 / math.sqrt(20000)
    assert abs(e[1] - 0.05) <= 0.05 * 0.05


def test_drift_follows_truncated_slope(spark):
    rows = [order(str(m), order_date=D(2024 + (9 + m) // 12, (9 + m) % 12 + 1, 5),
                  promised=D(2024 + (9 + m) // 12, (9 + m) % 12 + 1, 5),
                  actual=D(2024 + (9 + m) // 12, (9 + m) % 12 + 1, 5)) for m in range(12)]
    rows.append(order("other", origin="Elsewhere"))
    df = frame(spark, rows).drop("ingested_at")
    lane = (F.col("origin_region") == "Mumbai") & (F.col("destination_region") == "Pune")
    out = {r["order_id"]: r for r in perturb.add_monthly_drift(df, lane, 0.7, "2024-10").collect()}
    shifts = [(out[str(m)]["actual_delivery_date"] - out[str(m)]["promised_delivery_date"]).days for m in range(12)]
    assert shifts == [0, 0, 1, 2, 2, 3, 4, 4, 5, 6, 7, 7]
    assert out["other"]["actual_delivery_date"] == D(2025, 7, 15)


def test_override_keeps_in_transit_rows(spark):
    rows = [order("1"), order("2", actual=None), order("3", carrier="B")]
    df = frame(spark, rows).drop("ingested_at")
    out = {r["order_id"]: r["actual_delivery_date"] for r in
           perturb.override_delay(df, F.col("carrier") == "A", -2).collect()}
    assert out == {"1": D(2025, 7, 13), "2": None, "3": D(2025, 7, 15)}


def test_defect_rates_are_within_bounds(spark):
    n = 200_000
    df = (ids(spark, n).withColumns({
        "order_date": F.lit(D(2025, 1, 1)), "promised_delivery_date": F.lit(D(2025, 1, 3)),
        "actual_delivery_date": F.lit(D(2025, 1, 3)), "freight_cost": F.lit(50.0),
        "customer_segment": F.lit("Retail"), "weight_kg": F.lit(10.0),
    }))
    out = perturb.inject_defects(df, "order_id", seed=11).cache()
    checks = {
        "customer_segment": (out.filter(F.col("customer_segment").isNull()).count(), 0.005),
        "weight": (out.filter(F.col("weight_kg") >= 2_000_000).count(), 0.001),
    }
    for _, (got, p) in checks.items():
        assert abs(got - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    early = out.filter(F.col("actual_delivery_date") < F.col("order_date")).collect()
    assert all(15 <= (r["order_date"] - r["actual_delivery_date"]).days <= 44 for r in early)
    again = perturb.inject_defects(df.repartition(4), "order_id", seed=11)
    assert out.exceptAll(again).count() == 0
