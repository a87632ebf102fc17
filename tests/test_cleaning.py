import pytest
from pyspark.sql import functions as F

from shipstats.functions.medians import exact_medians
from shipstats.operators import cleaning
from shipstats.operators.cleaning import CleaningRun
from shipstats.schema import RAW_SCHEMA
from tests.fixtures import T0, cleaning_rows, frame, order

import datetime as dt


def by_id(df):
    return {r["order_id"]: r for r in df.collect()}


@pytest.mark.parametrize("staged", [False, True])
def test_cleaning_rules_on_hand_computed_rows(spark, staged):
    run = CleaningRun(frame(spark, cleaning_rows()), stage_input=staged)
    out = by_id(run.table)
    assert sorted(out, key=int) == [str(i) for i in range(1, 13) if i != 5]
    assert out["2"]["freight_cost"] == 300.0
    assert out["3"]["actual_delivery_date"] is None
    assert out["3"]["weight_kg"] == 50000.0
    assert out["3"]["freight_cost"] == 200.0
    assert out["4"]["weight_kg"] == 400.0
    assert out["4"]["freight_cost"] == 200.0
    assert out["6"]["customer_segment"] == "Pharma"
    assert out["6"]["freight_cost"] == 1000000.0
    assert out["7"]["freight_cost"] == 300.0
    assert out["8"]["customer_segment"] == "Pharma"
    assert out["8"]["weight_kg"] is None
    assert out["8"]["freight_cost"] == 300.0
    assert out["9"]["freight_cost"] == 250.0
    assert out["10"]["freight_cost"] == 5000000.0
    assert out["11"]["freight_cost"] == 200.0
    assert out["12"]["freight_cost"] == 200.0
    audit = {r["rule"]: r["row_count"] for r in run.audit().collect()}
    assert audit == {
        "rows_in": 12, "chronology_violation": 1, "null_segment": 5, "weight_outlier": 1, "negative_cost": 2,
        "extreme_cost": 5, "null_cost": 3, "rows_out": 11,
    }


def test_single_rule_operators_match_the_shared_run(spark):
    df = frame(spark, cleaning_rows())
    step = cleaning.drop_out_of_order(cleaning.current_orders(df))
    step = cleaning.impute_mode(step, "customer_segment")
    step = cleaning.replace_outliers(step, "weight_kg", 50_000)
    step = cleaning.fix_sign(step, "freight_cost")
    step = cleaning.replace_outliers(step, "freight_cost", 1_000_000, by=["shipping_mode", "carrier"])
    step = cleaning.impute_median(step, "freight_cost", ["shipping_mode", "carrier"])
    shared = CleaningRun(df, stage_input=False).through(6)
    assert sorted(step.collect()) == sorted(shared.collect())


def test_latest_version_wins_and_copies_collapse(spark):
    rows = [
        order("X", actual=None, cost=10.0, ingested=T0),
        order("X", actual=dt.date(2025, 7, 14), cost=20.0, ingested=T0 + dt.timedelta(days=2)),
        order("X", actual=dt.date(2025, 7, 14), cost=20.0, ingested=T0 + dt.timedelta(days=2)),
        order("Y", cost=5.0, ingested=T0 + dt.timedelta(days=9)),
        order("Y", cost=7.0, ingested=T0 + dt.timedelta(days=1)),
    ]
    cur = by_id(cleaning.current_orders(frame(spark, rows)))
    assert cur["X"]["freight_cost"] == 20.0 and cur["X"]["actual_delivery_date"] == dt.date(2025, 7, 14)
    assert cur["Y"]["freight_cost"] == 5.0


def test_mode_tie_takes_lowest_text_and_all_null_stays_null(spark):
    rows = [order("1", segment="b"), order("2", segment="a"), order("3", segment=None)]
    out = by_id(cleaning.impute_mode(frame(spark, rows), "customer_segment"))
    assert out["3"]["customer_segment"] == "a"
    rows = [order("1", segment=None)]
    out = by_id(cleaning.impute_mode(frame(spark, rows), "customer_segment"))
    assert out["1"]["customer_segment"] is None


def test_no_donor_weights_become_null(spark):
    rows = [order("1", weight=60000.0), order("2", weight=None)]
    out = by_id(cleaning.replace_outliers(frame(spark, rows), "weight_kg", 50_000))
    assert out["1"]["weight_kg"] is None and out["2"]["weight_kg"] is None


def test_repair_by_segment_treats_null_segment_as_group(spark):
    rows = [
        order("1", segment=None, weight=10.0), order("2", segment=None, weight=70000.0),
        order("3", segment="Retail", weight=30.0), order("4", segment="Retail", weight=50.0),
        order("5", segment="Pharma", weight=90000.0),
    ]
    out = by_id(cleaning.replace_outliers(frame(spark, rows), "weight_kg", 50_000, by=["customer_segment"],
                                          null_key_is_group=True))
    assert out["2"]["weight_kg"] == 10.0
    assert out["5"]["weight_kg"] == 30.0


def test_only_frequent_orders_are_sorted_before_the_shuffle(spark):
    ids = F.when(F.col("id") % 2 == 0, F.lit("often")).when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id").cast("string"))
    rows = spark.range(0, 40_000, 1, 4).select(ids.alias("order_id"), F.timestamp_seconds(F.col("id")).alias("ingested_at"))
    latest = cleaning.latest_versions(rows)
    got = {r[0]: r[1].timestamp() for r in latest.collect()}
    assert len(got) == latest.count() == 19_804
    assert got["often"] == 39_998 and got[None] == 39_895 and got["1"] == 1
    planned = cleaning.latest_versions(rows)._jdf.queryExecution().executedPlan().toString()
    below = planned.split("Union")[1].split("\n")
    sorts = [line.split("Sort [")[0] for line in below if "Sort [" in line]
    # Only the first branch of the union, drawn with a colon, may sort.
    assert sorts and all(":" in indent for indent in sorts)


def test_parts_of_the_current_orders_do_not_grow_with_the_feed(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_A_PART", 1_000)
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields[1:-1]]
    order_id, arrival = (F.col("id") % 30_000).cast("string"), F.timestamp_seconds(F.col("id"))
    raw = spark.range(40_000).select(order_id.alias("order_id"), *columns, arrival.alias("ingested_at"))
    current = cleaning.current_orders(raw)
    parts = current.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.min("ingested_at").alias("first")).collect()
    assert sum(p["n"] for p in parts) == 30_000
    assert max(p["n"] for p in parts) < 1_500
    assert min(p["first"] for p in parts).timestamp() == 10_000


def test_validation_rules_and_duplicate_profile(spark):
    rows = [
        order("1", actual=dt.date(2025, 7, 1), cost=-5.0, segment=None),
        order("1", actual=dt.date(2025, 7, 1), cost=-5.0, segment=None),
        order("2", mode=None, cost=None, weight=60000.0),
        order("2", mode=None, cost=3.0, weight=60000.0, ingested=T0 + dt.timedelta(hours=1)),
        order("3", segment=" retail", cost=2000000.0),
    ]
    v = {(r["order_id"], r["rule"]) for r in cleaning.validation_violations(frame(spark, rows)).collect()}
    assert v == {
        ("1", "delivered_before_order"), ("1", "negative_cost"), ("1", "null_segment"),
        ("2", "null_mode_or_carrier"), ("2", "null_cost"), ("2", "weight_outlier"), ("3", "extreme_cost"),
    }
    dup = by_id(cleaning.duplicate_order_versions(frame(spark, rows)))
    assert set(dup) == {"1", "2"}
    assert dup["1"]["row_count"] == 2 and dup["1"]["version_count"] == 1 and not dup["1"]["cost_changed"]
    assert dup["2"]["cost_changed"] and not dup["2"]["actual_changed"]


def test_null_profile_counts_nan_as_null(spark):
    rows = [order("1", cost=float("nan")), order("2", cost=None), order("3")]
    prof = {r["column_name"]: (r["null_count"], r["row_count"]) for r in
            cleaning.null_profile(frame(spark, rows), "raw").collect()}
    assert prof["freight_cost"] == (2, 3)
    assert prof["order_id"] == (0, 3)


def test_exact_medians_agree_with_sorting(spark):
    import random

    rnd = random.Random(5)
    groups = {
        "one": [3.5], "two": [1.0, 2.0], "even": [float(v) for v in range(10)],
        "tied": [7.0] * 60 + [1.0] * 20, "half and half": [0.0] * 30 + [1e9] * 30,
        "skewed": [10 ** rnd.uniform(-3, 8) for _ in range(999)],
        "wide": [-1.7e308, 1.7e308, 5.0, 6.0], "endless": [float("-inf"), 2.0, 4.0, float("inf")],
        None: [rnd.random() for _ in range(400)],
    }
    data = [(g, v) for g, values in groups.items() for v in values] + [("empty", None), ("empty", float("nan"))]
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    for buckets in (2, 1024):
        got = {r["g"]: (r["value_count"], r["median"]) for r in exact_medians(df, "v", ["g"], buckets).collect()}
        chosen = {g: sorted(v) for g, v in groups.items()}
        assert got == {g: (len(v), (v[(len(v) - 1) // 2] + v[len(v) // 2]) / 2) for g, v in chosen.items()}
        df = df.filter(F.col("g").isNull() | (F.col("g") != "skewed"))
        groups.pop("skewed", None)
    assert exact_medians(df.filter(F.lit(False)), "v").count() == 0


def test_large_statistics_are_joined_by_a_shuffle_with_the_same_result(spark):
    rows = cleaning_rows()
    expected = sorted(CleaningRun(frame(spark, rows)).table.collect(), key=lambda r: int(r[0]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        table = CleaningRun(frame(spark, rows)).table
        assert "SortMergeJoin" in table._jdf.queryExecution().executedPlan().toString()
        assert sorted(table.collect(), key=lambda r: int(r[0])) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_approximate_cleaning_repairs_the_same_rows(spark, sf001):
    from shipstats.sources.tables import orders_in

    raw = orders_in(spark, sf001)
    exact = CleaningRun(raw).table
    approx = CleaningRun(raw, approximate=True).table
    assert exact.count() == approx.count()
    joined = exact.alias("e").join(approx.alias("a"), "order_id")
    assert joined.filter(F.col("e.weight_kg").isNull() != F.col("a.weight_kg").isNull()).count() == 0
    assert joined.filter(F.col("a.weight_kg") > 50000).count() == 0
    assert joined.filter(F.col("e.customer_segment") != F.col("a.customer_segment")).count() == 0
