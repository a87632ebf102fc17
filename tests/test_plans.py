"""Physical plan shape: work stays in the JVM, dimensions are broadcast, scans are pruned."""

from shipstats.operators import cleaning, enrich, metrics
from shipstats.plans.context import clean
from shipstats.sources.tables import lanes_in, orders_in


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_and_prune_columns(spark, sf001):
    df = metrics.on_time_rate(clean(spark, sf001), "carrier")
    text = plan(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "carrier" in schema and "freight_cost" not in schema and "weight_kg" not in schema


def test_clean_orders_run_in_the_jvm(spark, sf0001):
    assert "Python" not in clean(spark, sf0001)._jdf.queryExecution().toString()


def test_a_report_without_repaired_columns_computes_no_statistics(spark, sf0001):
    from shipstats.operators.cleaning import CleaningRun

    run = CleaningRun(orders_in(spark, sf0001))
    metrics.on_time_rate(run.movements, "carrier").collect()
    assert not {"medians", "segment_mode", "cost_groups"} & set(vars(run))


def test_dimension_join_is_broadcast(spark, sf001):
    df = enrich.with_distance(clean(spark, sf001), lanes_in(spark, sf001))
    text = plan(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_filter_reaches_the_scan(spark, sf001):
    df = orders_in(spark, sf001).filter("carrier = 'Meridian Roadlines'").select("order_id")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(carrier), EqualTo(carrier,Meridian Roadlines)]" in text


def test_dedup_thins_versions_before_the_shuffle(spark, sf001):
    text = plan(cleaning.current_orders(orders_in(spark, sf001)))
    head, _, tail = text.partition("Exchange hashpartitioning(order_id")
    assert "WindowGroupLimit" in tail and "WindowGroupLimit" in head


def test_command_line_lists_every_query_and_runs_one(spark, sf0001, scratch, capsys):
    from shipstats.__main__ import available, main

    names = available()
    assert "otd_by_carrier" in names and "output_root" not in names
    main(["otd_by_mode", sf0001, "--out", f"{scratch}/otd"])
    assert spark.read.parquet(f"{scratch}/otd").count() > 0
