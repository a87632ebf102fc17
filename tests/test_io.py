import datetime as dt
import os

from pyspark.sql import functions as F

from shipstats.schema import CLEAN_SCHEMA, RAW_SCHEMA
from shipstats.sources import csvio, partitions, upsert
from shipstats.sources.ingest import land_orders, read_csv_checked
from shipstats.sources.publish import current_version, publish, read_published
from tests.fixtures import D, T0, frame, order


def odd_rows():
    # Made-up text values chosen to stress CSV quoting.
    return [
        order("1", segment=" Retail", carrier="Løvdal, Cargo", origin='Quote "Hub"', cost=0.1 + 0.2),
        order("2", segment="Pharma  ", carrier="Line\nBreak", cost=None, actual=None),
        order("3", segment="", carrier="Ōkanagar", cost=1e-7, weight=123456789.123),
        order("4", segment=None, carrier=None, cost=-0.0),
    ]


def test_csv_round_trip_keeps_values(spark, scratch):
    df = frame(spark, odd_rows()).drop("ingested_at")
    csvio.write_csv(df, f"{scratch}/clean")
    csvio.write_csv(df, f"{scratch}/clean")
    back = csvio.read_csv(spark, f"{scratch}/clean", CLEAN_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    header = [f for f in os.listdir(f"{scratch}/clean") if f.endswith(".csv")]
    with open(f"{scratch}/clean/{header[0]}", encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(CLEAN_SCHEMA.fieldNames())


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch):
    """One task reads a whole file, since fields may hold line breaks."""
    df = frame(spark, odd_rows()).drop("ingested_at").coalesce(1)
    csvio.write_csv(df, f"{scratch}/clean", file_rows=3)
    assert len([f for f in os.listdir(f"{scratch}/clean") if f.endswith(".csv")]) == 2
    assert sorted(csvio.read_csv(spark, f"{scratch}/clean", CLEAN_SCHEMA).collect()) == sorted(df.collect())


def test_raw_csv_ingest_quarantines_bad_rows(spark, scratch):
    raw = frame(spark, odd_rows())
    csvio.write_csv(raw, f"{scratch}/good")
    # A deliberately broken file made up for the test: a bad date, a word in a number column, a short line.
    bad = (
        ",".join(RAW_SCHEMA.fieldNames()) + "\n"
        + "X1,2025-13-45,Standard,A,M,P,10.0,1.0,Retail,2025-07-15,,5.0,2025-07-10T08:00:00.000000Z\n"
        + "X2,2025-07-10,Standard,A,M,P,ten,1.0,Retail,2025-07-15,,5.0,2025-07-10T08:00:00.000000Z\n"
        + "X3,2025-07-10,Standard\n"
        + "X4,2025-07-10,Standard,A,M,P,NaN,,Retail,2025-07-15,,5.0,2025-07-10T08:00:00.000000Z\n"
    )
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.csv", "w", encoding="utf-8") as fh:
        fh.write(bad)
    landed = read_csv_checked(spark, f"{scratch}/bad")
    typed = landed.typed.collect()
    assert [r["order_id"] for r in typed] == ["X4"] and typed[0]["order_value"] is None
    reasons = sorted(r["reason"] for r in landed.quarantine.collect())
    assert reasons == ["malformed line", "unparseable: order_date", "unparseable: order_value"]
    out = land_orders(spark, f"{scratch}/good", "csv", f"{scratch}/typed", f"{scratch}/q")
    assert sorted(out.collect()) == sorted(raw.collect())


def test_csv_values_must_have_their_exact_form(spark, scratch):
    # Deliberately broken lines made up for the test.
    sound = 'X{},{},"Standard",A,"M, ""x""",P,{},1.0,Retail,2025-07-15,,5.0,2025-07-10T08:00:00.000000Z'
    bad = [sound.format(1, "2024-10", "10.0"), sound.format(2, "2024-10-05 junk", "10.0"), sound.format(3, "2024-10-05", "12.5d"),
           sound.format(4, "2024-10-05", "1.0") + ",more", sound.format(5, "2024-10-05", "1.0") + ",more,still", "X6,2024-10-05"]
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/part.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([",".join(RAW_SCHEMA.fieldNames()), *bad, sound.format(7, "2024-10-05", "1e1")]) + "\n")
    landed = read_csv_checked(spark, f"{scratch}/csv")
    assert [(r["order_id"], r["order_value"], r["origin_region"]) for r in landed.typed.collect()] == [("X7", 10.0, 'M, "x"')]
    kept = {r["raw_text"] for r in landed.quarantine.collect()}
    assert kept == set(bad)


def test_publish_replaces_the_whole_table(spark, scratch):
    a = frame(spark, [order("1"), order("2")]).drop("ingested_at")
    b = frame(spark, [order("3")]).drop("ingested_at")
    publish(a, scratch, "t")
    first = current_version(spark, scratch, "t")
    publish(b, scratch, "t")
    assert current_version(spark, scratch, "t") != first
    assert [r["order_id"] for r in spark.table("t").collect()] == ["3"]
    assert read_published(spark, scratch, "t").count() == 1


def test_month_refresh_replaces_only_its_partitions(spark, scratch):
    rows = [order("1", order_date=D(2025, 1, 5)), order("2", order_date=D(2025, 2, 5))]
    df = frame(spark, rows).drop("ingested_at")
    partitions.republish_months(df, scratch)
    changed = frame(spark, [order("9", order_date=D(2025, 2, 7))]).drop("ingested_at")
    partitions.republish_months(changed, scratch, ["2025-02"])
    partitions.republish_months(changed, scratch, ["2025-02"])
    out = sorted((r["order_id"], r["order_month"]) for r in
                 partitions.read_months(spark, scratch).collect())
    assert out == [("1", "2025-01"), ("9", "2025-02")]
    partitions.republish_months(changed, scratch, ["2025-01"])
    assert [r["order_id"] for r in partitions.read_months(spark, scratch).collect()] == ["9"]


import pytest


@pytest.mark.parametrize("layout", ["hash", "month"])
def test_upsert_is_order_independent_and_idempotent(spark, scratch, layout):
    h = dt.timedelta(hours=1)
    # Some orders change their order date between versions, so under the month layout
    # a newer version moves to another partition and the old one must disappear.
    rows = [order(str(i % 7), cost=float(i), ingested=T0 + i * h, order_date=D(2025, 1 + i % 3, 5))
            for i in range(30)]
    df = frame(spark, rows)
    batches = [df.filter(F.col("freight_cost") < 10), df.filter(F.col("freight_cost").between(10, 19)),
               df.filter(F.col("freight_cost") >= 20)]
    a, b = f"{scratch}/a", f"{scratch}/b"
    lay = upsert.by_month("order_date") if layout == "month" else upsert.by_hash(4)
    for x in batches:
        upsert.apply_batch(spark, a, x, lay)
    for x in reversed(batches):
        upsert.apply_batch(spark, b, x, lay)
    upsert.apply_batch(spark, b, batches[0], lay)
    ra = sorted(upsert.read_target(spark, a, lay).collect())
    rb = sorted(upsert.read_target(spark, b, lay).collect())
    assert ra == rb
    assert {r["order_id"]: r["freight_cost"] for r in ra} == {str(k): float(max(i for i in range(30) if i % 7 == k))
                                                             for k in range(7)}
    assert len(ra) == 7


def test_an_order_that_leaves_its_month_empty_is_stored_once(spark, scratch):
    lay = upsert.by_month()
    upsert.apply_batch(spark, scratch, frame(spark, [order("1", order_date=D(2025, 1, 5))]), lay)
    moved = frame(spark, [order("1", order_date=D(2025, 2, 5), ingested=T0 + dt.timedelta(hours=1))])
    upsert.apply_batch(spark, scratch, moved, lay)
    assert upsert.read_target(spark, scratch, lay).collect() == moved.collect()


def test_a_stop_before_the_switch_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    lay, first = upsert.by_month(), frame(spark, [order("1"), order("2", order_date=D(2025, 6, 1))])
    upsert.apply_batch(spark, scratch, first, lay)
    newer = frame(spark, [order("1", cost=5.0, ingested=T0 + dt.timedelta(hours=1))])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(partitions, "list_dirs", stop)
        with pytest.raises(RuntimeError):
            upsert.apply_batch(spark, scratch, newer, lay)
    assert sorted(upsert.read_target(spark, scratch, lay).collect()) == sorted(first.collect())
    upsert.apply_batch(spark, scratch, newer, lay)
    costs = {r["order_id"]: r["freight_cost"] for r in upsert.read_target(spark, scratch, lay).collect()}
    assert costs == {"1": 5.0, "2": 100.0}


def test_a_batch_is_merged_without_shuffling_stored_rows(spark, scratch):
    lay = upsert.by_month()
    first = frame(spark, [order(str(i), order_date=D(2025, 1 + i % 3, 5)) for i in range(20)])
    upsert.apply_batch(spark, scratch, first, lay)
    newer = frame(spark, [order(str(i), cost=5.0, ingested=T0 + dt.timedelta(hours=1)) for i in range(5)])
    buckets = partitions.Buckets("order_id", lay.buckets)
    schema = upsert._with_part(RAW_SCHEMA, lay)
    with partitions.bucketed_parts(spark, scratch, schema, lay.column, buckets) as stored:
        rows = upsert.merged(stored, newer.repartition(lay.buckets, "order_id"), lay)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan
        assert rows.filter("freight_cost = 5").count() == 5 and rows.count() == 20


def test_a_table_stored_in_other_buckets_or_none_is_still_merged(spark, scratch):
    rows = [order(str(i) if i else None, order_date=D(2025, 1 + i % 3, 5) if i % 4 else None) for i in range(20)]
    few, more = upsert.by_month(buckets=2), upsert.by_month(buckets=3)
    partitions.replace_parts(frame(spark, rows[:9]).withColumn(few.column, few.value), scratch, few.column)
    for lay, part in ((few, rows[9:15]), (more, rows[15:]), (more, rows[2:12])):
        upsert.apply_batch(spark, scratch, frame(spark, part), lay)
    key = F.coalesce("order_id", F.lit(""))
    assert upsert.read_target(spark, scratch, more).orderBy(key).collect() == frame(spark, rows).orderBy(key).collect()


def test_partitions_can_be_chosen_or_left_out_without_reading_them(spark, scratch):
    lay = upsert.by_month()
    upsert.apply_batch(spark, scratch, frame(spark, [order(str(m), order_date=D(2025, m, 5)) for m in (1, 2, 3)]), lay)
    schema = upsert._with_part(RAW_SCHEMA, lay)

    def months(**chosen):
        files = partitions.read_parts(spark, scratch, schema, lay.column, **chosen).inputFiles()
        return {f.split("order_month=")[1][:7] for f in files}

    assert months() == {"2025-01", "2025-02", "2025-03"}
    assert months(values=["2025-02"]) == {"2025-02"} and months(but=["2025-02"]) == {"2025-01", "2025-03"}
