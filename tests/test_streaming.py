import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shipstats.operators import metrics
from shipstats.operators.cleaning import CleaningRun, current_orders
from shipstats.schema import RAW_COLUMNS
from shipstats.sources import upsert
from shipstats.sources.tables import orders_in
from shipstats.streaming import feeds


def split_feed(spark, data_dir, folder, parts=6):
    """Copy the feed into ``parts`` files in arrival order, like files landing over time."""
    raw = orders_in(spark, data_dir)
    ranked = raw.withColumn("part", F.ntile(parts).over(Window.orderBy("ingested_at", "order_id")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/src/part={p:02d}"
        ranked.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(path)
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        paths.append(f"{path}/{files[0]}")
    return raw, paths


def land(paths, folder, upto):
    os.makedirs(f"{folder}/feed", exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        dst = f"{folder}/feed/f{i:02d}.parquet"
        if not os.path.exists(dst):
            os.link(p, dst)


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, "" if v is None else v) for v in r))


def _drop_last_commit(checkpoint):
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def feed(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    raw, paths = split_feed(spark, sf0001, folder)
    return raw, paths, folder


def test_carrier_kpis_survive_restart_and_replay(spark, feed):
    raw, paths, folder = feed
    root, ckpt = f"{folder}/kpi", f"{folder}/kpi-ckpt"
    land(paths, folder, 3)
    feeds.maintain(feeds.read_feed(spark, f"{folder}/feed", 1), feeds.carrier_month_contribution(), root, ckpt)
    land(paths, folder, len(paths))
    feeds.maintain(feeds.read_feed(spark, f"{folder}/feed", 1), feeds.carrier_month_contribution(), root, ckpt)
    _drop_last_commit(ckpt)
    feeds.maintain(feeds.read_feed(spark, f"{folder}/feed", 1), feeds.carrier_month_contribution(), root, ckpt)
    got = rows(feeds.carrier_month_view(feeds.read_result(spark, root)))
    clean = CleaningRun(raw, stage_input=False).through(1)
    want = rows(metrics.on_time_rate(clean.withColumn("order_month", F.date_format("order_date", "yyyy-MM")),
                                     ["carrier", "order_month"]))
    assert got == want


def test_current_state_and_landing_are_exactly_once(spark, feed):
    raw, paths, folder = feed
    land(paths, folder, len(paths))
    target, ckpt = f"{folder}/state", f"{folder}/state-ckpt"
    feeds.current_state(feeds.read_feed(spark, f"{folder}/feed", 2), target, ckpt, upsert.by_hash(4))
    _drop_last_commit(ckpt)
    feeds.current_state(feeds.read_feed(spark, f"{folder}/feed", 2), target, ckpt, upsert.by_hash(4))
    got = upsert.read_target(spark, target, upsert.by_hash(4))
    assert rows(got) == rows(current_orders(raw))
    landing, lckpt = f"{folder}/landing", f"{folder}/landing-ckpt"
    feeds.ingest(feeds.read_feed(spark, f"{folder}/feed", 2), landing, lckpt)
    _drop_last_commit(lckpt)
    feeds.ingest(feeds.read_feed(spark, f"{folder}/feed", 2), landing, lckpt)
    landed = spark.read.parquet(landing).select(*RAW_COLUMNS)
    assert landed.count() == raw.distinct().count()
    assert landed.exceptAll(raw.distinct()).count() == 0


def test_landing_goes_on_after_a_stop_before_its_first_file(spark, feed):
    raw, paths, folder = feed
    land(paths, folder, len(paths))
    landing = f"{folder}/begun"
    os.makedirs(f"{landing}/_temporary")
    feeds.ingest(feeds.read_feed(spark, f"{folder}/feed"), landing, f"{landing}-ckpt")
    assert rows(feeds.read_landing(spark, landing).select(*RAW_COLUMNS)) == rows(raw.distinct())


def test_stream_queries_resume_the_run_they_began(spark, sf0001):
    from shipstats.plans import jobs

    first = rows(jobs.stream_carrier_monthly_otd(spark, sf0001))
    _drop_last_commit(jobs.run_folder(spark, sf0001, "stream-carrier-month").removeprefix("file:") + "-checkpoint")
    assert rows(jobs.stream_carrier_monthly_otd(spark, sf0001)) == first
