"""Streaming the raw order feed.

Rows arrive in any order, months after their order date, and a newer version
of an order replaces the older one.  Nothing is dropped as late, so no
watermark is used; correctness rests on the stream checkpoint plus idempotent
sinks:

* ``ingest``: each micro-batch drops exact re-sends within itself and against
  the landing table (restricted by the batch's ingest dates, which partition
  the landing table) and appends the rest, so a replayed batch adds nothing.
* ``current_state``: each micro-batch is upserted into a current orders
  table (by order month or hash bucket); an older version never replaces a
  newer one.
* ``maintain``: a KPI table kept current under retractions.  A table
  partitioned by order month holds, per order, the version last counted and
  its contribution (group key and measures).  A newer version contributes the old contribution negated
  plus the new one; these signed changes are summed per group and added to the
  result.  Every step is keyed by the micro-batch id, so a replayed batch gives
  the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.functions.expressions import delay_days, month_label, on_time, round2
from shipstats.operators.cleaning import out_of_order
from shipstats.schema import RAW_COLUMNS, RAW_SCHEMA
from shipstats.operators.cleaning import latest_versions
from shipstats.sources.storage import list_dirs, path_exists
from shipstats.sources.tables import conform
from shipstats.sources.upsert import Layout, apply_batch, by_month, stored_versions

KEYS = ["k1", "k2", "k3", "k4"]
MEASURES = ["m1", "m2", "m3"]
_DELTA_SCHEMA = "k1 string, k2 string, k3 string, k4 string, m1 long, m2 long, m3 long"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream with the declared schema.  ``path`` is a folder of files,
    or one file (streamed from its folder with a file-name filter)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.getFileStatus(p).isDirectory():
        return conform(reader.parquet(path))
    return conform(reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString()))


def _run(query, trigger_once: bool = True):
    q = query.trigger(availableNow=True).start() if trigger_once else query.start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- landing


def ingest(stream: DataFrame, landing: str, checkpoint: str) -> None:
    """Append every distinct row of the stream to ``landing`` exactly once."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["order_id", "ingested_at"]).withColumn(
            "ingest_date", F.to_date("ingested_at")
        )
        if path_exists(spark, landing):
            # Ingest dates are bounded by the calendar, so the date list is safe to broadcast;
            # the semi-join on the partition column prunes the landing table to those dates.
            dates = rows.select("ingest_date").distinct()
            seen = (
                read_landing(spark, landing)
                .join(F.broadcast(dates), "ingest_date", "left_semi")
                .select("ingest_date", "order_id", "ingested_at")
            )
            rows = rows.join(seen, ["ingest_date", "order_id", "ingested_at"], "left_anti")
        dated = rows.select(*RAW_COLUMNS, "ingest_date").hint("rebalance", "ingest_date")
        dated.write.mode("append").partitionBy("ingest_date").parquet(landing)

    _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table, read with its declared schema: it may hold no file yet."""
    return spark.read.schema(T.StructType([*RAW_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])).parquet(landing)


def current_state(stream: DataFrame, target: str, checkpoint: str, layout: Layout) -> None:
    """Keep ``target`` holding the newest version of every order seen so far."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, target, batch, layout)

    _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- KPIs under retraction


@dataclass(frozen=True)
class Contribution:
    """How one order version counts: whether it counts, its group key (up to four text
    values) and up to three integer measures."""

    counts: Column
    keys: list[Column]
    measures: list[Column]


def _contribution_columns(c: Contribution) -> list[Column]:
    keys = [k.cast("string") for k in c.keys] + [F.lit(None).cast("string")] * (4 - len(c.keys))
    measures = [F.coalesce(m.cast("long"), F.lit(0).cast("long")) for m in c.measures]
    measures += [F.lit(0).cast("long")] * (3 - len(c.measures))
    return [
        F.col("order_id"),
        F.col("ingested_at"),
        F.col("order_date"),
        F.coalesce(c.counts, F.lit(False)).alias("has"),
        *[k.alias(n) for k, n in zip(keys, KEYS)],
        *[m.alias(n) for m, n in zip(measures, MEASURES)],
    ]


def _signed_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Per group, the change in measures when ``incoming`` versions replace ``stored`` ones."""
    old = stored.select("order_id", *[F.col(c).alias(f"old_{c}") for c in ["ingested_at", "has", *KEYS, *MEASURES]])
    winners = incoming.join(old, "order_id", "left").filter(
        F.col("old_ingested_at").isNull() | (F.col("ingested_at") > F.col("old_ingested_at"))
    )
    minus = winners.filter(F.coalesce(F.col("old_has"), F.lit(False))).select(
        *[F.col(f"old_{k}").alias(k) for k in KEYS], *[(-F.col(f"old_{m}")).alias(m) for m in MEASURES]
    )
    plus = winners.filter(F.col("has")).select(*KEYS, *MEASURES)
    return minus.unionByName(plus).groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def maintain(
    stream: DataFrame,
    contribution: Contribution,
    root: str,
    checkpoint: str,
    views: dict | None = None,
) -> None:
    """Keep per-group sums of the latest version's contribution of every order under ``root``.

    Per micro-batch, all on the JVM side:

    1. the newest version per order in the batch is compared with the version
       stored in ``root/state`` (each order's counted version, partitioned by
       order month; only the months that can hold the batch's orders are
       read), and the signed per-group change is written to
       ``root/deltas/batch=<id>`` unless that batch's change is already complete;
    2. the batch's versions are upserted into ``root/state`` (idempotent);
    3. ``root/result/batch=<id>`` = previous result + this batch's change,
       unless already complete.

    Each step is keyed by the batch id and only starts after the previous one
    is durable, so a batch replayed after a failure at any point gives the
    same tables.  ``views`` maps a name to a filter of the result; each is
    written as ``root/<name>/batch=<id>`` after the result, e.g. an alerts table.
    """
    state_path = f"{root}/state"
    layout = by_month("order_date")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = latest_versions(batch.select(*_contribution_columns(contribution))).persist()
        delta_path = f"{root}/deltas/batch={batch_id:012d}"
        if not path_exists(spark, f"{delta_path}/_SUCCESS"):
            stored = stored_versions(spark, state_path, incoming, layout)
            _signed_deltas(incoming, stored).write.mode("overwrite").parquet(delta_path)
        apply_batch(spark, state_path, incoming, layout)
        incoming.unpersist()
        result_path = f"{root}/result/batch={batch_id:012d}"
        if not path_exists(spark, f"{result_path}/_SUCCESS"):
            done = [d for d in list_dirs(spark, f"{root}/result")
                    if d < f"batch={batch_id:012d}" and path_exists(spark, f"{root}/result/{d}/_SUCCESS")]
            change = spark.read.parquet(delta_path)
            if done:
                change = spark.read.parquet(f"{root}/result/{done[-1]}").unionByName(change)
            totals = change.groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]).filter(F.col("m1") != 0)
            totals.write.mode("overwrite").parquet(result_path)
        for name, keep in (views or {}).items():
            view_path = f"{root}/{name}/batch={batch_id:012d}"
            if not path_exists(spark, f"{view_path}/_SUCCESS"):
                keep(spark.read.parquet(result_path)).write.mode("overwrite").parquet(view_path)

    _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def read_result(spark: SparkSession, root: str, name: str = "result") -> DataFrame:
    """The latest complete result (or view ``name``) written by :func:`maintain`."""
    done = [d for d in list_dirs(spark, f"{root}/{name}") if path_exists(spark, f"{root}/{name}/{d}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], _DELTA_SCHEMA)
    return spark.read.parquet(f"{root}/{name}/{done[-1]}")


def _counted() -> Column:
    return F.col("actual_delivery_date").isNotNull() & ~out_of_order()


def carrier_month_contribution() -> Contribution:
    return Contribution(_counted(), [F.col("carrier"), month_label()], [F.lit(1), on_time().cast("int")])


def lane_month_contribution() -> Contribution:
    return Contribution(
        _counted(),
        [F.col("carrier"), F.col("origin_region"), F.col("destination_region"), month_label()],
        [F.lit(1), on_time().cast("int")],
    )


def lane_week_contribution() -> Contribution:
    week = F.date_trunc("week", F.col("actual_delivery_date").cast("timestamp")).cast("date")
    return Contribution(
        _counted(),
        [F.col("origin_region"), F.col("destination_region"), week],
        [F.lit(1), (~on_time()).cast("int"), delay_days()],
    )


def carrier_month_view(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("k1").alias("carrier"),
        F.col("k2").alias("order_month"),
        F.col("m1").alias("total_orders"),
        F.col("m2").alias("on_time_orders"),
        round2(F.col("m2") / F.col("m1") * 100.0).alias("on_time_percentage"),
    )


def lane_kpi_view(df: DataFrame, target: float = 85.0, warn: float = 80.0) -> DataFrame:
    rate = F.col("m2") / F.col("m1") * 100.0
    return df.select(
        F.col("k1").alias("carrier"),
        F.col("k2").alias("origin_region"),
        F.col("k3").alias("destination_region"),
        F.col("k4").alias("order_month"),
        F.col("m1").alias("total_orders"),
        F.col("m2").alias("on_time_orders"),
        rate.alias("on_time_rate"),
        F.when(rate > F.lit(target), "on_target").when(rate < F.lit(warn), "warning").otherwise("below_target").alias(
            "kpi_status"
        ),
    )


def warnings_only(df: DataFrame, warn: float = 80.0) -> DataFrame:
    return df.filter(F.col("m2") / F.col("m1") * 100.0 < F.lit(warn))


def lane_week_view(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("k1").alias("origin_region"),
        F.col("k2").alias("destination_region"),
        F.to_date("k3").alias("week_start"),
        F.col("m1").alias("delivered_orders"),
        F.col("m2").alias("late_orders"),
        round2(F.col("m3") / F.col("m1")).alias("avg_delay_days"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _counted_sql() -> str:
    from shipstats.operators.cleaning import CURRENT_ORDERS_SQL

    return (f"WITH cur AS ({CURRENT_ORDERS_SQL}), "
            "kept AS (SELECT * FROM cur WHERE actual_delivery_date IS NOT NULL AND actual_delivery_date >= order_date)")


STREAM_WEEKLY_LANE_DELAY_SQL = _counted_sql() + """
SELECT origin_region, destination_region, CAST(date_trunc('week', actual_delivery_date) AS DATE) AS week_start,
       count(*) AS delivered_orders,
       count(*) FILTER (WHERE actual_delivery_date > promised_delivery_date) AS late_orders,
       CAST(round(CAST(avg(datediff('day', promised_delivery_date, actual_delivery_date)) AS DECIMAL(38, 12)), 2) AS DOUBLE) + 0.0 AS avg_delay_days
FROM kept GROUP BY 1, 2, 3
"""

ORDER_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM freight_orders"
