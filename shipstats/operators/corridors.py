"""The corridor audit: what loads a hub, what delays a lane, whether its carriers recover, and what is late together."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipstats.functions.expressions import delay_days, month_number
from shipstats.functions.smalltables import materialize_small
from shipstats.operators.cleaning import with_cleaning_steps
from shipstats.operators.metrics import delivered, kpi_scorecard
from shipstats.schema import LANE

# ---------------------------------------------------------------- load of hubs


def hub_daily_load(df: DataFrame) -> DataFrame:
    """Per destination hub and calendar day: orders on their way at the day's end, deliveries, and late ones among them.

    An order adds one to its hub on the day it is placed and takes it away on the day
    it arrives.  The changes are summed per day before they leave their partition, and
    added up along the calendar afterwards, so no order is repeated for the days it travels.
    The calendar runs from the first order to the last order or delivery of all hubs.
    """
    late = (delay_days() > 0).cast("int")
    placed = F.struct(F.col("order_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("arrived"), F.lit(0).alias("late"))
    arrived = F.struct(F.col("actual_delivery_date").alias("day"), F.lit(-1).alias("opened"), F.lit(1).alias("arrived"), late.alias("late"))
    changes = df.select("destination_region", F.explode(F.array(placed, arrived)).alias("change")).where("change.day is not null")
    daily = materialize_small(changes.groupBy("destination_region", "change.day").agg(
        *(F.sum(f"change.{c}").alias(c) for c in ("opened", "arrived", "late"))))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = daily.select("destination_region").distinct().join(F.broadcast(span)).select(
        "destination_region", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("destination_region").orderBy("day")
    return calendar.join(daily, ["destination_region", "day"], "left").select(
        "destination_region", "day", F.coalesce(F.sum("opened").over(so_far), F.lit(0)).alias("open_orders"),
        F.coalesce("arrived", F.lit(0)).alias("delivered_orders"), F.coalesce("late", F.lit(0)).alias("late_orders"))


HUB_DAILY_LOAD_SQL = with_cleaning_steps("""
WITH span AS (SELECT min(order_date) AS first, greatest(max(order_date), coalesce(max(actual_delivery_date), max(order_date))) AS last FROM clean_orders),
     days AS (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM span),
     hubs AS (SELECT DISTINCT destination_region FROM clean_orders)
SELECT h.destination_region, d.day,
       count(*) FILTER (WHERE c.order_date <= d.day AND (c.actual_delivery_date > d.day OR c.actual_delivery_date IS NULL)) AS open_orders,
       count(*) FILTER (WHERE c.actual_delivery_date = d.day) AS delivered_orders,
       count(*) FILTER (WHERE c.actual_delivery_date = d.day AND c.promised_delivery_date < d.day) AS late_orders
FROM hubs h CROSS JOIN days d JOIN clean_orders c USING (destination_region)
GROUP BY ALL
""")

# ---------------------------------------------------------------- causes of delay

CAUSES = {"origin_region": "origin_days", "destination_region": "destination_days", "carrier": "carrier_days", "shipping_mode": "mode_days"}


def delay_causes(df: DataFrame) -> DataFrame:
    """Each lane's mean delay as the overall mean plus what its hubs, carriers and modes explain, and the rest, its own.

    Every origin, destination, carrier and mode (null is one of its own) has an effect in
    days.  The effects and a constant fit all deliveries by least squares, with the
    squared effects added to the sum, which settles how hubs, carriers and modes share
    what they could each explain.  Deliveries of equal origin, destination, carrier and
    mode are one weighted row, so the fit does not grow with the orders.

    A part is the mean of its effect over the lane's deliveries minus the mean
    over all.  Without deliveries the table is empty.
    """
    cells = materialize_small(delivered(df).groupBy(*CAUSES).agg(F.count(F.lit(1)).alias("n"), F.avg(delay_days()).alias("delay")))
    n, mean, squares = cells.agg(F.sum("n"), F.sum(F.col("n") * F.col("delay")) / F.sum("n"), F.sum(F.col("n") * F.col("delay") ** 2)).first()
    if not n:
        return cells.select(*LANE, F.col("n").alias("delivered_orders"), F.col("delay").alias("avg_delay_days"),
                            *(F.col("delay").alias(c) for c in (*CAUSES.values(), "lane_days")))
    # Spark ML scales the penalty by the spread of the label; this undoes it
    penalty = math.sqrt(max(squares / n - mean**2, 0.0)) / n
    named = cells.withColumns({f"{c}_name": F.coalesce(F.concat(F.lit("="), c), F.lit("none")) for c in CAUSES})
    indexer = StringIndexer(inputCols=[f"{c}_name" for c in CAUSES], outputCols=[f"{c}_no" for c in CAUSES])
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{c}_is" for c in CAUSES], dropLast=False)
    features = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features")
    fit = LinearRegression(labelCol="delay", weightCol="n", regParam=penalty, standardization=False, tol=1e-12, maxIter=1000)
    model = Pipeline(stages=[indexer, encoder, features, fit]).fit(named)
    effects, start = model.stages[-1].coefficients.toArray().tolist(), 0
    fitted = model.stages[0].transform(named)
    for (cause, part), names in zip(CAUSES.items(), model.stages[0].labelsArray, strict=True):
        effect = F.get(F.lit(effects[start:start + len(names)]), F.col(f"{cause}_no").cast("int"))
        fitted, start = fitted.withColumn(part, effect), start + len(names)

    def weighted(column: str):
        return F.sum(F.col("n") * F.col(column)) / F.sum("n")

    overall = fitted.agg(*(weighted(p).alias(p) for p in CAUSES.values())).first()
    lanes = fitted.groupBy(*LANE).agg(F.sum("n").alias("delivered_orders"), weighted("delay").alias("avg_delay_days"),
                                      *((weighted(p) - overall[p]).alias(p) for p in CAUSES.values()))
    return lanes.withColumn("lane_days", F.col("avg_delay_days") - mean - sum(map(F.col, CAUSES.values())))


# ---------------------------------------------------------------- recovery of carriers


def recovery_times(df: DataFrame, warn: float = 80.0) -> DataFrame:
    """Each spell of warning months of a carrier on a lane, and the months until its rate was back at ``warn`` percent.

    Months without deliveries neither end a spell nor start one, but count as time.
    Works on monthly rates, of which a carrier has few on a lane.
    """
    months = Window.partitionBy("carrier", *LANE).orderBy("order_month")
    low = F.col("on_time_rate") < warn
    back = F.min(F.when(~low, F.col("order_month"))).over(months.rowsBetween(1, Window.unboundedFollowing))
    starts = low & ~F.coalesce(F.lag(low).over(months), F.lit(False))
    spells = kpi_scorecard(df, warn=warn).select("carrier", *LANE, "order_month", starts.alias("starts"), back.alias("recovery_month")).where("starts")
    taken = month_number(F.to_date("recovery_month", "yyyy-MM")) - month_number(F.to_date("order_month", "yyyy-MM"))
    return spells.select("carrier", *LANE, F.col("order_month").alias("warning_month"), "recovery_month", taken.cast("int").alias("months_to_recover"))


CARRIER_RECOVERY_TIME_SQL = with_cleaning_steps("""
WITH monthly AS (SELECT carrier, origin_region, destination_region, date_trunc('month', order_date) AS m,
                        count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) * 100 < 80 * count(*) AS low
                 FROM clean_orders WHERE actual_delivery_date IS NOT NULL GROUP BY ALL),
     numbered AS (SELECT *, row_number() OVER (PARTITION BY carrier, origin_region, destination_region ORDER BY m) AS k FROM monthly),
     spells AS (SELECT n.* FROM numbered n LEFT JOIN numbered p ON p.carrier IS NOT DISTINCT FROM n.carrier
                  AND (p.origin_region, p.destination_region, p.k) = (n.origin_region, n.destination_region, n.k - 1)
                WHERE n.low AND NOT coalesce(p.low, false)),
     ended AS (SELECT s.carrier, s.origin_region, s.destination_region, s.m, min(b.m) AS back
               FROM spells s LEFT JOIN monthly b ON b.carrier IS NOT DISTINCT FROM s.carrier AND b.m > s.m AND NOT b.low
                AND (b.origin_region, b.destination_region) = (s.origin_region, s.destination_region) GROUP BY ALL)
SELECT carrier, origin_region, destination_region, strftime(m, '%Y-%m') AS warning_month, strftime(back, '%Y-%m') AS recovery_month,
       CAST(datediff('month', m, back) AS INT) AS months_to_recover
FROM ended
""")

# ---------------------------------------------------------------- what is late together

PATTERN_COLUMNS = ["carrier", *LANE, "shipping_mode", "customer_segment"]


def late_patterns(df: DataFrame, least: int = 20, least_per_mille: float = 0.5) -> DataFrame:
    """Every combination of values of PATTERN_COLUMNS, open columns null, that is often late, and how much more often than all deliveries.

    A pattern needs ``least`` late deliveries and ``least_per_mille`` of all late ones.  A
    missing value is never part of a pattern, but its order counts where that column is
    open.  Deliveries are counted once per full combination, and patterns are summed from
    these.  Combinations never late take part too, since they are deliveries of wider patterns.
    """
    late = delay_days() > 0
    cells = materialize_small(delivered(df).groupBy(*PATTERN_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late")))
    every = cells.agg(F.sum("n").alias("all_n"), F.sum("late").alias("all_late"))
    open_columns = [F.grouping(c).alias(f"__open_{c}") for c in PATTERN_COLUMNS]
    found = cells.cube(*PATTERN_COLUMNS).agg(F.sum("n").alias("delivered_orders"), F.sum("late").alias("late_orders"), *open_columns)
    for c in PATTERN_COLUMNS:
        found = found.where((F.col(f"__open_{c}") == 1) | F.col(c).isNotNull())
    some_set = sum(F.col(f"__open_{c}").cast("int") for c in PATTERN_COLUMNS) < len(PATTERN_COLUMNS)
    frequent = found.where(some_set & (F.col("late_orders") >= least)).join(F.broadcast(every)).where(F.col("late_orders") * 1000 >= least_per_mille * F.col("all_late"))
    rate = F.col("late_orders") / F.col("delivered_orders") * 100.0
    return frequent.select(*PATTERN_COLUMNS, "delivered_orders", "late_orders", rate.alias("late_percentage"),
                           (rate / (F.col("all_late") / F.col("all_n") * 100.0)).alias("lift"))


LATE_DELIVERY_PATTERNS_SQL = with_cleaning_steps("""
WITH d AS (SELECT carrier, origin_region, destination_region, shipping_mode, customer_segment,
                  CAST(actual_delivery_date > promised_delivery_date AS INT) AS late
           FROM clean_orders WHERE actual_delivery_date IS NOT NULL),
     g AS (SELECT carrier, origin_region, destination_region, shipping_mode, customer_segment, count(*) AS n, sum(late) AS late,
                  grouping(carrier) AS a, grouping(origin_region) AS b, grouping(destination_region) AS c, grouping(shipping_mode) AS e, grouping(customer_segment) AS f
           FROM d GROUP BY CUBE (carrier, origin_region, destination_region, shipping_mode, customer_segment))
SELECT carrier, origin_region, destination_region, shipping_mode, customer_segment, n AS delivered_orders, late AS late_orders,
       late / n * 100 AS late_percentage, late / n / (SELECT avg(late) FROM d) AS lift
FROM g
WHERE a + b + c + e + f < 5 AND late >= 20 AND late * 2000 >= (SELECT sum(late) FROM d)
  AND (a = 1 OR carrier IS NOT NULL) AND (b = 1 OR origin_region IS NOT NULL) AND (c = 1 OR destination_region IS NOT NULL)
  AND (e = 1 OR shipping_mode IS NOT NULL) AND (f = 1 OR customer_segment IS NOT NULL)
""")
