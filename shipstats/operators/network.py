"""The lane network: shortest road distances and routing through a hub.

Shortest paths use a semi-naive Bellman-Ford: each round extends only the
pairs that improved in the previous round by one edge (a join with the edge
list, which Spark broadcasts while it is small) and keeps the per-pair minimum.
Each round's improvements are checkpointed, so the lineage stays one round
deep, and the loop stops as soon as a round improves nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.functions.expressions import delay_days, on_time, round2
from shipstats.functions.smalltables import materialize_small
from shipstats.operators.enrich import SAME_CITY_KM, UNKNOWN_LANE_KM, lane_km_table
from shipstats.operators.metrics import delivered
from shipstats.schema import LANE
from shipstats.sources.storage import checkpoint_root


def road_edges(lanes: DataFrame) -> DataFrame:
    """Directed edges (src, dst, km): each listed lane, and its reverse unless listed itself."""
    t = lane_km_table(lanes)
    return t.filter(F.col("origin_region") != F.col("destination_region")).select(
        F.col("origin_region").alias("src"), F.col("destination_region").alias("dst"), F.col("listed_km").cast("long").alias("km")
    )


def shortest_paths(lanes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(origin, destination, shortest_km, direct_km) for every connected ordered pair of cities."""
    checkpoint_root(lanes.sparkSession)
    edges = materialize_small(road_edges(lanes))
    best = edges
    frontier = best
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        step = frontier.select("src", F.col("dst").alias("mid"), F.col("km").alias("k1")).join(
            edges.select(F.col("src").alias("mid"), "dst", F.col("km").alias("k2")), "mid"
        )
        cand = (
            step.filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst")
            .agg(F.min(F.col("k1") + F.col("k2")).alias("km"))
        )
        improved = (
            cand.join(best.withColumnRenamed("km", "old"), ["src", "dst"], "left")
            .filter(F.col("old").isNull() | (F.col("km") < F.col("old")))
            .select("src", "dst", "km")
            .checkpoint(eager=True)
        )
        if improved.isEmpty():
            break
        best = (
            best.join(improved.withColumnRenamed("km", "new"), ["src", "dst"], "full_outer")
            .select("src", "dst", F.coalesce(F.least("km", "new"), F.col("km"), F.col("new")).alias("km"))
            .checkpoint(eager=True)
        )
        frontier = improved
    direct = lane_km_table(lanes).select(
        F.col("origin_region").alias("src"), F.col("destination_region").alias("dst"), "listed_km"
    )
    return best.join(direct, ["src", "dst"], "left").select(
        F.col("src").alias("origin"),
        F.col("dst").alias("destination"),
        F.col("km").cast("long").alias("shortest_km"),
        F.coalesce(F.col("listed_km"), F.lit(UNKNOWN_LANE_KM)).cast("int").alias("direct_km"),
    )


def _lane_stats(df: DataFrame) -> DataFrame:
    return delivered(df).groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(delay_days()).alias("avg_delay"),
        F.avg(on_time().cast("double")).alias("on_time"),
    )


def worst_lane(df: DataFrame):
    """The lane whose mean delay is surely high: the greatest lower bound, so that a few late orders don't decide.

    The bound is two standard errors under the mean, after four orders with the mean
    delay of all lanes are added; the spread is that of all deliveries.
    """
    overall = delivered(df).agg(F.avg(delay_days()).alias("mean"), F.coalesce(F.stddev_pop(delay_days()), F.lit(0.0)).alias("spread")).first()
    n = F.col("orders") + 4
    bound = (F.col("avg_delay") * F.col("orders") + 4 * F.lit(overall["mean"])) / n - 2 * F.lit(overall["spread"]) / F.sqrt(n)
    top = _lane_stats(df).orderBy(bound.desc(), *LANE).first()
    return (top["origin_region"], top["destination_region"]) if top else None


def reroute_via_hub(df: DataFrame, lanes: DataFrame, origin: str, destination: str) -> DataFrame:
    """Compare a lane's direct service with going through each intermediate hub.

    For each hub with delivered traffic on both legs: the extra distance, the
    legs' combined mean delay (delays add up along the route) and the chance
    both legs are on time (legs treated as independent), next to the direct
    lane's figures.  Best on-time chance first.
    """
    stats = materialize_small(_lane_stats(df))
    km = lane_km_table(lanes).select(*LANE, "listed_km")

    def dist(frame: DataFrame, o: str, d: str, out: str) -> DataFrame:
        joined = frame.withColumnsRenamed({o: "origin_region", d: "destination_region"}).join(km, LANE, "left")
        value = F.when(F.col("origin_region") == F.col("destination_region"), F.lit(SAME_CITY_KM)).otherwise(
            F.coalesce(F.col("listed_km"), F.lit(UNKNOWN_LANE_KM))
        )
        return joined.withColumn(out, value.cast("int")).drop("listed_km").withColumnRenamed(
            "origin_region", o
        ).withColumnRenamed("destination_region", d)

    leg1 = stats.filter((F.col("origin_region") == origin) & (F.col("destination_region") != destination)).select(
        F.col("destination_region").alias("hub"), F.col("orders").alias("leg1_orders"),
        F.col("avg_delay").alias("leg1_delay"), F.col("on_time").alias("leg1_on_time"),
    )
    leg2 = stats.filter((F.col("destination_region") == destination) & (F.col("origin_region") != origin)).select(
        F.col("origin_region").alias("hub"), F.col("orders").alias("leg2_orders"),
        F.col("avg_delay").alias("leg2_delay"), F.col("on_time").alias("leg2_on_time"),
    )
    direct = stats.filter((F.col("origin_region") == origin) & (F.col("destination_region") == destination)).select(
        F.col("orders").alias("direct_orders"), F.col("avg_delay").alias("direct_delay"),
        F.col("on_time").alias("direct_on_time"),
    )
    hubs = leg1.join(leg2, "hub").filter(F.col("hub") != F.lit(origin)).filter(F.col("hub") != F.lit(destination))
    hubs = hubs.withColumn("o", F.lit(origin)).withColumn("d", F.lit(destination))
    hubs = dist(hubs, "o", "hub", "km1")
    hubs = dist(hubs, "hub", "d", "km2")
    direct_km = dist(df.sparkSession.createDataFrame([(origin, destination)], "o string, d string"), "o", "d", "direct_km")
    out = hubs.crossJoin(F.broadcast(direct_km.select("direct_km"))).crossJoin(F.broadcast(direct))
    via_delay = F.col("leg1_delay") + F.col("leg2_delay")
    via_on_time = F.col("leg1_on_time") * F.col("leg2_on_time") * 100.0
    return out.select(
        F.col("o").alias("origin_region"),
        F.col("d").alias("destination_region"),
        "hub",
        "direct_km",
        (F.col("km1") + F.col("km2")).cast("int").alias("via_km"),
        (F.col("km1") + F.col("km2") - F.col("direct_km")).cast("int").alias("extra_km"),
        F.col("direct_orders").cast("long"),
        round2("direct_delay").alias("direct_avg_delay_days"),
        round2(F.col("direct_on_time") * 100.0).alias("direct_on_time_percentage"),
        F.least("leg1_orders", "leg2_orders").cast("long").alias("leg_orders_min"),
        round2(via_delay).alias("via_avg_delay_days"),
        round2(via_on_time).alias("via_on_time_percentage"),
        round2(via_delay - F.col("direct_delay")).alias("delay_change_days"),
    ).orderBy(F.col("via_on_time_percentage").desc(), "hub")
