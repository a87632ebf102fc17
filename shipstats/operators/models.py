"""Models fitted on clean orders: rate-card rates from bills, and late-delivery risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.functions.expressions import hash_uniform, month_label, on_time
from shipstats.operators.cleaning import with_cleaning_steps
from shipstats.operators.enrich import lane_km_table
from shipstats.schema import LANE


def rate_card_fit(clean: DataFrame, lanes: DataFrame, service_modes: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Least-squares rates per distance-priced mode: cost ~ km * a + km * kg * b, no intercept.

    The normal equations need only five sums per mode, so the fit is one
    partial aggregate; the 2x2 system is solved in column expressions.
    """
    modes = service_modes.filter(F.col("surcharge").isNull()).select("shipping_mode")
    rows = clean.join(modes, "shipping_mode").join(lane_km_table(lanes).select(*LANE, "listed_km"), LANE).filter(
        F.col("freight_cost").isNotNull() & F.col("weight_kg").isNotNull()
    )
    x1 = F.col("listed_km").cast("double")
    x2 = x1 * F.col("weight_kg")
    y = F.col("freight_cost")
    s = rows.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.sum(x1 * x1).alias("s11"),
        F.sum(x1 * x2).alias("s12"),
        F.sum(x2 * x2).alias("s22"),
        F.sum(x1 * y).alias("s1y"),
        F.sum(x2 * y).alias("s2y"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    ok = (F.col("train_rows") >= 2) & (F.abs(det) > F.lit(tolerance) * F.col("s11") * F.col("s22"))
    return s.select(
        "shipping_mode",
        F.col("train_rows").cast("long"),
        F.when(ok, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det).alias("base_rate_fit"),
        F.when(ok, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det).alias("weight_rate_fit"),
    )


RATE_CARD_FIT_SQL_BODY = """
WITH lk AS (SELECT origin_region, destination_region, km FROM (
              SELECT origin AS origin_region, destination AS destination_region, km, 0 AS p FROM lanes
              UNION ALL SELECT destination, origin, km, 1 FROM lanes)
            QUALIFY row_number() OVER (PARTITION BY origin_region, destination_region ORDER BY p) = 1),
     t AS (SELECT c.shipping_mode, CAST(lk.km AS DOUBLE) AS x1, CAST(lk.km AS DOUBLE) * c.weight_kg AS x2,
                  c.freight_cost AS y
           FROM clean_orders c
           JOIN service_modes m ON m.shipping_mode = c.shipping_mode AND m.surcharge IS NULL
           JOIN lk ON lk.origin_region = c.origin_region AND lk.destination_region = c.destination_region
           WHERE c.freight_cost IS NOT NULL AND c.weight_kg IS NOT NULL),
     s AS (SELECT shipping_mode, count(*) AS train_rows, sum(x1 * x1) AS s11, sum(x1 * x2) AS s12,
                  sum(x2 * x2) AS s22, sum(x1 * y) AS s1y, sum(x2 * y) AS s2y FROM t GROUP BY shipping_mode)
SELECT shipping_mode, train_rows,
       CASE WHEN train_rows >= 2 AND abs(s11 * s22 - s12 * s12) > 1e-12 * s11 * s22
            THEN (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END AS base_rate_fit,
       CASE WHEN train_rows >= 2 AND abs(s11 * s22 - s12 * s12) > 1e-12 * s11 * s22
            THEN (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END AS weight_rate_fit
FROM s
"""

RATE_CARD_FIT_SQL = with_cleaning_steps(RATE_CARD_FIT_SQL_BODY)


def _risk_features(df: DataFrame) -> DataFrame:
    return df.select(
        "order_id",
        F.coalesce(F.col("shipping_mode"), F.lit("(none)")).alias("mode"),
        F.coalesce(F.col("carrier"), F.lit("(none)")).alias("carrier_f"),
        F.concat_ws(" -> ", F.coalesce(F.col("origin_region"), F.lit("?")), F.coalesce(F.col("destination_region"), F.lit("?"))).alias("lane"),
        F.concat_ws(" | ", F.coalesce(F.col("carrier"), F.lit("(none)")),
                    F.coalesce(F.col("origin_region"), F.lit("?")),
                    F.coalesce(F.col("destination_region"), F.lit("?"))).alias("carrier_lane"),
        F.log1p(F.coalesce(F.col("weight_kg"), F.lit(0.0))).alias("log_weight"),
        F.month("order_date").cast("string").alias("month_of_year"),
        month_label().alias("order_month"),
        F.when(F.col("actual_delivery_date").isNotNull(), (~on_time()).cast("int")).alias("late"),
        F.when(F.col("actual_delivery_date").isNull(), F.lit("open"))
        .when(hash_uniform(7, "risk-split", "order_id") < 0.2, F.lit("test"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def late_risk_scores(
    clean: DataFrame, regs: tuple[float, ...] = (0.01, 0.1, 1.0), max_iter: int = 50, seed: int = 7
) -> DataFrame:
    """Fit a logistic regression of late delivery on mode, carrier, lane, carrier on lane,
    weight and month of year over a seeded 80% of delivered orders, and score every order.

    Training is Spark ML's distributed optimiser over sparse one-hot features,
    so it runs where the data is; categories unseen in training score as the
    base level.  The L2 strength is chosen from ``regs`` by log loss on a
    validation part of the training orders, since many lanes and carrier-lane
    pairs have few orders and an unregularised fit would chase their noise.

    Returns (order_id, split, late, risk): split is 'train', 'test' (held out,
    for evaluation) or 'open' (in transit, the orders one would act on).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    feats = _risk_features(clean)
    cats = ["mode", "carrier_f", "lane", "carrier_lane", "month_of_year"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["log_weight"], outputCol="features"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter)
    stages.append(lr)
    train = feats.filter(F.col("split") == "train").withColumn("label", F.col("late").cast("double"))
    search = TrainValidationSplit(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(regs)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"),
        trainRatio=0.8,
        seed=seed,
    )
    model = search.fit(train).bestModel
    scored = model.transform(feats.withColumn("label", F.col("late").cast("double")))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "order_id", "split", F.col("late").cast("int").alias("late"),
        vector_to_array("probability")[1].alias("risk"),
    )
