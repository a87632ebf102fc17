"""Cleaning the raw order feed.

The feed holds several versions of an order; the current state of an order is
its version with the latest ``ingested_at``.  Six rules then run in a fixed
order, each on the previous rule's output:

1. drop rows delivered strictly before they were ordered (in transit stays);
2. fill a NULL segment with the most frequent segment (lowest text on ties);
3. weight above 50,000 kg becomes the median of the other weights;
4. a negative cost becomes its absolute value;
5. cost above 1,000,000 becomes the median of normal costs of its (mode,
   carrier), else of all normal costs; rows with a NULL mode or carrier keep it;
6. a NULL cost becomes the median cost of its (mode, carrier) after rule 5,
   else the overall median after rule 5; NULL mode or carrier stays NULL.

Each rule is available on its own (``drop_out_of_order``, ``impute_mode``,
``replace_outliers``, ``fix_sign``, ``impute_median``).  ``CleaningRun`` runs
all six with one shared set of statistics: every statistic depends only on the
table after rule 1, which is staged once, so the dedup shuffle runs once and
the final table is a single projection over broadcast statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipstats.functions.medians import exact_median_value, exact_medians
from shipstats.functions.smalltables import join_small, materialize_small
from shipstats.schema import CLEAN_COLUMNS, DOUBLE_COLUMNS, MOVEMENT_COLUMNS, RAW_COLUMNS
from shipstats.sources.storage import stage

# Heaviest plausible truck load in kg, and highest plausible freight bill in INR;
# values strictly above them are repaired.
WEIGHT_LIMIT = 50_000.0
COST_LIMIT = 1_000_000.0
COST_GROUP = ["shipping_mode", "carrier"]


# ---------------------------------------------------------------- versions


# Keys with a larger share of the rows than this are thinned out before the shuffle.
FREQUENT_SHARE = 0.001
# Rows of the feed that one task sorts to find the current orders; about 60 MB in memory.
ROWS_A_PART = 250_000


def newest_rows(df: DataFrame, key: str = "order_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Planned as a top-1 per key on both sides of a shuffle, or as one without a
    shuffle where the rows of a key already lie together.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def latest_versions(df: DataFrame, key: str = "order_id", order: str = "ingested_at", partitions: int | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``; dealt by key to ``partitions`` if given.

    A top-1 before the shuffle sorts whatever a task reads, which for whole input
    splits means sorting on disk.  Only NULL and the keys that may be frequent, at
    most 1 / ``FREQUENT_SHARE`` of them, go through it, so that none lands whole in
    one task; all other rows are first sorted after the shuffle, in its smaller parts.
    """
    found = df.stat.freqItems([key], FREQUENT_SHARE).first()[0]
    frequent = F.col(key).isNull() | F.col(key).isin([k for k in found or () if k is not None])
    thinned = newest_rows(df.filter(frequent), key, order).unionByName(df.filter(~frequent))
    return newest_rows(thinned.repartition(*([partitions] if partitions else []), key), key, order)


def current_orders(raw: DataFrame) -> DataFrame:
    """Current state of every order: its latest ingested version, 13 columns.

    The feed's row count decides the number of parts after the shuffle, so that a
    part still fits a task's memory when the feed grows; Spark deals out small feeds.
    """
    parts = raw.count() // ROWS_A_PART
    return latest_versions(raw, partitions=parts if parts > 1 else None).select(*RAW_COLUMNS)


# ---------------------------------------------------------------- rule 1


def out_of_order(earlier: str = "order_date", later: str = "actual_delivery_date") -> Column:
    """True when ``later`` is strictly before ``earlier``; false when either is NULL."""
    return F.coalesce(F.col(later) < F.col(earlier), F.lit(False))


def drop_out_of_order(df: DataFrame, earlier: str = "order_date", later: str = "actual_delivery_date") -> DataFrame:
    return df.filter(~out_of_order(earlier, later))


# ---------------------------------------------------------------- rule 2


def most_frequent(df: DataFrame, c: str):
    """Most frequent non-NULL value of ``c`` (exact text); lowest value on ties; None if none.

    A grouped count followed by a top-1, so no task holds all distinct values.
    """
    top = (
        df.filter(F.col(c).isNotNull())
        .groupBy(c)
        .count()
        .orderBy(F.col("count").desc(), F.col(c).asc())
        .limit(1)
        .collect()
    )
    return top[0][c] if top else None


def impute_mode(df: DataFrame, c: str = "customer_segment") -> DataFrame:
    value = most_frequent(df, c)
    return df.withColumn(c, F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)))


# ---------------------------------------------------------------- rules 3 and 5


def _keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def replace_outliers(
    df: DataFrame,
    c: str,
    above: float,
    by: list[str] | tuple[str, ...] = (),
    null_key_is_group: bool = False,
) -> DataFrame:
    """Replace values strictly above ``above`` with the median of the values at most ``above``.

    With ``by`` the median is taken within the row's group, falling back to the
    overall median when the group has no such value.  Rows with a NULL key keep
    their value unless ``null_key_is_group``, in which case NULL is a group.
    """
    by = list(by)
    donors = df.filter(F.col(c).isNotNull() & (F.col(c) <= F.lit(above)))
    overall = exact_median_value(donors, c)
    replacement: Column = F.lit(overall).cast("double")
    out = df
    if by:
        groups = materialize_small(
            exact_medians(donors, c, by).select(*by, F.col("median").alias("__group_median"))
        )
        out = join_small(df, groups, by, how="left", null_safe=null_key_is_group)
        replacement = F.coalesce(F.col("__group_median"), replacement)
    hit = F.col(c) > F.lit(above)
    if by and not null_key_is_group:
        hit = hit & _keys_present(by)
    return out.withColumn(c, F.when(hit, replacement).otherwise(F.col(c))).select(*df.columns)


# ---------------------------------------------------------------- rule 4


def fix_sign(df: DataFrame, c: str = "freight_cost") -> DataFrame:
    return df.withColumn(c, F.when(F.col(c) < 0, F.abs(F.col(c))).otherwise(F.col(c)))


# ---------------------------------------------------------------- rule 6


def impute_median(df: DataFrame, c: str, by: list[str] | tuple[str, ...]) -> DataFrame:
    """Fill NULL ``c`` with the median of its group (exact text keys), else the overall median.

    Both medians come from the input as given.  Rows with a NULL key stay NULL.
    """
    by = list(by)
    donors = df.filter(F.col(c).isNotNull())
    overall = exact_median_value(donors, c)
    groups = materialize_small(exact_medians(donors, c, by).select(*by, F.col("median").alias("__group_median")))
    joined = join_small(df, groups, by, how="left")
    filled = F.when(
        F.col(c).isNull() & _keys_present(by),
        F.coalesce(F.col("__group_median"), F.lit(overall).cast("double")),
    ).otherwise(F.col(c))
    return joined.withColumn(c, filled).select(*df.columns)


# ---------------------------------------------------------------- profiles


def null_profile(df: DataFrame, stage_name: str) -> DataFrame:
    """(stage, column_name, null_count, row_count) for every column; NaN counts as NULL."""
    counts = []
    for name in df.columns:
        missing = F.col(name).isNull()
        if name in DOUBLE_COLUMNS:
            missing = missing | F.isnan(F.col(name))
        counts.append(F.count_if(missing).alias(name))
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(name).alias("column_name"), F.col(name).alias("null_count"))
            for i, name in enumerate(df.columns)
        ]
    )
    return one.select(F.col("__rows").alias("row_count"), F.explode(entries).alias("e")).select(
        F.lit(stage_name).alias("stage"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.null_count").cast("long").alias("null_count"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def data_rules() -> list[tuple[str, Column]]:
    """(rule name, predicate) for every data rule; a NULL value breaks no comparison rule."""
    return [
        ("delivered_before_order", F.coalesce(F.col("actual_delivery_date") < F.col("order_date"), F.lit(False))),
        ("null_segment", F.col("customer_segment").isNull()),
        ("weight_outlier", F.coalesce(F.col("weight_kg") > F.lit(WEIGHT_LIMIT), F.lit(False))),
        ("negative_cost", F.coalesce(F.col("freight_cost") < 0, F.lit(False))),
        ("extreme_cost", F.coalesce(F.abs(F.col("freight_cost")) > F.lit(COST_LIMIT), F.lit(False))),
        ("null_cost", F.col("freight_cost").isNull()),
        ("null_mode_or_carrier", F.col("shipping_mode").isNull() | F.col("carrier").isNull()),
    ]


def validation_violations(raw: DataFrame) -> DataFrame:
    """One row per (order_id, ingested_at, rule) for each data rule a stored row breaks.

    Exact repeats count once.  Rules are checked in one projection and exploded,
    so the only shuffle is the dedup of repeated rows.
    """
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in data_rules()]),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select("order_id", "ingested_at", F.explode(broken).alias("rule"))
        .dropDuplicates(["order_id", "ingested_at", "rule"])
    )


def duplicate_order_versions(raw: DataFrame) -> DataFrame:
    """Orders stored more than once: rows, versions, arrival span and whether delivery or cost changed.

    Two aggregation levels, each combined map-side before its shuffle: exact
    re-sends collapse per (order, arrival), then versions collapse per order, so
    an order re-sent millions of times never lands whole in one task.
    "Changed" means more than one distinct value with NULL as a value of its
    own: the non-NULL values differ, or NULL and non-NULL values are both present.
    """
    per_version = (
        raw.select("order_id", "ingested_at", "actual_delivery_date", "freight_cost")
        .groupBy("order_id", "ingested_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("actual_delivery_date").alias("a_min"), F.max("actual_delivery_date").alias("a_max"),
            F.count("actual_delivery_date").alias("a_n"),
            F.min("freight_cost").alias("c_min"), F.max("freight_cost").alias("c_max"),
            F.count("freight_cost").alias("c_n"),
        )
    )
    per_order = per_version.groupBy("order_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min("a_min").alias("a_min"), F.max("a_max").alias("a_max"), F.sum("a_n").alias("a_n"),
        F.min("c_min").alias("c_min"), F.max("c_max").alias("c_max"), F.sum("c_n").alias("c_n"),
    )

    def changed(lo: str, hi: str, n: str) -> Column:
        mixed = (F.col(n) > 0) & (F.col(n) < F.col("row_count"))
        return F.coalesce(F.col(lo) != F.col(hi), F.lit(False)) | mixed

    return per_order.filter(F.col("row_count") > 1).select(
        "order_id",
        F.col("row_count").cast("long"),
        F.col("version_count").cast("long"),
        "first_ingested_at",
        "last_ingested_at",
        changed("a_min", "a_max", "a_n").alias("actual_changed"),
        changed("c_min", "c_max", "c_n").alias("cost_changed"),
    )


# ---------------------------------------------------------------- the full run

AUDIT_RULES = [
    "rows_in",
    "chronology_violation",
    "null_segment",
    "weight_outlier",
    "negative_cost",
    "extreme_cost",
    "null_cost",
    "rows_out",
]


@dataclass
class CleaningRun:
    """All six rules over the current orders, with statistics computed once.

    ``stage_input`` writes the current orders (with their rule-1 flag) once to
    the scratch area so that every statistic and the final projection scan a
    staged copy instead of re-running the dedup.  ``approximate`` replaces the
    exact medians with one-pass sketch medians (rank within n / 10,000 of the
    middle), for tables where the exact median's extra passes are too costly.
    """

    raw: DataFrame
    stage_input: bool = True
    approximate: bool = False
    weight_limit: float = WEIGHT_LIMIT
    cost_limit: float = COST_LIMIT
    _cache: dict = field(default_factory=dict, repr=False)

    @cached_property
    def flagged(self) -> DataFrame:
        cur = current_orders(self.raw).withColumn("__dropped", out_of_order())
        return stage(cur, "current-orders") if self.stage_input else cur

    @cached_property
    def kept(self) -> DataFrame:
        """Rule 1 output (13 columns)."""
        return self.flagged.filter(~F.col("__dropped")).select(*RAW_COLUMNS)

    @cached_property
    def segment_mode(self):
        return most_frequent(self.kept, "customer_segment")

    def _abs_cost(self) -> Column:
        return F.abs(F.col("freight_cost"))

    @cached_property
    def medians(self) -> DataFrame:
        """Every median the rules need, from one exact-median run over a long projection:
        series 'weight' (weights at most the limit), 'cost' (all donor costs) and
        'cost_group' (donor costs per mode and carrier, both non-NULL)."""
        w = F.col("weight_kg")
        c = self._abs_cost()
        keyed = _keys_present(COST_GROUP)
        no_key = F.lit(None).cast("string")
        entries = F.array(
            F.struct(F.lit("weight").alias("series"), no_key.alias("shipping_mode"), no_key.alias("carrier"),
                     F.when(w <= F.lit(self.weight_limit), w).alias("v")),
            F.struct(F.lit("cost").alias("series"), no_key.alias("shipping_mode"), no_key.alias("carrier"),
                     F.when(c <= F.lit(self.cost_limit), c).alias("v")),
            F.struct(F.lit("cost_group").alias("series"),
                     F.when(keyed, F.col("shipping_mode")).alias("shipping_mode"),
                     F.when(keyed, F.col("carrier")).alias("carrier"),
                     F.when(keyed & (c <= F.lit(self.cost_limit)), c).alias("v")),
        )
        long = self.kept.select(F.explode(entries).alias("e")).select("e.*").filter(F.col("v").isNotNull())
        keys = ["series", *COST_GROUP]
        if self.approximate:
            sketch = long.groupBy(*keys).agg(
                F.count(F.lit(1)).alias("value_count"), F.percentile_approx("v", 0.5, 10_000).alias("median")
            )
            return materialize_small(sketch)
        return materialize_small(exact_medians(long, "v", keys))

    @cached_property
    def _overall_medians(self) -> dict:
        return {r["series"]: r["median"] for r in self.medians.filter(F.col("series") != "cost_group").collect()}

    @property
    def weight_median(self):
        return self._overall_medians.get("weight")

    @property
    def donor_median(self):
        return self._overall_medians.get("cost")

    @cached_property
    def cost_groups(self) -> DataFrame:
        """Per (mode, carrier): donor median, donor, extreme and NULL counts, and the group's
        median after rule 5 (adding copies of a median leaves it unchanged, so it is the donor
        median, or the overall donor median for a group whose extremes were all replaced)."""
        keyed = self.kept.filter(_keys_present(COST_GROUP))
        c = self._abs_cost()
        counts = keyed.groupBy(*COST_GROUP).agg(
            F.count_if(c <= F.lit(self.cost_limit)).alias("donor_count"),
            F.count_if(c > F.lit(self.cost_limit)).alias("extreme_count"),
            F.count_if(c.isNull()).alias("null_cost_count"),
        )
        med = self.medians.filter(F.col("series") == "cost_group").select(
            *COST_GROUP, F.col("median").alias("donor_median")
        )
        table = join_small(counts, med, COST_GROUP)
        after5 = F.coalesce(
            F.col("donor_median"),
            F.when(F.col("extreme_count") > 0, F.lit(self.donor_median).cast("double")),
        )
        return materialize_small(table.withColumn("median_after_repair", after5))

    def _with_groups(self, df: DataFrame) -> DataFrame:
        return join_small(df, self.cost_groups.select(*COST_GROUP, "donor_median", "median_after_repair"), COST_GROUP)

    def _keys_present(self) -> Column:
        return _keys_present(COST_GROUP)

    def _cost_after_repair(self) -> Column:
        c = self._abs_cost()
        repaired = F.coalesce(F.col("donor_median"), F.lit(self.donor_median).cast("double"))
        return F.when((c > F.lit(self.cost_limit)) & self._keys_present(), repaired).otherwise(c)

    @cached_property
    def repaired_median(self):
        """Overall median cost after rule 5; only needed when some group has no cost at all."""
        if self.cost_groups.filter((F.col("null_cost_count") > 0) & F.col("median_after_repair").isNull()).isEmpty():
            return None
        costs = self._with_groups(self.kept).select(self._cost_after_repair().alias("c"))
        return exact_median_value(costs, "c")

    @cached_property
    def movements(self) -> DataFrame:
        """The clean orders without the columns that rules 2 to 6 repair, so no statistic is computed for them."""
        return self.kept.select(*MOVEMENT_COLUMNS)

    def through(self, step: int) -> DataFrame:
        """Output of rules 1..``step`` (13 columns), for step in 1..6."""
        df = self.kept
        if step >= 2:
            df = df.withColumn(
                "customer_segment",
                F.coalesce(F.col("customer_segment"), F.lit(self.segment_mode).cast("string")),
            )
        if step >= 3:
            w = F.col("weight_kg")
            df = df.withColumn(
                "weight_kg",
                F.when(w > F.lit(self.weight_limit), F.lit(self.weight_median).cast("double")).otherwise(w),
            )
        if step >= 4:
            df = df.withColumn("freight_cost", self._abs_cost())
        if step >= 5:
            df = self._with_groups(df).withColumn("freight_cost", self._cost_after_repair())
        if step >= 6:
            fill = F.coalesce(F.col("median_after_repair"), F.lit(self.repaired_median).cast("double"))
            df = df.withColumn(
                "freight_cost",
                F.when(F.col("freight_cost").isNull() & self._keys_present(), fill).otherwise(
                    F.col("freight_cost")
                ),
            )
        return df.select(*RAW_COLUMNS)

    @cached_property
    def table(self) -> DataFrame:
        """The clean order table: 12 columns."""
        return self.through(6).select(*CLEAN_COLUMNS)

    def audit(self) -> DataFrame:
        """Rows each rule touches, each counted on the table as it stands at that step."""
        kept = ~F.col("__dropped")
        c = self._abs_cost()
        df = self._with_groups(self.flagged)
        after5 = self._cost_after_repair()
        one = df.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("__dropped")).alias("chronology_violation"),
            F.count_if(kept & F.col("customer_segment").isNull()).alias("null_segment"),
            F.count_if(kept & (F.col("weight_kg") > F.lit(self.weight_limit))).alias("weight_outlier"),
            F.count_if(kept & (F.col("freight_cost") < 0)).alias("negative_cost"),
            F.count_if(kept & (c > F.lit(self.cost_limit))).alias("extreme_cost"),
            F.count_if(kept & after5.isNull()).alias("null_cost"),
            F.count_if(kept).alias("rows_out"),
        )
        entries = F.array(
            *[F.struct(F.lit(i).alias("step"), F.lit(r).alias("rule"), F.col(r).alias("row_count"))
              for i, r in enumerate(AUDIT_RULES)]
        )
        return one.select(F.explode(entries).alias("e")).select(
            F.col("e.step").cast("int").alias("step"),
            F.col("e.rule").alias("rule"),
            F.col("e.row_count").cast("long").alias("row_count"),
        )

    def cost_medians(self) -> DataFrame:
        """Per (mode, carrier) donor medians used by rule 5, with donor, extreme and NULL counts."""
        return self.cost_groups.select(
            *COST_GROUP,
            F.col("donor_count").cast("long"),
            F.col("donor_median").alias("median_cost"),
            F.col("extreme_count").cast("long"),
            F.col("null_cost_count").cast("long"),
        )


def clean_orders(raw: DataFrame, stage_input: bool = True) -> DataFrame:
    """Raw feed -> clean order table (12 columns)."""
    return CleaningRun(raw, stage_input=stage_input).table


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement reads the table ``freight_orders`` and states the same result
# declaratively; tests compare the operators with it.

CURRENT_ORDERS_SQL = """
SELECT order_id, order_date, shipping_mode, carrier, origin_region, destination_region,
       CASE WHEN isnan(order_value) THEN NULL ELSE order_value END AS order_value,
       CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
       customer_segment, promised_delivery_date, actual_delivery_date,
       CASE WHEN isnan(freight_cost) THEN NULL ELSE freight_cost END AS freight_cost,
       ingested_at
FROM freight_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
"""

CLEANING_STEPS_SQL = f"""
cur AS ({CURRENT_ORDERS_SQL}),
s1 AS (SELECT * FROM cur WHERE NOT coalesce(actual_delivery_date < order_date, false)),
seg AS (SELECT customer_segment AS s FROM s1 WHERE customer_segment IS NOT NULL
        GROUP BY customer_segment ORDER BY count(*) DESC, customer_segment ASC LIMIT 1),
s2 AS (SELECT * REPLACE (coalesce(customer_segment, (SELECT s FROM seg)) AS customer_segment) FROM s1),
wmed AS (SELECT median(weight_kg) AS m FROM s2 WHERE weight_kg <= 50000),
s3 AS (SELECT * REPLACE (CASE WHEN weight_kg > 50000 THEN (SELECT m FROM wmed) ELSE weight_kg END AS weight_kg)
       FROM s2),
s4 AS (SELECT * REPLACE (abs(freight_cost) AS freight_cost) FROM s3),
g5 AS (SELECT shipping_mode, carrier, median(freight_cost) AS m FROM s4
       WHERE freight_cost <= 1000000 GROUP BY shipping_mode, carrier),
o5 AS (SELECT median(freight_cost) AS m FROM s4 WHERE freight_cost <= 1000000),
s5 AS (SELECT s4.* REPLACE (
         CASE WHEN s4.freight_cost > 1000000 AND s4.shipping_mode IS NOT NULL AND s4.carrier IS NOT NULL
              THEN coalesce(g5.m, (SELECT m FROM o5)) ELSE s4.freight_cost END AS freight_cost)
       FROM s4 LEFT JOIN g5 ON g5.shipping_mode = s4.shipping_mode AND g5.carrier = s4.carrier),
g6 AS (SELECT shipping_mode, carrier, median(freight_cost) AS m FROM s5
       WHERE freight_cost IS NOT NULL GROUP BY shipping_mode, carrier),
o6 AS (SELECT median(freight_cost) AS m FROM s5 WHERE freight_cost IS NOT NULL),
s6 AS (SELECT s5.* REPLACE (
         CASE WHEN s5.freight_cost IS NULL AND s5.shipping_mode IS NOT NULL AND s5.carrier IS NOT NULL
              THEN coalesce(g6.m, (SELECT m FROM o6)) ELSE s5.freight_cost END AS freight_cost)
       FROM s5 LEFT JOIN g6 ON g6.shipping_mode = s5.shipping_mode AND g6.carrier = s5.carrier),
clean_orders AS (SELECT order_id, order_date, shipping_mode, carrier, origin_region, destination_region,
       order_value, weight_kg, customer_segment, promised_delivery_date, actual_delivery_date, freight_cost
       FROM s6)
"""


def with_cleaning_steps(body: str) -> str:
    """Prefix a statement with the cleaning CTEs (cur, s1..s6, clean_orders)."""
    body = body.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {CLEANING_STEPS_SQL.strip()},\n{body[4:].lstrip()}"
    return f"WITH {CLEANING_STEPS_SQL.strip()}\n{body}"


CLEAN_ORDERS_SQL = with_cleaning_steps("SELECT * FROM clean_orders")
RAW_ORDERS_SQL = """
SELECT order_id, order_date, shipping_mode, carrier, origin_region, destination_region,
       CASE WHEN isnan(order_value) THEN NULL ELSE order_value END AS order_value,
       CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
       customer_segment, promised_delivery_date, actual_delivery_date,
       CASE WHEN isnan(freight_cost) THEN NULL ELSE freight_cost END AS freight_cost, ingested_at
FROM freight_orders
"""
MONTHLY_PARTITIONS_SQL = with_cleaning_steps("SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM clean_orders")
DROP_CHRONOLOGY_VIOLATIONS_SQL = with_cleaning_steps("SELECT * FROM s1")
IMPUTE_SEGMENT_MODE_SQL = with_cleaning_steps("SELECT * FROM s2")
REPAIR_WEIGHT_OUTLIERS_SQL = with_cleaning_steps("SELECT * FROM s3")
FIX_NEGATIVE_COSTS_SQL = with_cleaning_steps("SELECT * FROM s4")
REPAIR_COST_OUTLIERS_SQL = with_cleaning_steps("SELECT * FROM s5")
IMPUTE_MISSING_COSTS_SQL = with_cleaning_steps("SELECT * FROM s6")

CLEANING_AUDIT_SQL = with_cleaning_steps("""
SELECT * FROM (VALUES
  (0, 'rows_in', (SELECT count(*) FROM cur)),
  (1, 'chronology_violation', (SELECT count(*) FROM cur) - (SELECT count(*) FROM s1)),
  (2, 'null_segment', (SELECT count(*) FROM s1 WHERE customer_segment IS NULL)),
  (3, 'weight_outlier', (SELECT count(*) FROM s2 WHERE weight_kg > 50000)),
  (4, 'negative_cost', (SELECT count(*) FROM s3 WHERE freight_cost < 0)),
  (5, 'extreme_cost', (SELECT count(*) FROM s4 WHERE freight_cost > 1000000)),
  (6, 'null_cost', (SELECT count(*) FROM s5 WHERE freight_cost IS NULL)),
  (7, 'rows_out', (SELECT count(*) FROM s6))
) AS t(step, rule, row_count)
""")

COST_MEDIANS_BY_MODE_CARRIER_SQL = with_cleaning_steps("""
SELECT shipping_mode, carrier,
       count(*) FILTER (WHERE freight_cost <= 1000000) AS donor_count,
       median(freight_cost) FILTER (WHERE freight_cost <= 1000000) AS median_cost,
       count(*) FILTER (WHERE freight_cost > 1000000) AS extreme_count,
       count(*) FILTER (WHERE freight_cost IS NULL) AS null_cost_count
FROM s4 WHERE shipping_mode IS NOT NULL AND carrier IS NOT NULL
GROUP BY shipping_mode, carrier
""")

NULL_PROFILE_SQL = with_cleaning_steps("""
SELECT 'raw' AS stage, column_name, null_count, row_count FROM (
  UNPIVOT (SELECT count(*) AS row_count,
                  count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  count(*) FILTER (WHERE order_date IS NULL) AS order_date,
                  count(*) FILTER (WHERE shipping_mode IS NULL) AS shipping_mode,
                  count(*) FILTER (WHERE carrier IS NULL) AS carrier,
                  count(*) FILTER (WHERE origin_region IS NULL) AS origin_region,
                  count(*) FILTER (WHERE destination_region IS NULL) AS destination_region,
                  count(*) FILTER (WHERE order_value IS NULL OR isnan(order_value)) AS order_value,
                  count(*) FILTER (WHERE weight_kg IS NULL OR isnan(weight_kg)) AS weight_kg,
                  count(*) FILTER (WHERE customer_segment IS NULL) AS customer_segment,
                  count(*) FILTER (WHERE promised_delivery_date IS NULL) AS promised_delivery_date,
                  count(*) FILTER (WHERE actual_delivery_date IS NULL) AS actual_delivery_date,
                  count(*) FILTER (WHERE freight_cost IS NULL OR isnan(freight_cost)) AS freight_cost,
                  count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
           FROM freight_orders)
  ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'clean' AS stage, column_name, null_count, row_count FROM (
  UNPIVOT (SELECT count(*) AS row_count,
                  count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  count(*) FILTER (WHERE order_date IS NULL) AS order_date,
                  count(*) FILTER (WHERE shipping_mode IS NULL) AS shipping_mode,
                  count(*) FILTER (WHERE carrier IS NULL) AS carrier,
                  count(*) FILTER (WHERE origin_region IS NULL) AS origin_region,
                  count(*) FILTER (WHERE destination_region IS NULL) AS destination_region,
                  count(*) FILTER (WHERE order_value IS NULL) AS order_value,
                  count(*) FILTER (WHERE weight_kg IS NULL) AS weight_kg,
                  count(*) FILTER (WHERE customer_segment IS NULL) AS customer_segment,
                  count(*) FILTER (WHERE promised_delivery_date IS NULL) AS promised_delivery_date,
                  count(*) FILTER (WHERE actual_delivery_date IS NULL) AS actual_delivery_date,
                  count(*) FILTER (WHERE freight_cost IS NULL) AS freight_cost
           FROM clean_orders)
  ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count)
""")

VALIDATION_VIOLATIONS_SQL = """
WITH r AS (SELECT DISTINCT order_id, ingested_at, order_date, actual_delivery_date, customer_segment,
                  weight_kg, freight_cost, shipping_mode, carrier FROM freight_orders)
SELECT DISTINCT order_id, ingested_at, rule FROM (
  SELECT order_id, ingested_at, 'delivered_before_order' AS rule FROM r WHERE actual_delivery_date < order_date
  UNION ALL SELECT order_id, ingested_at, 'null_segment' FROM r WHERE customer_segment IS NULL
  UNION ALL SELECT order_id, ingested_at, 'weight_outlier' FROM r WHERE weight_kg > 50000
  UNION ALL SELECT order_id, ingested_at, 'negative_cost' FROM r WHERE freight_cost < 0
  UNION ALL SELECT order_id, ingested_at, 'extreme_cost' FROM r WHERE abs(freight_cost) > 1000000
  UNION ALL SELECT order_id, ingested_at, 'null_cost' FROM r WHERE freight_cost IS NULL OR isnan(freight_cost)
  UNION ALL SELECT order_id, ingested_at, 'null_mode_or_carrier' FROM r WHERE shipping_mode IS NULL OR carrier IS NULL
)
"""

REPAIR_WEIGHT_BY_SEGMENT_SQL = with_cleaning_steps("""
, gw AS (SELECT customer_segment, median(weight_kg) AS m FROM s2 WHERE weight_kg <= 50000 GROUP BY customer_segment)
SELECT s2.order_id, s2.customer_segment,
       CASE WHEN s2.weight_kg > 50000 THEN coalesce(gw.m, (SELECT m FROM wmed)) ELSE s2.weight_kg END AS weight_kg
FROM s2 LEFT JOIN gw ON gw.customer_segment IS NOT DISTINCT FROM s2.customer_segment
""".replace("\n, gw AS", "WITH gw AS", 1))

DUPLICATE_ORDER_VERSIONS_SQL = """
SELECT order_id, count(*) AS row_count, count(DISTINCT ingested_at) AS version_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT coalesce(CAST(actual_delivery_date AS VARCHAR), '<null>')) > 1 AS actual_changed,
       count(DISTINCT coalesce(CAST(freight_cost AS VARCHAR), '<null>')) > 1 AS cost_changed
FROM freight_orders GROUP BY order_id HAVING count(*) > 1
"""
