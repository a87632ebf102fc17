"""Declared schemas of the freight tables.

Types are never inferred: every reader applies these schemas, so a file whose
columns do not match fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("origin_region", T.StringType()),
        T.StructField("destination_region", T.StringType()),
        T.StructField("order_value", T.DoubleType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("promised_delivery_date", T.DateType()),
        T.StructField("actual_delivery_date", T.DateType()),
        T.StructField("freight_cost", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The clean order table drops the feed's arrival stamp.
CLEAN_COLUMNS = RAW_COLUMNS[:-1]
CLEAN_SCHEMA = T.StructType(RAW_SCHEMA.fields[:-1])

# Clean columns whose values are as received: only the choice of rows is cleaned.
MOVEMENT_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("customer_segment", "weight_kg", "freight_cost")]

DOUBLE_COLUMNS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

LANES_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("km", T.IntegerType()),
    ]
)

SERVICE_MODES_SCHEMA = T.StructType(
    [
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("sla_days", T.IntegerType()),
        T.StructField("base_rate", T.DoubleType()),
        T.StructField("weight_rate", T.DoubleType()),
        T.StructField("surcharge", T.DoubleType()),
        T.StructField("value_floor_pct", T.DoubleType()),
        T.StructField("value_cap_pct", T.DoubleType()),
    ]
)

LANE = ["origin_region", "destination_region"]
