"""Landing raw order files as a typed table.

Parquet files are read with the declared schema.  CSV files are read as text
with a header line and every field is parsed against its declared type; a row
with a field that does not parse (a malformed date, a word in a number column,
a line with the wrong number of fields) goes to a quarantine with its raw text
and a reason instead of being silently set to NULL.  Empty fields and NaN
become NULL; text is kept byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.schema import RAW_SCHEMA
from shipstats.sources.csvio import CSV_OPTIONS, EMPTY_MARK
from shipstats.sources.tables import conform

CORRUPT, ONLY = "_corrupt_record", "_only_field"


@dataclass
class Landed:
    typed: DataFrame
    quarantine: DataFrame


# Exact forms of the typed fields; a cast alone also takes "2024-10" or "12.5d".
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"
NUMBER_FORM = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$"
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_FORMS = {T.DateType(): DATE_FORM, T.DoubleType(): NUMBER_FORM, T.TimestampType(): TIMESTAMP_FORM}


def _parse(c: str, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.col(c)
    return F.when(F.col(c).rlike(_FORMS[dtype]), F.col(c).try_cast(dtype))


def _field_count(line):
    """Fields of a raw record: separators outside quotes, plus one."""
    return F.length(F.regexp_replace(F.regexp_replace(line, '"[^"]*"', ""), "[^,]", "")) + 1


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> Landed:
    names = schema.fieldNames()
    options = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK, "mode": "PERMISSIVE"}
    # Spark keeps the raw text of records that do not fit the schema.  One field fits none but a line without separators, which is its own text.
    raw = (spark.read.options(**options).option("columnNameOfCorruptRecord", CORRUPT).option("enforceSchema", "true")
           .schema(f"{ONLY} string, {CORRUPT} string").csv(path).select(ONLY, CORRUPT))
    line = raw.select(F.regexp_replace(F.coalesce(CORRUPT, ONLY), r"\r?\n$", "").alias("raw_text")).where("raw_text is not null")
    parsed = line.withColumn("__f", F.from_csv("raw_text", ", ".join(f"{n} string" for n in names), options))
    text = parsed.select("raw_text", *[F.when(F.col(f"__f.{n}") != F.lit(EMPTY_MARK), F.col(f"__f.{n}")).when(F.col(f"__f.{n}").isNotNull(), F.lit("")).alias(n) for n in names])
    typed = {f.name: _parse(f.name, f.dataType) for f in schema.fields}
    bad = F.array_compact(F.array(*[F.when(F.col(n).isNotNull() & typed[n].isNull(), F.lit(n)) for n in names]))
    checked = text.withColumn("reason", F.when(_field_count(F.col("raw_text")) != len(names), F.lit("malformed line")).when(
        F.size(bad) > 0, F.concat(F.lit("unparseable: "), F.array_join(bad, ", "))))
    rows = conform(checked.filter(F.col("reason").isNull()).select(*[typed[n].alias(n) for n in names]))
    return Landed(rows, checked.filter(F.col("reason").isNotNull()).select("raw_text", "reason"))


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> Landed:
    typed = conform(spark.read.schema(schema).parquet(path))
    empty = spark.createDataFrame([], "raw_text string, reason string")
    return Landed(typed, empty)


def land_orders(spark: SparkSession, path: str, fmt: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Read ``path`` (``parquet`` or ``csv``), write the typed rows and the quarantine, return the typed table."""
    landed = read_csv_checked(spark, path) if fmt == "csv" else read_parquet_checked(spark, path)
    landed.typed.write.mode("overwrite").parquet(out_path)
    landed.quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(RAW_SCHEMA).parquet(out_path)
