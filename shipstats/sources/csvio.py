"""CSV export that reads back to the same values.

One header line, comma separator, NULL as an empty field and an empty string
as "", dates as yyyy-MM-dd, timestamps with microseconds and offset, doubles in
Java's shortest round-trip form, fields quoted when they hold a comma, quote or
line break (quotes doubled), UTF-8.  Leading and trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "multiLine": "true",
}


#: Fields may hold line breaks, so one task reads a file from start to end; this keeps files near 100 MB.
FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a CSV folder of files of at most ``file_rows`` rows, replacing what is there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


# The reader turns a parsed value equal to ``nullValue`` into NULL, and a quoted
# empty field parses as ``emptyValue``; reading empty fields as this marker and
# mapping it back keeps an empty string apart from NULL.
EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema."""
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).option("mode", "FAILFAST").schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])
