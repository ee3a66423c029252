"""Headered CSV that round-trips free text.

Spark's CSV defaults lose data for panel exports: the writer trims white
space around values, escapes quotes with a backslash, and writes timestamps
with millisecond precision; the reader stops at a line break inside a quoted
value. These options keep every value: nulls are written as an unquoted empty
field and read back as null, while an empty string is written quoted and
read back as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands for a quoted empty value while a file is read: a private-use character.
EMPTY = "\ue000"

# Rows per written file. Fields may hold line breaks, so each file is read by one task.
FILE_ROWS = 200_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV to a folder that must not exist yet."""
    (
        df.write.mode("errorifexists")
        .options(**_COMMON)
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", FILE_ROWS)
        .csv(path)
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of headered CSV, in order."""
    return spark.read.options(**_COMMON).option("multiLine", "true").csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV with every column pinned by ``schema``.

    Pinning matters: inference would turn a nine-digit batch number with
    leading zeros into an integer.
    """
    read = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
        .option("emptyValue", EMPTY)
        .csv(path)
    )
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return read.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})
