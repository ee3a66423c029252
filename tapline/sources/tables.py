"""Readers for the raw plant exports and the rater lookups.

Each reader checks the columns it relies on, so a changed export fails at the
scan rather than as a wrong answer later. Readers are lazy: the Parquet scan
only reads the columns and row groups that later stages ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.columns import nan_to_null
from tapline.functions.names import normalize_column_names

LAB_RESULTS_SCHEMA = {
    "ResultId": T.LongType(),
    "Site": T.StringType(),
    "BatchName": T.StringType(),
    "ComponentName": T.StringType(),
    "ResultValue": T.DoubleType(),
    "Units": T.StringType(),
    "SampledAt": T.TimestampType(),
    "EnteredOn": T.TimestampType(),
}

# Columns every panel export carries, by position; the fifth (batch number)
# is spelled differently per site, so it is checked by position and type.
SITE_EXPORT_SCHEMA = [
    ("ResponseId", T.LongType()),
    ("SessionStart", T.TimestampType()),
    ("RegName", T.StringType()),
    ("Flavor", T.StringType()),
    (None, T.StringType()),
    ("AromaCode", T.IntegerType()),
    ("AppearanceCode", T.IntegerType()),
    ("FlavorCode", T.IntegerType()),
    ("BodyCode", T.IntegerType()),
    ("FreshCode", T.IntegerType()),
    ("IsValidated", T.IntegerType()),
    ("Comments", T.StringType()),
]

RATER_ALIASES_SCHEMA = {"raw_name": T.StringType(), "canonical_name": T.StringType()}
RATER_WEIGHTS_SCHEMA = {"rater": T.StringType(), "quality_group": T.DoubleType()}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, expected: dict[str, T.DataType], what: str) -> DataFrame:
    """Fail if an expected column is missing or has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in expected.items():
        if name not in actual:
            raise ValueError(f"{what}: column {name!r} is missing (have {sorted(actual)})")
        if actual[name] != dtype and not (
            isinstance(dtype, T.TimestampType) and isinstance(actual[name], T.TimestampNTZType)
        ):
            raise TypeError(f"{what}: column {name!r} is {actual[name].simpleString()}, expected {dtype.simpleString()}")
    return df


def read_raw_lab_results(spark: SparkSession, path: str) -> DataFrame:
    """Raw lab results as exported (CamelCase headers), schema checked."""
    return check_columns(spark.read.parquet(path), LAB_RESULTS_SCHEMA, path)


def load_lab_results(spark: SparkSession, path: str) -> DataFrame:
    """Lab results with snake_case names and NaN results made null.

    Rows are kept as they are: repeats, names and units untouched.
    """
    raw = read_raw_lab_results(spark, path)
    return normalize_lab_results(raw)


def normalize_lab_results(raw: DataFrame) -> DataFrame:
    """Rename the expected lab columns and make NaN results null."""
    names = list(LAB_RESULTS_SCHEMA)
    new = normalize_column_names(names)
    cols = [
        (nan_to_null(F.col(old)) if old == "ResultValue" else F.col(old)).alias(n)
        for old, n in zip(names, new)
    ]
    return raw.select(*cols)


def read_site_export(spark: SparkSession, path: str) -> DataFrame:
    """One plant's panel export as delivered, checked by position and type."""
    df = spark.read.parquet(path)
    return check_site_export(df, path)


def check_site_export(df: DataFrame, what: str) -> DataFrame:
    fields = df.schema.fields
    if len(fields) < len(SITE_EXPORT_SCHEMA):
        raise ValueError(f"{what}: expected at least {len(SITE_EXPORT_SCHEMA)} columns, got {len(fields)}")
    for pos, (name, dtype) in enumerate(SITE_EXPORT_SCHEMA):
        f = fields[pos]
        if name is not None and f.name != name:
            raise ValueError(f"{what}: column {pos + 1} is {f.name!r}, expected {name!r}")
        ok = f.dataType == dtype or (isinstance(dtype, T.TimestampType) and isinstance(f.dataType, T.TimestampNTZType))
        if not ok:
            raise TypeError(f"{what}: column {f.name!r} is {f.dataType.simpleString()}, expected {dtype.simpleString()}")
    return df


def read_rater_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Nickname dictionary: lower-case raw_name -> canonical_name."""
    return check_columns(spark.read.parquet(path), RATER_ALIASES_SCHEMA, path).select(
        "raw_name", "canonical_name"
    )


def read_rater_weights(spark: SparkSession, path: str) -> DataFrame:
    """Rater skill weights computed elsewhere: rater -> quality_group."""
    return check_columns(spark.read.parquet(path), RATER_WEIGHTS_SCHEMA, path).select(
        "rater", "quality_group"
    )
