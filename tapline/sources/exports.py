"""The plants' raw exports as headered CSV.

A type is pinned for every expected column; nothing is inferred, since a batch
number of nine digits would become a number and lose its leading zeros. The
header decides the order of columns, and each file of an export must have the
same one. An export with a missing column fails before any row is read.

Fields may hold line breaks, so a file is read by one task: large exports
should come in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tapline.sources.csv import csv_header, read_csv
from tapline.sources.tables import LAB_RESULTS_SCHEMA, SITE_EXPORT_SCHEMA, check_columns, check_site_export


def read_lab_export(spark: SparkSession, path: str) -> DataFrame:
    """Lab results as exported. Further columns are read as text."""
    header = csv_header(spark, path)
    missing = sorted(set(LAB_RESULTS_SCHEMA) - set(header))
    if missing:
        raise ValueError(f"{path}: columns {missing} are missing (have {header})")
    schema = T.StructType([T.StructField(c, LAB_RESULTS_SCHEMA.get(c, T.StringType())) for c in header])
    return check_columns(read_csv(spark, path, schema), LAB_RESULTS_SCHEMA, path)


def read_panel_export(spark: SparkSession, path: str) -> DataFrame:
    """One plant's panel responses as exported. The fifth column is the batch
    number, whatever its name. Further columns are read as text."""
    header = csv_header(spark, path)
    kinds = [kind for _, kind in SITE_EXPORT_SCHEMA] + [T.StringType()] * len(header)
    schema = T.StructType([T.StructField(c, kind) for c, kind in zip(header, kinds)])
    for name, _ in SITE_EXPORT_SCHEMA:
        if name is not None and name not in header:
            raise ValueError(f"{path}: column {name!r} is missing (have {header})")
    return check_site_export(read_csv(spark, path, schema), path)
