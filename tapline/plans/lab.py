"""Jobs over the lab results: loading, keys, first readings, wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.columns import batch_number
from tapline.functions.names import normalize_column_name
from tapline.operators import measurements as M
from tapline.plans import inputs
from tapline.plans.panel import ranked_vocabulary
from tapline.sources import tables
from tapline.sources.store import fresh_folder


def load_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lab results with a checked schema, snake_case names, NaN as null."""
    return inputs.lab_results(spark, data_dir)


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised name of every raw column of the three raw exports."""
    rows = []
    for table in ["lab_results", "tasting_elm", "tasting_wdl"]:
        schema = spark.read.parquet(tables.table_path(data_dir, table)).schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((table, pos, field.name, normalize_column_name(field.name)))
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, normalized string")


def batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch number and id derived from every distinct (site, sample name)."""
    readings = inputs.lab_results(spark, data_dir)
    counted = readings.groupBy("site", "batch_name").agg(F.count(F.lit(1)).alias("readings"))
    keyed = M.keyed_readings(counted)
    return keyed.select("site", "batch_name", "batch_number", "id", "readings")


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reading (lowest result id) per batch and component."""
    return M.first_readings(inputs.lab_results(spark, data_dir))


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row of first readings per measured batch."""
    return M.wide_first_readings(inputs.lab_results(spark, data_dir))


def component_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured components in code-point order with batch and reading counts.

    Counting distinct batches is done as two grouped sums (per component and
    batch, then per component), so both shuffles aggregate on the map side.
    """
    keyed = M.batch_readings(inputs.lab_results(spark, data_dir)).where(F.col("component_name").isNotNull())
    per_batch = keyed.groupBy("component_name", "id").agg(F.count(F.lit(1)).alias("n"))
    counted = per_batch.groupBy("component_name").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("n").cast("bigint").alias("readings")
    )
    return ranked_vocabulary(spark, data_dir, counted, "component_name")


def test_batch_readings(spark: SparkSession, data_dir: str, side_table: str | None = None) -> DataFrame:
    """Quarantine readings without a batch number.

    The quarantined rows are written unchanged to a side table (``side_table``
    or a new folder under the shared store); the result summarises them per
    (site, sample name).
    """
    raw = tables.read_raw_lab_results(spark, tables.table_path(data_dir, "lab_results"))
    quarantined = raw.where(batch_number(F.col("BatchName")).isNull())
    target = side_table or fresh_folder(spark, data_dir, "quarantined_lab_results")
    quarantined.write.mode("errorifexists").parquet(target)
    stored = spark.read.parquet(target)
    return stored.groupBy(F.col("Site").alias("site"), F.col("BatchName").alias("batch_name")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("ComponentName").cast("bigint").alias("components"),
        F.min("EnteredOn").alias("first_entered"),
        F.max("EnteredOn").alias("last_entered"),
    )
