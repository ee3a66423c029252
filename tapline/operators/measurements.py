"""Lab measurements: key readings by batch, keep the first reading per
component and pivot to one wide row per batch.

"First" is load order, carried by ``result_id``. The pivot is a single
conditional aggregation (``min_by`` per component) grouped by batch id, so the
de-duplication and the reshape share one shuffle and aggregate partially on
the map side: a batch with many retests still ships one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.config import COMPONENTS
from tapline.functions.columns import batch_id, batch_number
from tapline.functions.names import feature_column_name, unique_names


def keyed_readings(readings: DataFrame) -> DataFrame:
    """Add ``batch_number`` and ``id`` (null for test and calibration samples)."""
    number = batch_number(F.col("batch_name"))
    return readings.withColumn("batch_number", number).withColumn("id", batch_id(F.col("site"), F.col("batch_number")))


def batch_readings(readings: DataFrame) -> DataFrame:
    """Readings that carry a batch number, keyed by ``id``."""
    return keyed_readings(readings).where(F.col("id").isNotNull())


def unkeyed_readings(readings: DataFrame) -> DataFrame:
    """Readings of samples without a batch number (tests, calibrations)."""
    return readings.where(batch_number(F.col("batch_name")).isNull())


def first_readings(readings: DataFrame) -> DataFrame:
    """The lowest-``result_id`` reading per (id, component_name).

    Its value is kept even when null: a later retest does not fill it in.
    Exact re-loaded copies share their ``result_id``, so they never tie.
    """
    keyed = batch_readings(readings).where(F.col("component_name").isNotNull())
    return keyed.groupBy("id", "component_name").agg(
        F.min("result_id").alias("result_id"),
        F.min_by("result_value", "result_id").alias("result_value"),
    )


def component_columns(components: Sequence[str] = COMPONENTS) -> list[str]:
    return unique_names([feature_column_name(c) for c in components], "components")


def wide_first_readings(readings: DataFrame, components: Sequence[str] = COMPONENTS) -> DataFrame:
    """One row per batch id with at least one keyed reading; one double column
    per vocabulary component holding its first reading (null when absent)."""
    keyed = batch_readings(readings)
    return pivot_first(keyed, components)


def pivot_first(keyed: DataFrame, components: Sequence[str] = COMPONENTS) -> DataFrame:
    """Conditional ``min_by`` per component over keyed readings."""
    names = component_columns(components)
    comp = F.col("component_name")
    aggs = [
        F.min_by(F.when(comp == F.lit(c), F.col("result_value")), F.when(comp == F.lit(c), F.col("result_id")))
        .cast("double")
        .alias(n)
        for c, n in zip(components, names)
    ]
    return keyed.groupBy("id").agg(*aggs)
