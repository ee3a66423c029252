"""Structured Streaming versions of the batch jobs.

Inputs are Parquet folders that grow by appended files. Each pipeline keeps
its per-batch state in Spark's state store (checkpointed with its progress)
and upserts changed batches into an :class:`UpsertTable`. Nothing is dropped
for lateness: the aggregations carry no watermark, because a late lab
reading or panel session must still change its batch. State therefore grows
with the number of batch ids (one small row each), not with the readings.

After every appended row has been processed, each output equals the batch
job over the complete input, however the run was split into micro-batches,
stopped or restarted: the state holds exact aggregates (``min_by`` on the
load-order id, integer-valued sums), which are order independent.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.config import COMPONENTS, SITE_EXPORTS
from tapline.operators import measurements as M
from tapline.operators import models as MO
from tapline.operators import votes as V
from tapline.sources import tables
from tapline.streaming.upsert import UpsertTable


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A growing Parquet folder (or a single file) as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        # A single exported file: watch its folder for files of that name.
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_df: DataFrame, sink: UpsertTable, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop (restartable)."""
    q = (
        query_df.writeStream.outputMode(output_mode)
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def wide_readings_stream(lab_stream: DataFrame) -> DataFrame:
    """Streaming wide first readings per batch id (update mode)."""
    return M.wide_first_readings(tables.normalize_lab_results(lab_stream))


def wide_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in M.component_columns(COMPONENTS)]
    )


def run_clean_measurements(spark: SparkSession, lab_path: str, table_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the wide first-reading table current; returns the table."""
    schema = spark.read.parquet(lab_path).schema
    stream = read_stream(spark, lab_path, schema, max_files_per_trigger)
    sink = UpsertTable(table_path, ["id"], wide_schema())
    _run(wide_readings_stream(stream), sink, checkpoint)
    return sink.current(spark)


def verdict_schema() -> T.StructType:
    return T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total_weight", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("passed", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
    ])


def run_batch_verdicts(spark: SparkSession, export_paths: dict[str, str], aliases: DataFrame, weights: DataFrame,
                       table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep weighted verdicts current while panel responses arrive."""
    streams = []
    for site, path in export_paths.items():
        schema = spark.read.parquet(path).schema
        streams.append((site, tables.check_site_export(read_stream(spark, path, schema, max_files_per_trigger), path)))
    merged = V.merge_site_exports(streams)
    votes = V.clean_votes(merged, aliases)
    weighted = V.weighted_votes(votes, weights)
    sink = UpsertTable(table_path, ["id"], verdict_schema())
    _run(V.weighted_verdicts(weighted), sink, checkpoint)
    return sink.current(spark)


def run_score_lab_results(spark: SparkSession, lab_path: str, model: PipelineModel,
                          features: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Rescore every batch whose first readings changed in a micro-batch."""
    schema = spark.read.parquet(lab_path).schema
    stream = read_stream(spark, lab_path, schema, max_files_per_trigger)
    out_schema = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ])
    sink = UpsertTable(table_path, ["id"], out_schema)

    def score(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(MO.predictions(model, features(batch)), batch_id)

    q = (
        wide_readings_stream(stream).writeStream.outputMode("update")
        .foreachBatch(score)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return sink.current(spark)


def site_export_paths(data_dir: str) -> dict[str, str]:
    return {site: tables.table_path(data_dir, name) for site, name in SITE_EXPORTS.items()}
