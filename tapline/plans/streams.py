"""Streaming jobs: the incremental forms of clean_measurements,
weighted_vote_label and score_batches.

Checkpoint and output live at stable locations keyed by the input folder, so
calling a job again resumes where the last run stopped; with no new input it
just returns the current table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tapline.config import SITE_EXPORTS
from tapline.operators import votes as V
from tapline.plans import inputs
from tapline.plans.models import saved_model_path, scoring_features
from tapline.sources import tables
from tapline.sources.store import finished_result, input_version, job_folder, next_result, write_table
from tapline.streaming import pipelines as P


def _locations(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = job_folder(spark, data_dir, "streams", name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide first readings kept current as lab results arrive."""
    table, ckpt = _locations(spark, data_dir, "clean_measurements")
    return P.run_clean_measurements(spark, tables.table_path(data_dir, "lab_results"), table, ckpt)


def stream_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted batch verdicts kept current as panel responses arrive."""
    table, ckpt = _locations(spark, data_dir, "batch_verdicts")
    return P.run_batch_verdicts(
        spark,
        P.site_export_paths(data_dir),
        inputs.rater_aliases(spark, data_dir),
        inputs.rater_weights(spark, data_dir),
        table,
        ckpt,
    )


def stream_score_lab_results(spark: SparkSession, data_dir: str, prefix: str = "best") -> DataFrame:
    """Predictions kept current as lab results arrive, with the stored model.

    The output belongs to one model and one version of the votes: a new model,
    or new votes with other brands, start a new table in which all batches are
    scored. Brands are worked out once and then joined to each micro-batch.
    """
    path = saved_model_path(spark, data_dir, prefix)
    tried = path.split("/")[-2]
    votes = input_version(spark, data_dir, [*SITE_EXPORTS.values(), "rater_aliases"])
    base = job_folder(spark, data_dir, "brands", votes)
    if not finished_result(spark, base, "table"):
        write_table(V.brand_rollup(inputs.clean_votes(spark, data_dir)), f"{next_result(spark, base)}/table")
    brands = spark.read.parquet(f"{finished_result(spark, base, 'table')}/table")
    table, ckpt = _locations(spark, data_dir, f"score_lab_results_{prefix}_{tried}_{votes}")
    return P.run_score_lab_results(
        spark,
        tables.table_path(data_dir, "lab_results"),
        PipelineModel.load(path),
        lambda wide: scoring_features(wide, brands),
        table,
        ckpt,
    )
