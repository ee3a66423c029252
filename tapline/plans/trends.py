"""Trends that tell when labels or features drift: how raters compare with the
panel, how components move from month to month, how brands fare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.config import VOTE_COLUMNS
from tapline.functions.columns import utc_date
from tapline.operators import measurements as M
from tapline.operators import votes as V
from tapline.plans import inputs


def month(at: Column) -> Column:
    return F.trunc(utc_date(at), "month")


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each rater's share of passing votes lies from the batch's weighted
    score; positive for a rater milder than the panel.

    The gap is null where no rater of the batch has a weight. A rater listed
    more than once carries the sum of the listed weights.
    """
    votes = V.validated(inputs.clean_votes(spark, data_dir)).select("id", "rater", V.passes().alias("passes"))
    per_rater = votes.groupBy("id", "rater").agg(F.count("*").alias("responses"), F.sum("passes").alias("passes"))
    weights = inputs.rater_weights(spark, data_dir).groupBy("rater").agg(F.sum(F.col("quality_group").cast("double")).alias("weight"))
    weighed = per_rater.join(weights, "rater", "left")
    w = F.col("weight") * F.col("responses")
    sums = weighed.groupBy("id").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(w), F.lit(0.0)).alias("total_weight"),
        F.coalesce(F.sum(F.col("weight") * F.col("passes")), F.lit(0.0)).alias("_weighted_passes"),
    )
    share = F.col("passes") / (len(VOTE_COLUMNS) * F.col("responses"))
    gap = F.when(F.col("total_weight") > 0, F.round(F.col("pass_share") - F.col("score"), 9))
    return (
        weighed.withColumn("pass_share", share)
        .join(V.verdict_columns(sums).drop("rows"), "id")
        .select("id", "rater", "responses", "pass_share", "weight", "score", "passed", gap.alias("gap"))
    )


def component_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and spread of first readings per component and UTC month of
    the sample. Months in which every first reading is missing have n 0."""
    readings = M.batch_readings(inputs.lab_results(spark, data_dir)).where(F.col("component_name").isNotNull())
    first = readings.groupBy("id", "component_name").agg(
        F.min_by(F.struct("result_value", "sampled_at"), "result_id").alias("first")
    )
    value = F.col("first.result_value")
    return first.groupBy("component_name", month(F.col("first.sampled_at")).alias("month")).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.when(F.count(value) > 1, F.stddev_samp(value)).alias("stddev")
    )


def verdict_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches tasted and share failed, per brand and UTC month of a batch's first
    validated session. A batch tasted under several brands counts under each."""
    dated = V.validated(inputs.clean_votes(spark, data_dir)).select("id", "brand", "session_start")
    started = dated.groupBy("id").agg(month(F.min("session_start")).alias("month"))
    labels = V.weighted_verdicts(inputs.weighted_votes(spark, data_dir)).select("id", "label")
    counted = dated.select("id", "brand").distinct().join(started, "id").join(labels, "id")
    failed = F.sum("label").cast("long")
    return counted.groupBy("brand", "month").agg(
        F.count("*").alias("batches"), failed.alias("failed"), (failed / F.count("*")).alias("share_failed")
    )
