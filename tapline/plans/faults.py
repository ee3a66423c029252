"""What goes with failed batches: ranges of lab readings, and words in comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.columns import tokens
from tapline.operators import measurements as M
from tapline.operators import votes as V
from tapline.operators.running import running_totals
from tapline.plans import inputs
from tapline.sources.store import fresh_folder


def failure_by_reading_range(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Share of failed batches in each band of every component's first readings,
    to set release limits before tasting.

    A component's batches are dealt into ``bands`` bands from low to high values
    that hold about equally many. Equal values share a band, so with ties or few
    batches some bands are absent. Missing readings and batches without a
    verdict do not count.
    """
    labels = V.weighted_verdicts(inputs.weighted_votes(spark, data_dir)).select("id", "label")
    readings = M.first_readings(inputs.lab_results(spark, data_dir)).where(F.col("result_value").isNotNull())
    # Ties become one row, which keeps them together and shortens what is ordered.
    values = readings.join(labels, "id").groupBy("component_name", "result_value").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("label").cast("long").alias("failed")
    )
    ranked = running_totals(values, ["component_name"], "result_value", {"batches": "rank"}, fresh_folder(spark, data_dir, "reading_ranks"))
    sizes = ranked.groupBy("component_name").agg(F.max("rank").alias("n"))
    # Rounded up in whole numbers.
    band = F.expr(f"CAST(({bands} * rank + n - 1) DIV n AS INT)").alias("band")
    return ranked.join(sizes, "component_name").groupBy("component_name", band).agg(
        F.min("result_value").alias("lowest"),
        F.max("result_value").alias("highest"),
        F.sum("batches").alias("batches"),
        F.sum("failed").alias("failed"),
        (F.sum("failed") / F.sum("batches")).alias("share_failed"),
    )


def failure_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much oftener batches fail when a term occurs in their comments, to name
    the taste faults behind the verdicts.

    A term counts once per batch, however often it is written. ``lift`` compares
    its share of failed batches with that of all batches that have a term; it is
    null if none of these failed.
    """
    comments = V.validated(inputs.clean_votes(spark, data_dir)).select("id", F.explode(tokens(F.col("comments"))).alias("term"))
    labels = V.weighted_verdicts(inputs.weighted_votes(spark, data_dir)).select("id", "label")
    found = comments.distinct().join(labels, "id")
    usual = found.groupBy("id").agg(F.max("label").alias("label")).agg(F.avg("label")).first()[0]
    share = F.sum("label") / F.count(F.lit(1))
    return found.groupBy("term").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("label").cast("long").alias("failed"),
        share.alias("share_failed"),
        (share / F.lit(usual or None).cast("double")).alias("lift"),
    )
