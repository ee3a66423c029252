"""The labelled batch table: one row per batch with its first lab readings
and brand indicators as features and the panel verdict as label.

Plan shape: the lab side and the vote side are each reduced to one row per
batch id by a single grouped aggregation (the vote side computes brand
indicators and both verdict sums in the same pass), then the two are joined on
id. Both join inputs are already hash-partitioned by id, so the join adds no
exchange of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.config import BRANDS, COMPONENTS, VOTE_COLUMNS
from tapline.functions.names import column_range, indicator_column_name
from tapline.operators import measurements as M
from tapline.operators import votes as V
from tapline.plans import inputs
from tapline.sources import exports, tables
from tapline.sources.csv import read_csv, write_csv
from tapline.sources.store import finished_result, fresh_folder, input_version, job_folder, next_result, write_table


def component_names(components: Sequence[str] = COMPONENTS) -> list[str]:
    return M.component_columns(components)


def brand_names(brands: Sequence[str] = BRANDS) -> list[str]:
    return [indicator_column_name(b) for b in brands]


def feature_names() -> list[str]:
    return component_names() + brand_names()


def vote_side(votes: DataFrame, weights: DataFrame, with_means: bool = False) -> DataFrame:
    """Per batch over the validated ones of clean ``votes``, with rater ``weights``:
    brand indicators, the verdict columns and, when asked, the mean of each
    recoded vote."""
    brands = brand_names()
    picked = V.validated(votes).select("id", "rater", *VOTE_COLUMNS, *brands, V.passes().alias("passes"))
    weighted = V.attach_weights(picked, weights)
    w = F.col("weight")
    aggs = [F.max(F.col(b)).alias(b) for b in brands] + [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(w), F.lit(0.0)).alias("total_weight"),
        F.coalesce(F.sum(w * F.col("passes")), F.lit(0.0)).alias("_weighted_passes"),
    ]
    if with_means:
        aggs += [F.avg(F.col(c)).cast("double").alias(f"_mean_{c}") for c in VOTE_COLUMNS]
    agg = weighted.groupBy("id").agg(*aggs)
    means = [f"_mean_{c}" for c in VOTE_COLUMNS] if with_means else []
    verdict = V.verdict_columns(agg, keep=[*brands, *means])
    extra = [F.col(m).alias(c) for m, c in zip(means, VOTE_COLUMNS)]
    return verdict.select("id", *brands, *extra, "score", "passed", "label")


def labelled_batches(readings: DataFrame, votes: DataFrame, weights: DataFrame) -> DataFrame:
    """Lazy batch table of lab ``readings`` and clean ``votes``: id, component
    readings, brand indicators, label."""
    joined = M.wide_first_readings(readings).join(vote_side(votes, weights), "id", "inner")
    return joined.select("id", *component_names(), *brand_names(), F.col("label").cast("int"))


def build_batch_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy batch table of a data folder."""
    return labelled_batches(
        inputs.lab_results(spark, data_dir), inputs.clean_votes(spark, data_dir), inputs.rater_weights(spark, data_dir)
    )


def build_multi_target_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy batch table with one mean vote per modality instead of a label."""
    wide = M.wide_first_readings(inputs.lab_results(spark, data_dir))
    votes = vote_side(inputs.clean_votes(spark, data_dir), inputs.rater_weights(spark, data_dir), with_means=True)
    joined = wide.join(votes, "id", "inner")
    return joined.select("id", *component_names(), *brand_names(), *VOTE_COLUMNS)


def batch_dataset(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the labelled batch table, store it and return the stored copy."""
    path = target or fresh_folder(spark, data_dir, "batch_dataset")
    return write_table(build_batch_dataset(spark, data_dir), path)


def dataset_from_csv_exports(spark: SparkSession, data_dir: str, lab_export: str, panel_exports: dict[str, str]) -> DataFrame:
    """The labelled batch table, stored, straight from the plants' CSV exports.

    ``lab_export`` and ``panel_exports`` (by site) are files or folders of
    files; the rater lookups are tables in ``data_dir``. The merged votes are
    kept as headered CSV, the interchange file other teams read, and the votes
    are cleaned from that file, so it is known to hold all they need.
    """
    readings = tables.normalize_lab_results(exports.read_lab_export(spark, lab_export))
    merged = V.merge_site_exports([(site, exports.read_panel_export(spark, path)) for site, path in panel_exports.items()])
    interchange = fresh_folder(spark, data_dir, "merged_votes_csv")
    write_csv(merged, interchange)
    votes = V.clean_votes(read_csv(spark, interchange, merged.schema), inputs.rater_aliases(spark, data_dir))
    table = labelled_batches(readings, votes, inputs.rater_weights(spark, data_dir))
    return write_table(table, fresh_folder(spark, data_dir, "batch_dataset"))


def batch_dataset_multi_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch table with the five mean votes as targets."""
    return build_multi_target_dataset(spark, data_dir)


def materialize_dataset(
    spark: SparkSession,
    data_dir: str,
    classified: bool = True,
    fail_is_one: bool = True,
    root: str | None = None,
) -> DataFrame:
    """The batch table for the given build parameters, from the store when a
    finished copy exists for exactly these parameters and input files, else
    built and stored."""
    base = job_folder(
        spark,
        data_dir,
        "datasets",
        input_version(spark, data_dir, inputs.TABLES),
        f"classified={str(classified).lower()}",
        f"fail_is_one={str(fail_is_one).lower()}",
        root=root,
    )
    if stored := finished_result(spark, base, "table"):
        return spark.read.parquet(f"{stored}/table")
    if classified:
        df = build_batch_dataset(spark, data_dir)
        if not fail_is_one:
            df = df.withColumn("label", (1 - F.col("label")).cast("int"))
    else:
        df = build_multi_target_dataset(spark, data_dir)
    return write_table(df, f"{next_result(spark, base)}/table")


def first_readings_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch with readings and validated votes: its first ABV, CO2,
    dissolved O2 and pH readings, the weighted score and the label."""
    key_components = ["ABV", "CO2", "Dissolved O2", "pH"]
    wide = M.wide_first_readings(inputs.lab_results(spark, data_dir), key_components)
    verdicts = V.weighted_verdicts(inputs.weighted_votes(spark, data_dir))
    return wide.join(verdicts.select("id", "score", "label"), "id", "inner").select(
        "id", *M.component_columns(key_components), "score", "label"
    )


def batch_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which batch ids have readings, validated votes, or both (and so reach
    the dataset)."""
    lab_ids = M.batch_readings(inputs.lab_results(spark, data_dir)).select("id").distinct()
    vote_ids = V.validated(inputs.clean_votes(spark, data_dir)).select("id").distinct()
    lab_ids = lab_ids.withColumn("has_readings", F.lit(True))
    vote_ids = vote_ids.withColumn("has_votes", F.lit(True))
    joined = lab_ids.join(vote_ids, "id", "full_outer")
    has_r = F.coalesce(F.col("has_readings"), F.lit(False))
    has_v = F.coalesce(F.col("has_votes"), F.lit(False))
    return joined.select("id", has_r.alias("has_readings"), has_v.alias("has_votes"), (has_r & has_v).alias("in_dataset"))


def feature_column_range(spark: SparkSession, data_dir: str, start: str = "abv", end: str = "ph") -> DataFrame:
    """Dataset columns from ``start`` to ``end`` with their 1-based positions.

    Only the dataset's schema is needed, so no data is read.
    """
    columns = build_batch_dataset(spark, data_dir).columns
    picked = column_range(columns, start, end)
    rows = [(columns.index(c) + 1, c) for c in picked]
    return spark.createDataFrame(rows, "position int, column_name string")
