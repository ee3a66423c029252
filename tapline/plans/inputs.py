"""The raw tables of one data folder, read and cleaned the same way by every
job. Everything here is lazy; nothing is computed until a job acts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.config import SITE_EXPORTS
from tapline.operators import votes as V
from tapline.operators.lookups import require_unique_keys
from tapline.sources import tables


# Tables that the batch dataset, and so every model, is made from.
TABLES = ["lab_results", *SITE_EXPORTS.values(), "rater_aliases", "rater_weights"]


def lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results with normalised names and NaN made null."""
    return tables.load_lab_results(spark, tables.table_path(data_dir, "lab_results"))


def site_exports(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    """(site, raw export) for each plant."""
    return [
        (site, tables.read_site_export(spark, tables.table_path(data_dir, name)))
        for site, name in SITE_EXPORTS.items()
    ]


def merged_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All plants' panel responses in one table with a site tag."""
    return V.merge_site_exports(site_exports(spark, data_dir))


def rater_aliases(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Nickname dictionary; a repeated nickname is an error (ambiguous)."""
    df = tables.read_rater_aliases(spark, tables.table_path(data_dir, "rater_aliases"))
    return require_unique_keys(df, "raw_name", "rater_aliases") if check else df


def rater_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_rater_weights(spark, tables.table_path(data_dir, "rater_weights"))


def clean_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.clean_votes(merged_votes(spark, data_dir), rater_aliases(spark, data_dir))


def weighted_votes(spark: SparkSession, data_dir: str, keep_votes: bool = False) -> DataFrame:
    return V.weighted_votes(clean_votes(spark, data_dir), rater_weights(spark, data_dir), keep_votes=keep_votes)
