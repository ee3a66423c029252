"""Jobs that prepare the batch table for modelling: moments, scaling,
sentinel fill, holdout split, folds and rebalancing.

They start from the stored batch table (see ``materialize_dataset``), so the
cleaning and joining upstream runs once and later stages read a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.config import SENTINEL, SPLIT_SEED, TEST_FRACTION
from tapline.operators import features as FE
from tapline.operators import metrics as ME
from tapline.operators import sampling as S
from tapline.operators import votes as V
from tapline.plans import inputs
from tapline.plans.dataset import component_names, feature_names, materialize_dataset


def dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_dataset(spark, data_dir)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every feature column."""
    return FE.column_moments(dataset(spark, data_dir), feature_names())


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature standardised on the table's own moments; nulls stay."""
    df = dataset(spark, data_dir)
    return FE.NullAwareScaler(inputCols=feature_names()).fit(df).transform(df)


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component readings with nulls replaced by the sentinel, unscaled."""
    return FE.fill_columns(dataset(spark, data_dir), component_names(), SENTINEL)


def scale_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise on the table's own moments, then fill nulls."""
    return FE.scale_and_fill(dataset(spark, data_dir), feature_names())


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch table with its 'train'/'test' split column."""
    return S.holdout_split(dataset(spark, data_dir), "id", SPLIT_SEED, TEST_FRACTION)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 90/10 holdout of exact size: id, label, split."""
    return split_dataset(spark, data_dir).select("id", "label", "split")


def scale_holdout_on_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both parts scaled and filled with moments of the training rows only."""
    split = split_dataset(spark, data_dir)
    out = FE.scale_and_fill(split, feature_names(), fit_on=split.where(F.col("split") == "train"))
    return out.select("id", *feature_names(), "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Class-stratified folds 0..k-1: id, label, fold."""
    return S.stratified_folds(dataset(spark, data_dir), "id", "label", k, SPLIT_SEED).select("id", "label", "fold")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed (minority) and other batches; fails without a true minority."""
    df = dataset(spark, data_dir)
    minority, others = S.class_counts(df)
    S.require_minority(minority, others)
    minority_rows = F.count_if(F.col("label") == 1)
    return df.agg(minority_rows.alias("minority"), (F.count(F.lit(1)) - minority_rows).alias("others"))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch once plus random copies of failed ones until both classes
    are equal: id, copy, label."""
    return S.oversample(dataset(spark, data_dir), "id", seed=SPLIT_SEED).select("id", "copy", "label")


def stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset labels next to the unweighted panel-share verdict."""
    preds = V.panel_share_predictions(inputs.clean_votes(spark, data_dir))
    return dataset(spark, data_dir).select("id", "label").join(preds, "id", "inner")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of batches where the unweighted panel verdict matches the label."""
    return ME.accuracy(stand_in_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the unweighted verdict against the label."""
    return ME.classification_report(stand_in_predictions(spark, data_dir))

