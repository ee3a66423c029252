"""Feature preparation: null-aware moments, standardisation and sentinel fill.

The moments are one global aggregation (partial per task, one tiny final
merge); only the per-column mean and standard deviation reach the driver.
Transforms are single projections with the fitted moments as literals, so
they stay inside whole-stage code generation. Both stages are Spark ML
stages and can be saved inside a fitted pipeline.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.config import SENTINEL


def moment_aggregates(cols: Sequence[str]) -> list[Column]:
    out = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        out += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    return out


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: non-null count, mean and sample standard deviation
    (divisor n - 1). Mean is null without values, stddev below two values."""
    wide = df.agg(*moment_aggregates(cols))
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("m")).select("m.*")


def fit_moments(df: DataFrame, cols: Sequence[str]) -> tuple[list[float], list[float]]:
    """Means and standard deviations of ``cols`` (NaN where undefined)."""
    row = df.agg(*moment_aggregates(cols)).collect()[0]
    means = [_f(row[f"m{i}"]) for i in range(len(cols))]
    stds = [_f(row[f"s{i}"]) for i in range(len(cols))]
    return means, stds


def _f(v) -> float:
    return float("nan") if v is None else float(v)


def standardized(col: str, mean: float, std: float) -> Column:
    """(x - mean) / std as a double; null where x is null or std is not > 0."""
    if math.isnan(std) or math.isnan(mean) or std <= 0:
        return F.lit(None).cast("double").alias(col)
    return ((F.col(col).cast("double") - F.lit(mean)) / F.lit(std)).alias(col)


def fill_columns(df: DataFrame, cols: Sequence[str], value: float = SENTINEL) -> DataFrame:
    """Replace nulls in ``cols`` by ``value``; other columns untouched."""
    wanted = set(cols)
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in wanted else F.col(c) for c in df.columns])


class _HasMoments(Params):
    means = Param(Params._dummy(), "means", "fitted column means (NaN when undefined)", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted sample standard deviations", TypeConverters.toListFloat)


class NullAwareScalerModel(Model, HasInputCols, _HasMoments, DefaultParamsReadable, DefaultParamsWritable):
    """Standardises ``inputCols`` in place with fitted moments; missing values,
    and every value of a column without spread, become null."""

    def __init__(self, inputCols=None, means=None, stds=None):
        super().__init__()
        kwargs = {k: v for k, v in dict(inputCols=inputCols, means=means, stds=stds).items() if v is not None}
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        moments = dict(zip(cols, zip(self.getOrDefault(self.means), self.getOrDefault(self.stds))))
        return df.select(*[standardized(c, *moments[c]) if c in moments else F.col(c) for c in df.columns])


class NullAwareScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns mean and sample standard deviation per column, ignoring nulls."""

    def __init__(self, inputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, df: DataFrame) -> NullAwareScalerModel:
        cols = self.getOrDefault(self.inputCols)
        means, stds = fit_moments(df, cols)
        return NullAwareScalerModel(inputCols=cols, means=means, stds=stds)


class SentinelFiller(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls in ``inputCols`` by a far-tail value (default: the 0.001
    quantile of the standard normal distribution)."""

    value = Param(Params._dummy(), "value", "replacement for missing values", TypeConverters.toFloat)

    def __init__(self, inputCols=None, value=SENTINEL):
        super().__init__()
        self._setDefault(value=SENTINEL)
        kwargs = {"value": value}
        if inputCols is not None:
            kwargs["inputCols"] = inputCols
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return fill_columns(df, self.getOrDefault(self.inputCols), self.getOrDefault(self.value))


def scale_and_fill(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Standardise ``cols`` with moments fitted on ``fit_on`` (default: ``df``
    itself), then fill the remaining nulls with the sentinel."""
    model = NullAwareScaler(inputCols=list(cols)).fit(fit_on if fit_on is not None else df)
    return SentinelFiller(inputCols=list(cols)).transform(model.transform(df))
