"""Classifiers that rebalance their own training rows, the model pipelines
built from them, and cross-validated search.

Rebalancing lives inside the estimator's ``fit``: a pipeline that oversamples
in a transformer would also duplicate validation and scoring rows. Because
the estimator only ever sees the rows it is fitted on, cross-validation
rebalances (and, in the same pipeline, fits scaling moments) on each fold's
training rows only, and the fitted pipeline scores any table unchanged.

Rows stay on the executors: forests are MLlib's, and perceptrons learn in
mini-batches on every task's own rows. Only model weights reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasSeed, HasStepSize, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tapline.config import SENTINEL
from tapline.operators.features import NullAwareScaler, SentinelFiller
from tapline.operators.perceptron import train_perceptron
from tapline.operators.sampling import oversample


# Memory for a forest's split statistics in one pass over the rows. Nodes are
# grown in groups that fit this budget, so a larger budget means fewer passes.
FOREST_MEMORY_MB = 1024


# Rows of a model fit per partition, and the least number of partitions. Every
# partition has split statistics or weights of its own that must be added up, so
# few large ones cost less than many small ones.
FIT_ROWS, FIT_PARTITIONS = 250_000, 8


def spread(df: DataFrame, least: int = FIT_PARTITIONS) -> DataFrame:
    """``df`` dealt over partitions by its row key, in key order.

    Sums over rows depend on how rows are grouped, so a fit is only repeatable
    when the grouping is: it follows from the rows alone, not from the cluster.
    """
    keys = [c for c in ("id", "copy", "row_key") if c in df.columns]
    partitions = max(least, math.ceil(df.count() / FIT_ROWS))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def sigmoid_net_weights(layers: Sequence[int], seed: int) -> DenseVector:
    """Starting weights for a perceptron with sigmoid hidden layers and a
    softmax output, in MLlib's layout (per layer: weights, then biases).

    Weights are uniform in +-g * sqrt(6 / (fan_in + fan_out)) with g = 4 for
    layers feeding a sigmoid and g = 1 for the output layer; biases are 0
    (Glorot and Bengio, 2010). Without the factor 4 each sigmoid layer shrinks
    the spread of its input about threefold, so after several hidden layers
    every row looks alike and the optimiser stops at once with a constant
    prediction. Only the weights, not data, are built on the driver.
    """
    rng = np.random.default_rng(seed)
    parts = []
    last = len(layers) - 2
    for k, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:])):
        bound = (1.0 if k == last else 4.0) * math.sqrt(6.0 / (n_in + n_out))
        parts += [rng.uniform(-bound, bound, n_in * n_out), np.zeros(n_out)]
    return Vectors.dense(np.concatenate(parts))


class _HasRebalance(Params):
    keyCol = Param(Params._dummy(), "keyCol", "row key that seeds the oversampling draws", TypeConverters.toString)
    minorityClass = Param(Params._dummy(), "minorityClass", "label value to oversample", TypeConverters.toInt)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        label = self.getOrDefault(self.labelCol)
        balanced = oversample(
            df,
            self.getOrDefault(self.keyCol),
            label=label,
            minority=self.getOrDefault(self.minorityClass),
            seed=self.getOrDefault(self.seed),
        )
        return balanced.withColumn(label, F.col(label).cast("double"))

    def _fit_rebalanced(self, estimator, df: DataFrame):
        """Fit ``estimator`` on the rebalanced rows, cached for the optimiser's
        repeated passes and dealt out by key."""
        rows = spread(self._rebalanced(df)).persist()
        try:
            return estimator.fit(rows)
        finally:
            rows.unpersist()


class Perceptron(
    Estimator, HasFeaturesCol, HasLabelCol, HasSeed, HasMaxIter, HasStepSize, HasTol, DefaultParamsReadable, DefaultParamsWritable,
):
    """Multi-layer perceptron trained in mini-batches (see
    :mod:`tapline.operators.perceptron`); the fitted model is MLlib's.

    ``hiddenLayers`` excludes the input and output layers; the output has two
    classes. ``maxIter`` limits the passes over the rows, ``stepSize`` is the
    learning rate. Training starts from :func:`sigmoid_net_weights` drawn with
    ``seed``, so the same seed gives the same model.
    """

    hiddenLayers = Param(Params._dummy(), "hiddenLayers", "hidden layer sizes", TypeConverters.toListInt)
    inputSize = Param(Params._dummy(), "inputSize", "number of features", TypeConverters.toInt)

    def __init__(self, inputSize=36, hiddenLayers=(128, 128, 128, 128, 64, 32, 16), maxIter=1000,
                 stepSize=0.001, tol=1e-4, seed=1234, featuresCol="features", labelCol="label"):
        super().__init__()
        self._set(
            inputSize=inputSize, hiddenLayers=list(hiddenLayers), maxIter=maxIter, stepSize=stepSize, tol=tol,
            seed=seed, featuresCol=featuresCol, labelCol=labelCol,
        )

    def _training_rows(self, df: DataFrame) -> DataFrame:
        return df

    def _fit(self, df: DataFrame):
        g = self.getOrDefault
        layers = [g(self.inputSize), *g(self.hiddenLayers), 2]
        # Rows with equal features are held back together: none is judged by a copy.
        rows = spread(self._training_rows(df), least=1).select(
            vector_to_array(F.col(g(self.featuresCol)), "float32").alias("x"),
            F.col(g(self.labelCol)).cast("int").alias("y"),
        ).withColumn("held", F.pmod(F.xxhash64("x"), F.lit(10)) == 0).persist()
        try:
            start = sigmoid_net_weights(layers, g(self.seed)).toArray()
            weights, taken = train_perceptron(rows, start, layers, g(self.stepSize), g(self.maxIter), g(self.tol), g(self.seed))
        finally:
            rows.unpersist()
        model = perceptron_model(df.sparkSession, layers, weights, g(self.featuresCol), g(self.labelCol))
        model.iterations = taken
        return model


def perceptron_model(spark: SparkSession, layers: Sequence[int], weights: np.ndarray, features: str = "features", label: str = "label"):
    """MLlib's model with the given weights: a fit that starts from them and takes no step."""
    blank = spark.createDataFrame([(Vectors.dense([0.0] * layers[0]), float(y)) for y in (0, 1)], [features, label])
    return MultilayerPerceptronClassifier(
        featuresCol=features, labelCol=label, layers=list(layers), initialWeights=Vectors.dense(weights), maxIter=0,
    ).fit(blank)


class BalancedPerceptron(Perceptron, _HasRebalance):
    """Perceptron trained on rebalanced rows."""

    def __init__(self, inputSize=36, hiddenLayers=(128, 128, 128, 128, 64, 32, 16), maxIter=1000,
                 stepSize=0.001, tol=1e-4, seed=1234, featuresCol="features", labelCol="label", keyCol="id",
                 minorityClass=1):
        super().__init__(inputSize, hiddenLayers, maxIter, stepSize, tol, seed, featuresCol, labelCol)
        self._set(keyCol=keyCol, minorityClass=minorityClass)

    def _training_rows(self, df: DataFrame) -> DataFrame:
        return self._rebalanced(df)


class BalancedForest(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, _HasRebalance, DefaultParamsReadable, DefaultParamsWritable):
    """Random forest trained on rebalanced rows; each split considers about
    the square root of the feature count."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "maximum tree depth (MLlib allows 30)", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins per continuous feature", TypeConverters.toInt)
    maxMemoryInMB = Param(Params._dummy(), "maxMemoryInMB",
                          "memory for split statistics per pass; more nodes per pass means fewer passes",
                          TypeConverters.toInt)

    def __init__(self, numTrees=100, maxDepth=12, maxBins=64, seed=1234, featuresCol="features",
                 labelCol="label", keyCol="id", minorityClass=1, maxMemoryInMB=FOREST_MEMORY_MB):
        super().__init__()
        self._set(numTrees=numTrees, maxDepth=maxDepth, maxBins=maxBins, seed=seed, featuresCol=featuresCol,
                  labelCol=labelCol, keyCol=keyCol, minorityClass=minorityClass, maxMemoryInMB=maxMemoryInMB)

    def _fit(self, df: DataFrame):
        g = self.getOrDefault
        forest = RandomForestClassifier(
            featuresCol=g(self.featuresCol),
            labelCol=g(self.labelCol),
            numTrees=g(self.numTrees),
            maxDepth=g(self.maxDepth),
            maxBins=g(self.maxBins),
            featureSubsetStrategy="sqrt",
            seed=g(self.seed),
            maxMemoryInMB=g(self.maxMemoryInMB),
        )
        return self._fit_rebalanced(forest, df)


def perceptron_pipeline(features: Sequence[str], classifier: Estimator) -> Pipeline:
    """Null-aware scaling, sentinel fill, vector assembly, classifier."""
    cols = list(features)
    return Pipeline(stages=[
        NullAwareScaler(inputCols=cols),
        SentinelFiller(inputCols=cols, value=SENTINEL),
        VectorAssembler(inputCols=cols, outputCol="features"),
        classifier,
    ])


def forest_pipeline(features: Sequence[str], fill: Sequence[str], classifier: Estimator) -> Pipeline:
    """Sentinel fill of unscaled values, vector assembly, classifier."""
    return Pipeline(stages=[
        SentinelFiller(inputCols=list(fill), value=SENTINEL),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        classifier,
    ])


def predictions(model, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` columns, prediction (int) and the class-1 probability."""
    scored = model.transform(df)
    return scored.select(
        *keep,
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability")).getItem(1).alias("probability"),
    )


def class_evaluator(metric: str = "fMeasureByLabel", label: float = 1.0) -> MulticlassClassificationEvaluator:
    """F1 ('fMeasureByLabel') or recall ('recallByLabel') of one class; not
    Spark's default weighted F1."""
    return MulticlassClassificationEvaluator(
        metricName=metric, metricLabel=label, labelCol="label", predictionCol="prediction"
    )


@dataclass
class SearchResult:
    mean_metrics: list[float]
    best_index: int
    best_model: PipelineModel


def cross_validate(
    pipeline: Pipeline,
    grid: list[dict],
    data: DataFrame,
    evaluator: MulticlassClassificationEvaluator,
    folds: int = 3,
    fold_col: str = "fold",
    parallelism: int = 8,
) -> SearchResult:
    """Mean validation metric per parameter map over pre-assigned folds, and
    the best map refitted on all rows (ties go to the earliest map).

    Every fit is an independent Spark job sequence; up to ``parallelism`` of them
    run at once from driver threads, so small fits share the cluster instead of
    queueing. Maps that differ only in ``maxIter`` share a fit that ends before
    the least of their limits: a higher one would not change it.
    """
    data = spread(data).persist()
    alike: dict[str, list[int]] = {}
    limits = [next((v for p, v in m.items() if p.name == "maxIter"), 0) for m in grid]
    for j in sorted(range(len(grid)), key=limits.__getitem__):
        alike.setdefault(repr(sorted((p.name, v) for p, v in grid[j].items() if p.name != "maxIter")), []).append(j)
    tasks = [(i, maps) for i in range(folds) for maps in alike.values()]

    def run(task: tuple[int, list[int]]) -> dict[tuple[int, int], float]:
        i, maps = task
        train = data.where(F.col(fold_col) != i)
        valid = data.where(F.col(fold_col) == i)
        scores, ended = {}, False
        for j in maps:
            if not ended:
                model = pipeline.fit(train, grid[j])
                score = evaluator.evaluate(model.transform(valid))
                ended = getattr(model.stages[-1], "iterations", math.inf) < limits[j]
            scores[i, j] = score
        return scores

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        found = list(pool.map(inheritable_thread_target(data.sparkSession)(run), tasks))
    scores = {at: score for part in found for at, score in part.items()}
    means = [sum(scores[i, m] for i in range(folds)) / folds for m in range(len(grid))]
    best = max(range(len(means)), key=lambda m: (means[m], -m))
    best_model = pipeline.fit(data, grid[best])
    data.unpersist()
    return SearchResult(means, best, best_model)


def _class_one_metric(metric: str, tp, fp, positives):
    """Recall or F1 of class 1 from its confusion counts (0 when undefined)."""
    recall = F.coalesce(F.try_divide(tp.cast("double"), positives.cast("double")), F.lit(0.0))
    if metric == "recall":
        return recall
    if metric != "f1":
        raise ValueError(f"unknown metric {metric!r}")
    precision = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    return F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))


def rate_forest_sizes(
    blocks: Sequence,
    block: int,
    sizes: Sequence[int],
    scored_rows: DataFrame,
    metric: str = "recall",
    label: str = "label",
) -> list[float]:
    """Recall or F1 of class 1 on ``scored_rows`` for the forests made of the
    first ``size / block`` fitted blocks (each a forest of ``block`` trees).

    A forest predicts class 1 when its summed class-1 score beats the class-0
    score (a tie gives 0); summing block margins gives that for every size.
    All sizes are counted in one aggregation over the rows.
    """
    n_used = max(sizes) // block
    rows = scored_rows.select(label, "features")
    for b in range(n_used):
        m = blocks[b].copy()
        m.setRawPredictionCol(f"_raw{b}").setProbabilityCol("").setPredictionCol("")
        rows = m.transform(rows)
    margins = []
    for b in range(n_used):
        raw = vector_to_array(F.col(f"_raw{b}"))
        margins.append(raw.getItem(1) - raw.getItem(0))
    running = [reduce(lambda x, y: x + y, margins[:k]) for k in range(1, n_used + 1)]
    y = F.col(label) == 1
    aggs = [F.count_if(y).alias("_pos")]
    for j, s in enumerate(sizes):
        vote = running[s // block - 1] > 0
        aggs += [F.count_if(y & vote).alias(f"_tp{j}"), F.count_if(~y & vote).alias(f"_fp{j}")]
    counts = rows.agg(*aggs)
    row = counts.select(*[
        _class_one_metric(metric, F.col(f"_tp{j}"), F.col(f"_fp{j}"), F.col("_pos")).alias(f"m{j}")
        for j in range(len(sizes))
    ]).collect()[0]
    return [float(row[f"m{j}"]) for j in range(len(sizes))]


def forest_size_search(
    data: DataFrame,
    features: Sequence[str],
    fill: Sequence[str],
    sizes: Sequence[int],
    metric: str = "recall",
    folds: int = 3,
    fold_col: str = "fold",
    seed: int = 1234,
    key: str = "id",
    label: str = "label",
    max_depth: int = 12,
    max_bins: int = 64,
    parallelism: int = 8,
) -> SearchResult:
    """Cross-validated search over forest sizes, growing every size from
    shared blocks of trees.

    A random forest's class scores are the sums of its trees' leaf class
    shares, and its trees are grown independently. So a forest of ``k * b``
    trees is the union of ``k`` forests of ``b`` trees with different seeds,
    and its raw scores are the sums of theirs. Per fold, the training rows are
    rebalanced once and ``max(sizes) / b`` block forests are fitted
    (``b`` = greatest common divisor of the sizes); running sums of their
    scores on the validation rows rate every size in one aggregation. The
    whole search grows ``folds * max(sizes)`` trees instead of
    ``folds * sum(sizes)``. The best size (ties to the earliest) is then
    refitted as one forest on all rows.
    """
    sizes = list(sizes)
    block = reduce(math.gcd, sizes)
    n_blocks = max(sizes) // block
    prepare = PipelineModel(stages=[
        SentinelFiller(inputCols=list(fill), value=SENTINEL),
        VectorAssembler(inputCols=list(features), outputCol="features"),
    ])
    data = data.persist()
    train_sets = {}
    for i in range(folds):
        rows = oversample(data.where(F.col(fold_col) != i), key, label=label, seed=seed)
        # Fits run side by side, so a small one needs no more than one partition: each
        # further one would add up statistics of its own for nearly every node.
        train_sets[i] = prepare.transform(spread(rows, least=1)).select(
            "features", F.col(label).cast("double").alias(label)
        ).persist()

    def fit(task: tuple[int, int]):
        i, b = task
        forest = RandomForestClassifier(
            featuresCol="features", labelCol=label, numTrees=block, maxDepth=max_depth, maxBins=max_bins,
            featureSubsetStrategy="sqrt", seed=seed + b, maxMemoryInMB=FOREST_MEMORY_MB,
        )
        return forest.fit(train_sets[i])

    tasks = [(i, b) for b in range(n_blocks) for i in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        fitted = dict(zip(tasks, pool.map(inheritable_thread_target(data.sparkSession)(fit), tasks)))

    per_fold = [
        rate_forest_sizes(
            [fitted[(i, b)] for b in range(n_blocks)], block, sizes,
            prepare.transform(data.where(F.col(fold_col) == i)), metric, label,
        )
        for i in range(folds)
    ]
    for rows in train_sets.values():
        rows.unpersist()

    means = [sum(r[j] for r in per_fold) / folds for j in range(len(sizes))]
    best = max(range(len(sizes)), key=lambda j: (means[j], -j))
    final = forest_pipeline(
        features, fill,
        BalancedForest(numTrees=sizes[best], maxDepth=max_depth, maxBins=max_bins, seed=seed, keyCol=key,
                       labelCol=label),
    ).fit(data)
    data.unpersist()
    return SearchResult(means, best, final)
