"""Model operators on a small made-up table: the forest-size search against
plain cross-validation, the property it rests on, and pipeline storage."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tapline.operators import models as MO
from tapline.operators.sampling import stratified_folds

FEATURES = ["f1", "f2", "f3"]


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(11)
    rows = []
    for i in range(150):
        a, b = rng.random(), rng.random()
        label = 1 if a + 0.3 * rng.random() > 0.95 else 0
        rows.append((f"b{i:04d}", None if i % 13 == 0 else a, b, float(i % 5), label))
    df = spark.createDataFrame(rows, "id string, f1 double, f2 double, f3 double, label int")
    return stratified_folds(df, "id", "label", 3, 1234).persist()


def test_forest_scores_are_sums_of_tree_shares(spark, table):
    data = VectorAssembler(inputCols=["f2", "f3"], outputCol="features").transform(table.where("f1 is not null"))
    data = data.withColumn("label", F.col("label").cast("double"))
    forest = RandomForestClassifier(numTrees=3, maxDepth=4, seed=3).fit(data)
    total = None
    for k, tree in enumerate(forest.trees):
        tree.setProbabilityCol(f"p{k}").setRawPredictionCol(f"r{k}").setPredictionCol(f"y{k}")
        data = tree.transform(data)
        share = vector_to_array(F.col(f"p{k}")).getItem(1)
        total = share if total is None else total + share
    rows = forest.transform(data).select(vector_to_array("rawPrediction").getItem(1).alias("raw"), total.alias("sum"))
    assert all(math.isclose(r["raw"], r["sum"], abs_tol=1e-9) for r in rows.collect())


def test_rate_forest_sizes_matches_brute_force(spark, table):
    data = VectorAssembler(inputCols=["f2", "f3"], outputCol="features").transform(table.where("f1 is not null"))
    data = data.withColumn("label", F.col("label").cast("double"))
    train, valid = data.where("fold != 0"), data.where("fold = 0")
    blocks = [RandomForestClassifier(numTrees=2, maxDepth=3, seed=s).fit(train) for s in (1, 2, 3)]
    margins = []
    for b in blocks:
        raws = b.transform(valid).select("id", vector_to_array("rawPrediction").alias("r")).collect()
        margins.append({r["id"]: r["r"][1] - r["r"][0] for r in raws})
    labels = {r["id"]: r["label"] for r in valid.collect()}
    for metric in ("recall", "f1"):
        got = MO.rate_forest_sizes(blocks, 2, [2, 4, 6], valid, metric)
        for j, k in enumerate((1, 2, 3)):
            pred = {i: int(sum(m[i] for m in margins[:k]) > 0) for i in labels}
            tp = sum(1 for i in labels if labels[i] == 1 and pred[i] == 1)
            fp = sum(1 for i in labels if labels[i] == 0 and pred[i] == 1)
            pos = sum(1 for i in labels if labels[i] == 1)
            rec = tp / pos if pos else 0.0
            prec = tp / (tp + fp) if tp + fp else 0.0
            want = rec if metric == "recall" else (2 * prec * rec / (prec + rec) if prec + rec else 0.0)
            assert math.isclose(got[j], want, abs_tol=1e-12), (metric, k)


def test_block_search_rates_every_size(spark, table):
    res = MO.forest_size_search(table, FEATURES, FEATURES, [2, 4, 6], metric="f1", folds=3, max_depth=4, parallelism=4)
    assert len(res.mean_metrics) == 3
    assert all(0.0 <= m <= 1.0 for m in res.mean_metrics)
    assert res.best_index == max(range(3), key=lambda j: (res.mean_metrics[j], -j))
    scored = MO.predictions(res.best_model, table, keep=["id", "label"])
    assert scored.count() == table.count()
    assert scored.where("probability < 0 or probability > 1 or prediction not in (0, 1)").count() == 0


def test_small_block_forests_fit_on_one_partition(table, monkeypatch):
    """Each partition adds up split statistics of its own for nearly every node."""
    fit, seen = RandomForestClassifier.fit, []
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    MO.forest_size_search(table, FEATURES, FEATURES, [2, 4], folds=3, max_depth=2)
    *blocks, _ = seen
    assert blocks == [1] * 6


def test_perceptron_pipeline_round_trip(spark, table, scratch):
    clf = MO.BalancedPerceptron(inputSize=3, hiddenLayers=(4,), maxIter=30, seed=7)
    model = MO.perceptron_pipeline(FEATURES, clf).fit(table.drop("fold"))
    path = str(scratch / "perceptron")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    a = sorted(tuple(r) for r in MO.predictions(model, table).collect())
    b = sorted(tuple(r) for r in MO.predictions(loaded, table).collect())
    assert a == b


def test_sigmoid_net_weights_layout_and_bounds():
    layers = [3, 5, 4, 2]
    w = MO.sigmoid_net_weights(layers, 9).toArray()
    assert len(w) == 3 * 5 + 5 + 5 * 4 + 4 + 4 * 2 + 2
    offset = 0
    for k, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:])):
        bound = (1.0 if k == len(layers) - 2 else 4.0) * math.sqrt(6.0 / (n_in + n_out))
        weights = w[offset : offset + n_in * n_out]
        biases = w[offset + n_in * n_out : offset + n_in * n_out + n_out]
        assert (abs(weights) <= bound).all() and (biases == 0).all()
        offset += n_in * n_out + n_out
    assert (MO.sigmoid_net_weights(layers, 9).toArray() == w).all()


def test_deep_perceptron_learns_both_classes(spark, table):
    clf = MO.BalancedPerceptron(inputSize=3, hiddenLayers=(16, 16, 16, 16, 16, 16, 8), maxIter=200, seed=1234)
    model = MO.perceptron_pipeline(FEATURES, clf).fit(table.drop("fold"))
    predicted = {r["prediction"] for r in MO.predictions(model, table).collect()}
    assert predicted == {0, 1}
