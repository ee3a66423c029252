"""Mini-batch training on made-up rows: it stops by itself, every task takes part,
and the model depends on the rows alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tapline.operators import models as MO
from tapline.operators.perceptron import train_perceptron


@pytest.fixture(scope="module")
def points(spark):
    a, b = F.rand(1), F.rand(2)
    drawn = spark.range(3000).select(F.col("id").cast("string").alias("id"), a.alias("a"), b.alias("b"))
    return drawn.withColumn("label", (F.col("a") > F.col("b")).cast("int")).localCheckpoint()


def test_training_ends_by_itself_and_does_not_depend_on_the_order_of_rows(spark, points):
    learner = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), MO.Perceptron(2, (8, 8), stepSize=0.01)])
    one, other = learner.fit(points), learner.fit(points.orderBy(F.desc("b")).repartition(5))
    assert one.stages[-1].iterations < 1000
    assert (one.stages[-1].weights.toArray() == other.stages[-1].weights.toArray()).all()
    assert MO.predictions(one, points, keep=["label"]).where("label = prediction").count() > 2850


def test_tasks_learn_together(spark, points):
    rows = points.select(F.array("a", "b").cast("array<float>").alias("x"), F.col("label").alias("y"), (F.col("id") % 10 == 0).alias("held"))
    rows = rows.repartition(4, "x").sortWithinPartitions("x").persist()
    start = MO.sigmoid_net_weights([2, 8, 2], 1).toArray()
    found, taken = train_perceptron(rows, start, [2, 8, 2], 0.01, 60, 1e-4, 1)
    again, _ = train_perceptron(rows, start, [2, 8, 2], 0.01, 60, 1e-4, 1)
    assert taken <= 60 and (found == again).all() and np.isfinite(found).all()
    model = MO.perceptron_model(spark, [2, 8, 2], found)
    assert model.weights.toArray() == pytest.approx(found)
    ready = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(points)
    assert model.transform(ready).where("label = prediction").count() > 2700
    rows.unpersist()
