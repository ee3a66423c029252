"""Forecast jobs: what they cover, that no batch is judged by a model that knows
it, and that they beat plain guesses."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from helpers import sf_dir
from tapline.config import VOTE_COLUMNS
from tapline.operators import models as MO
from tapline.plans import dataset, forecasts, lab, prep


def test_brands_are_told_from_readings(spark):
    folder = sf_dir("sf0.01")
    rows = forecasts.infer_brands(spark, folder).collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in lab.clean_measurements(spark, folder).select("id").collect())
    assert all(r.brand in dataset.brand_names() and 0 <= r.probability <= 1 for r in rows)
    known = [r for r in rows if r.known_brand]
    usual = Counter(r.known_brand for r in known).most_common(1)[0][1]
    assert sum(r.brand == r.known_brand for r in known) > usual


def test_comments_tell_of_faults(spark):
    rows = forecasts.comment_vote_conflicts(spark, sf_dir("sf0.01")).collect()
    assert len({(r.site, r.response_id) for r in rows}) == len(rows)
    assert all(r.prediction == (r.probability > 0.5) for r in rows)
    share = sum(r.failed for r in rows) / len(rows)
    caught = sum(r.failed and r.prediction for r in rows)
    assert 2 * caught / sum(r.failed + r.prediction for r in rows) > 2 * share / (1 + share)


class Watched:
    """A model that scores all alike and checks that it never knew what it judges."""

    def fit(self, df):
        self.known = {r.id for r in df.collect()}
        return self

    def transform(self, df):
        assert self.known and not self.known & {r.id for r in df.collect()} and "label" not in df.columns
        return df.withColumn("probability", array_to_vector(F.array(F.lit(0.5), F.lit(0.5))))


def test_batches_are_judged_by_others_only(spark):
    rows = [(f"b{i % 40}", float(i % 2), i) for i in range(80)]
    judged = forecasts.judged_by_others(spark.createDataFrame(rows, "id string, label double, x long"), Watched(), 2)
    assert sorted(r.x for r in judged.collect()) == list(range(80))
    nothing = spark.createDataFrame([("a", None, 1)], "id string, label double, x long")
    assert forecasts.judged_by_others(nothing, Watched(), 4).first().scores == [0.25] * 4


def test_modalities_beat_the_mean(spark):
    folder = sf_dir("sf0.01")
    rows = {r.id: r for r in forecasts.forecast_modalities(spark, folder).collect()}
    split = {r.id: r.split for r in prep.train_test_split(spark, folder).collect()}
    assert len(rows) == lab.clean_measurements(spark, folder).count()
    assert all(r.split == split.get(i, "new") for i, r in rows.items())
    assert all(0 <= r[c] <= 1 for r in rows.values() for c in VOTE_COLUMNS)
    true = dataset.batch_dataset_multi_target(spark, folder).collect()
    error = usual = 0
    for c in VOTE_COLUMNS:
        train = [r[c] for r in true if split[r.id] == "train"]
        mean = sum(train) / len(train)
        error += sum((rows[r.id][c] - r[c]) ** 2 for r in true if split[r.id] == "test")
        usual += sum((mean - r[c]) ** 2 for r in true if split[r.id] == "test")
    assert error < usual


def test_alarms_are_explained_by_single_readings(spark, monkeypatch):
    folder = sf_dir("sf0.001")
    features = dataset.feature_names()
    net = MultilayerPerceptronClassifier(layers=[len(features), 4, 2], maxIter=40, seed=1)
    model = MO.perceptron_pipeline(features, net).fit(dataset.materialize_dataset(spark, folder))
    monkeypatch.setattr(forecasts, "saved_model", lambda *_: model)
    rows = forecasts.explain_alarms(spark, folder).collect()
    batches = forecasts.measured_batches(spark, folder)
    alarms = {r.id: r.probability for r in MO.predictions(model, batches).where("prediction = 1").collect()}
    wide = {r.id: r.asDict() for r in batches.collect()}
    expected = {(i, c) for i in alarms for c in dataset.component_names() if wide[i][c] is not None}
    assert rows and {(r.id, r.component) for r in rows} == expected and len(rows) == len(expected)
    means = dict(zip(features, model.stages[0].getOrDefault("means")))
    for r in rows:
        assert r.reading == wide[r.id][r.component] and r.probability == alarms[r.id]
        assert r.effect == r.probability - r.probability_without
        assert r["rank"] == 1 + sum(o.id == r.id and o.effect > r.effect for o in rows)
    one = rows[0]
    changed = batches.where(F.col("id") == one.id).withColumn(one.component, F.lit(means[one.component]))
    assert MO.predictions(model, changed).first().probability == pytest.approx(one.probability_without)
