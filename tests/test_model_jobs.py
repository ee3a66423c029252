"""Model jobs from training to scoring, on the smallest data set with small nets
and forests, and while lab results keep arriving."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, sf_dir
from tapline.plans import dataset, inputs, lab, models, prep, streams
from tapline.plans.inputs import TABLES
from tapline.sources.store import write_table


@pytest.fixture(scope="module")
def small():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "HIDDEN_LAYERS", {"A": (4,), "B": (6,)})
        patch.setattr(models, "MAX_ITERS", (40, 20))
        patch.setattr(models, "FOREST_SIZES", (4, 8))
        yield


@pytest.fixture(scope="module")
def folder(small, scratch):
    """Tables as folders, to which files can be added."""
    path = scratch / "plant"
    for table in TABLES:
        (path / f"{table}.parquet").mkdir(parents=True)
        shutil.copyfile(os.path.join(sf_dir("sf0.001"), f"{table}.parquet"), path / f"{table}.parquet" / "1.parquet")
    return str(path)


def test_training_reports_on_the_holdout(spark, folder):
    test = prep.train_test_split(spark, folder).where("split = 'test'")
    for job in (models.train_and_evaluate, models.train_and_evaluate_forest, models.train_and_evaluate_original_order):
        report = {r["class"]: r for r in job(spark, folder).collect()}
        assert set(report) == {"0", "1", "macro avg", "weighted avg"}
        assert report["0"].support + report["1"].support == report["macro avg"].support == test.count()
        assert report["1"].support == test.where("label = 1").count() and 0 <= report["0"].accuracy <= 1


def test_searches_rate_every_setting(spark, folder):
    scores = models.grid_search_mlp(spark, folder).collect()
    assert sorted((r.candidate, r.hidden_layers, r.learning_rate, r.max_iter) for r in scores) == [
        (1, "A", 0.01, 40), (2, "A", 0.01, 20), (3, "A", 0.001, 40), (4, "A", 0.001, 20),
        (5, "B", 0.01, 40), (6, "B", 0.01, 20), (7, "B", 0.001, 40), (8, "B", 0.001, 20),
    ]
    best = models.select_best_model(spark, folder).first()
    assert best == min(scores, key=lambda r: (-r.mean_f1, r.candidate))
    assert [r.num_trees for r in models.grid_search_forest(spark, folder).orderBy("candidate").collect()] == [4, 8]


def test_single_models_predict_the_holdout(spark, folder):
    ids = {r.id for r in prep.train_test_split(spark, folder).where("split = 'test'").collect()}
    for job in (models.mlp_classifier, models.random_forest_classifier):
        rows = job(spark, folder).collect()
        assert {r.id for r in rows} == ids and len(rows) == len(ids)
        assert all(r.prediction in (0, 1) and 0 <= r.probability <= 1 for r in rows)


def test_forest_beats_chance(spark, small):
    """F1 above what calling every batch a failure would reach."""
    rows = models.random_forest_classifier(spark, sf_dir("sf0.01")).collect()
    caught = sum(r.label and r.prediction for r in rows)
    share = sum(r.label for r in rows) / len(rows)
    assert 2 * caught / sum(r.label + r.prediction for r in rows) > 2 * share / (1 + share)


def test_saved_model_predicts_the_same(spark, folder):
    rows = models.model_save_load(spark, folder).collect()
    assert rows and all((r.prediction_saved, r.probability_saved) == (r.prediction_loaded, r.probability_loaded) for r in rows)


def test_alarm_curve_counts_every_cut(spark, folder):
    curve = models.alarm_threshold_curve(spark, folder).orderBy(F.desc("cut")).collect()
    labels = {r.id: r.label for r in prep.train_test_split(spark, folder).where("split = 'test'").collect()}
    scored = [(r.probability, labels[r.id]) for r in models.score_batches(spark, folder).collect() if r.id in labels]
    assert [r.cut for r in curve] == sorted({p for p, _ in scored}, reverse=True)
    for r in curve:
        alarms = [label for p, label in scored if p >= r.cut]
        assert (r.alarms, r.caught) == (len(alarms), sum(alarms))
        assert r.precision == pytest.approx(r.caught / r.alarms) and r.recall == pytest.approx(r.caught / max(1, sum(labels.values())))


def test_model_outlives_new_readings(spark, folder, monkeypatch):
    """New lab results are scored with the saved model, by the stream as well."""
    before = models.score_batches(spark, folder).count()
    streams.stream_score_lab_results(spark, folder)
    new = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "lab_results.parquet"))
    new.withColumn("ResultId", F.col("ResultId") + 10**9).write.mode("append").parquet(os.path.join(folder, "lab_results.parquet"))
    monkeypatch.setattr(models, "mlp_search", lambda *a, **k: pytest.fail("trained again"))
    scored = models.score_batches(spark, folder)
    assert scored.count() == lab.clean_measurements(spark, folder).count() > before
    streamed = streams.stream_score_lab_results(spark, folder)
    assert rows_of(map(tuple, streamed.collect())) == rows_of(map(tuple, scored.collect()))


def test_backtest_knows_only_the_past(spark, scratch, monkeypatch):
    """Turning the verdicts of the last year changes nothing in earlier years."""
    folder = sf_dir("sf0.001")
    found = {r.year: r for r in models.backtest_by_year(spark, folder).collect()}
    years = sorted(found)
    batches = dataset.materialize_dataset(spark, folder)
    assert found[years[-1]].train_batches + found[years[-1]].batches == batches.count()
    assert all(found[b].train_batches == found[a].train_batches + found[a].batches for a, b in zip(years, years[1:]))
    assert all(r.caught <= min(r.alarms, r.failed) and max(r.alarms, r.failed) <= r.batches for r in found.values())
    started = inputs.clean_votes(spark, folder).where("is_validated = 1").groupBy("id").agg(F.min("session_start").alias("at"))
    last = started.where(F.year("at") == years[-1]).select("id", F.lit(1).alias("turned"))
    label = F.when(F.col("turned") == 1, 1 - F.col("label")).otherwise(F.col("label"))
    turned = write_table(batches.join(last, "id", "left").withColumn("label", label).drop("turned"), str(scratch / "turned"))
    monkeypatch.setattr(models, "materialize_dataset", lambda *_: turned)
    again = {r.year: r for r in models.backtest_by_year(spark, folder).collect()}
    assert [again[y] for y in years[:-1]] == [found[y] for y in years[:-1]]
    assert again[years[-1]].alarms == found[years[-1]].alarms and again[years[-1]].failed != found[years[-1]].failed
