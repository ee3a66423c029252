"""Model jobs: train, tune, evaluate, store and apply the verdict classifiers.

Flow of ``train_and_evaluate``: stored batch table -> seeded 90/10 holdout ->
stratified folds over the training rows -> cross-validated search in which
every fold fits its own scaling moments and rebalances its own training rows
-> winner refitted on all training rows -> holdout report -> model stored
under a prefix. The search result (scores and refitted winner) is stored
under a location keyed by the data and the search settings, so the jobs that
only need the winner (selection, scoring, save/load checks) reuse it instead
of searching again.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.config import SPLIT_SEED, TEST_FRACTION
from tapline.functions.columns import utc_date
from tapline.operators import measurements as M
from tapline.operators import metrics as ME
from tapline.operators import models as MO
from tapline.operators import sampling as S
from tapline.operators import votes as V
from tapline.operators.features import scale_and_fill
from tapline.operators.running import running_totals
from tapline.plans import inputs
from tapline.plans.dataset import brand_names, component_names, feature_names, materialize_dataset
from tapline.sources.store import finished_result, fresh_folder, input_version, job_folder, next_result, write_table

HIDDEN_LAYERS = {
    "A": (128, 128, 128, 128, 128, 128, 128),
    "B": (128, 128, 128, 128, 64, 32, 16),
}
LEARNING_RATES = (0.01, 0.001)
MAX_ITERS = (1500, 1000)
FOREST_SIZES = tuple(range(50, 701, 50))
FOLDS = 3


@dataclass
class Search:
    scores: DataFrame
    best: dict
    model: PipelineModel
    extra: dict = field(default_factory=dict)


def mlp_candidates() -> list[dict]:
    """The perceptron grid, numbered with layers varying slowest, then
    learning rate, then iteration cap."""
    out = []
    for layers in HIDDEN_LAYERS:
        for lr in LEARNING_RATES:
            for it in MAX_ITERS:
                out.append({"candidate": len(out) + 1, "hidden_layers": layers, "learning_rate": lr, "max_iter": it})
    return out


def forest_candidates() -> list[dict]:
    return [{"candidate": i + 1, "num_trees": n} for i, n in enumerate(FOREST_SIZES)]


def split_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training rows with their fold, test rows) of the stored batch table."""
    split = S.holdout_split(materialize_dataset(spark, data_dir), "id", SPLIT_SEED, TEST_FRACTION)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return S.stratified_folds(train, "id", "label", FOLDS, SPLIT_SEED), test


def _perceptron(hidden: str = "B", lr: float = 0.001, max_iter: int = 1000) -> MO.BalancedPerceptron:
    return MO.BalancedPerceptron(
        inputSize=len(feature_names()), hiddenLayers=HIDDEN_LAYERS[hidden], maxIter=max_iter, stepSize=lr,
        seed=SPLIT_SEED,
    )


def perceptron_grid(clf: MO.Perceptron) -> list[dict]:
    """The perceptron settings as parameter maps."""
    return [
        {clf.hiddenLayers: list(HIDDEN_LAYERS[c["hidden_layers"]]), clf.stepSize: c["learning_rate"], clf.maxIter: c["max_iter"]}
        for c in mlp_candidates()
    ]


def _stored_search(spark, data_dir, name, candidates, columns, run, rebuild: bool) -> Search:
    """Load a finished search stored under ``name``, or run and store it.

    The scores table is written last and marks the search as finished.
    """
    base = job_folder(spark, data_dir, "searches", input_version(spark, data_dir, inputs.TABLES), name)
    if not rebuild and (stored := finished_result(spark, base, "scores")):
        scores = spark.read.parquet(f"{stored}/scores")
        best = scores.orderBy(F.desc(columns[-1]), "candidate").first().asDict()
        return Search(scores, best, PipelineModel.load(f"{stored}/model"))
    metrics, best_index, model = run()
    rows = [tuple(c[k] for k in columns[:-1]) + (float(m),) for c, m in zip(candidates, metrics)]
    scores = spark.createDataFrame(rows, ", ".join(f"{k} {t}" for k, t in _column_types(columns)))
    target = next_result(spark, base)
    model.write().save(f"{target}/model")
    stored = write_table(scores, f"{target}/scores")
    return Search(stored, candidates[best_index] | {columns[-1]: metrics[best_index]}, model)


def _column_types(columns):
    types = {"candidate": "int", "hidden_layers": "string", "learning_rate": "double", "max_iter": "int",
             "num_trees": "int", "mean_f1": "double", "mean_recall": "double"}
    return [(c, types[c]) for c in columns]


def mlp_search(spark: SparkSession, data_dir: str, rebuild: bool = False, parallelism: int = 8) -> Search:
    """Cross-validated perceptron search with fold-local scaling and
    rebalancing, scored by F1 of the fail class.
    """
    candidates = mlp_candidates()
    columns = ["candidate", "hidden_layers", "learning_rate", "max_iter", "mean_f1"]

    def run():
        train, _ = split_tables(spark, data_dir)
        clf = _perceptron()
        pipeline = MO.perceptron_pipeline(feature_names(), clf)
        res = MO.cross_validate(pipeline, perceptron_grid(clf), train, MO.class_evaluator("fMeasureByLabel"), FOLDS,
                                parallelism=parallelism)
        return res.mean_metrics, res.best_index, res.best_model

    return _stored_search(spark, data_dir, "mlp-mini-batch", candidates, columns, run, rebuild)


def forest_search(spark: SparkSession, data_dir: str, rebuild: bool = False, parallelism: int = 8) -> Search:
    """Cross-validated forest search on sentinel-filled, unscaled features
    with fold-local rebalancing, scored by recall of the fail class. Every
    size is grown from shared blocks of trees (see
    :func:`tapline.operators.models.forest_size_search`)."""
    candidates = forest_candidates()
    columns = ["candidate", "num_trees", "mean_recall"]

    def run():
        train, _ = split_tables(spark, data_dir)
        res = MO.forest_size_search(
            train, feature_names(), component_names(), [c["num_trees"] for c in candidates], metric="recall",
            folds=FOLDS, seed=SPLIT_SEED, parallelism=parallelism,
        )
        return res.mean_metrics, res.best_index, res.best_model

    return _stored_search(spark, data_dir, "forest-blocks", candidates, columns, run, rebuild)


def grid_search_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated F1 of the fail class for every perceptron setting."""
    return mlp_search(spark, data_dir).scores.select("candidate", "hidden_layers", "learning_rate", "max_iter", "mean_f1")


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated recall of the fail class for every forest size."""
    return forest_search(spark, data_dir).scores.select("candidate", "num_trees", "mean_recall")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning perceptron setting (refitted on all training rows by the
    search) with its score."""
    scores = mlp_search(spark, data_dir).scores
    return scores.orderBy(F.desc("mean_f1"), "candidate").limit(1)


def _report(scored: DataFrame) -> DataFrame:
    return ME.classification_report(scored, with_accuracy=True)


def model_folder(spark: SparkSession, data_dir: str, prefix: str, kind: str) -> str:
    """Where the models saved under ``prefix`` lie. New input does not move it: a
    saved model goes on scoring until another one is trained."""
    return job_folder(spark, data_dir, "models", f"{prefix}_{kind}")


def save_model(model: PipelineModel, base: str, spark: SparkSession) -> str:
    """Store a model as the latest under ``base`` and return its folder. The
    marker is written last, so a half-written model is never loaded."""
    target = next_result(spark, base)
    model.write().save(f"{target}/model")
    write_table(spark.range(1), f"{target}/done")
    return f"{target}/model"


def train_and_evaluate(spark: SparkSession, data_dir: str, prefix: str = "best") -> DataFrame:
    """Tune and refit the perceptron, report on the holdout, store the report
    and the model (under ``prefix``)."""
    search = mlp_search(spark, data_dir)
    _, test = split_tables(spark, data_dir)
    scored = MO.predictions(search.model, test, keep=["id", "label"])
    report = write_table(_report(scored), fresh_folder(spark, data_dir, "reports", "mlp"))
    save_model(search.model, model_folder(spark, data_dir, prefix, "mlp"), spark)
    return report


def train_and_evaluate_forest(spark: SparkSession, data_dir: str, prefix: str = "best") -> DataFrame:
    """Same job with the random forest, tuned on recall of failures."""
    search = forest_search(spark, data_dir)
    _, test = split_tables(spark, data_dir)
    scored = MO.predictions(search.model, test, keep=["id", "label"])
    report = write_table(_report(scored), fresh_folder(spark, data_dir, "reports", "forest"))
    save_model(search.model, model_folder(spark, data_dir, prefix, "forest"), spark)
    return report


def train_and_evaluate_original_order(spark: SparkSession, data_dir: str, parallelism: int = 8) -> DataFrame:
    """The original evaluation order, kept for comparison: the test rows are
    scaled on their own moments, and the training rows are scaled on theirs
    and rebalanced once before the folds are formed (so copies of a row can
    sit in training and validation folds alike)."""
    split = S.holdout_split(materialize_dataset(spark, data_dir), "id", SPLIT_SEED, TEST_FRACTION)
    feats = feature_names()
    train = scale_and_fill(split.where(F.col("split") == "train").drop("split"), feats)
    test = scale_and_fill(split.where(F.col("split") == "test").drop("split"), feats)
    balanced = S.oversample(train, "id", seed=SPLIT_SEED).withColumn(
        "row_key", F.concat_ws(":", F.col("id"), F.col("copy").cast("string"))
    )
    folded = S.stratified_folds(balanced, "row_key", "label", FOLDS, SPLIT_SEED)
    clf = MO.Perceptron(inputSize=len(feats), seed=SPLIT_SEED)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"), clf])
    res = MO.cross_validate(
        pipeline, perceptron_grid(clf), folded.withColumn("label", F.col("label").cast("double")),
        MO.class_evaluator("fMeasureByLabel"), FOLDS, parallelism=parallelism,
    )
    scored = MO.predictions(res.best_model, test, keep=["id", "label"])
    return write_table(_report(scored), fresh_folder(spark, data_dir, "reports", "mlp-original-order"))


def _fit_single(spark, data_dir, pipeline):
    train, test = split_tables(spark, data_dir)
    model = pipeline.fit(train.drop("fold"))
    return MO.predictions(model, test, keep=["id", "label"])


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One perceptron (layers B, 1000 iterations, learning rate 0.001) fitted
    on rebalanced training rows; predictions for the test rows."""
    return _fit_single(spark, data_dir, MO.perceptron_pipeline(feature_names(), _perceptron("B", 0.001, 1000)))


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree forest on sentinel-filled, unscaled, rebalanced training
    rows; predictions for the test rows."""
    pipeline = MO.forest_pipeline(feature_names(), component_names(), MO.BalancedForest(numTrees=100, seed=SPLIT_SEED))
    return _fit_single(spark, data_dir, pipeline)


def saved_model_path(spark: SparkSession, data_dir: str, prefix: str = "best") -> str:
    """Folder of the perceptron last stored by ``train_and_evaluate``; trained when
    there is none."""
    base = model_folder(spark, data_dir, prefix, "mlp")
    if not finished_result(spark, base, "done"):
        train_and_evaluate(spark, data_dir, prefix)
    return f"{finished_result(spark, base, 'done')}/model"


def saved_model(spark: SparkSession, data_dir: str, prefix: str = "best") -> PipelineModel:
    return PipelineModel.load(saved_model_path(spark, data_dir, prefix))


def model_save_load(spark: SparkSession, data_dir: str, prefix: str = "best") -> DataFrame:
    """Save the winning fitted pipeline under ``prefix``, where scoring finds it,
    load it back and compare its test predictions with the in-memory model's."""
    model = mlp_search(spark, data_dir).model
    path = save_model(model, model_folder(spark, data_dir, prefix, "mlp"), spark)
    loaded = PipelineModel.load(path)
    _, test = split_tables(spark, data_dir)
    test = test.persist()
    before = MO.predictions(model, test).withColumnsRenamed(
        {"prediction": "prediction_saved", "probability": "probability_saved"}
    )
    after = MO.predictions(loaded, test).withColumnsRenamed(
        {"prediction": "prediction_loaded", "probability": "probability_loaded"}
    )
    return before.join(after, "id").select(
        "id", "prediction_saved", "prediction_loaded", "probability_saved", "probability_loaded"
    )


def scoring_features(wide: DataFrame, brands: DataFrame) -> DataFrame:
    """Feature rows for every measured batch, tasted or not: first readings
    plus brand indicators (0 for a batch without validated votes)."""
    joined = wide.join(brands, "id", "left")
    return joined.select(
        "id", *component_names(), *[F.coalesce(F.col(b), F.lit(0)).alias(b) for b in brand_names()]
    )


def score_batches(spark: SparkSession, data_dir: str, prefix: str = "best") -> DataFrame:
    """Predict every measured batch with the stored model and store the
    predictions as a table."""
    model = saved_model(spark, data_dir, prefix)
    wide = M.wide_first_readings(inputs.lab_results(spark, data_dir))
    scored = MO.predictions(model, scoring_features(wide, V.brand_rollup(inputs.clean_votes(spark, data_dir))))
    return write_table(scored, fresh_folder(spark, data_dir, "predictions"))


def alarm_threshold_curve(spark: SparkSession, data_dir: str, prefix: str = "best") -> DataFrame:
    """Alarms, caught failures and their ratios at every probability from which the
    saved model might call a batch of the holdout a failure.

    Rows with equal probability are counted together before they are ordered, so
    a cut never separates them.
    """
    _, test = split_tables(spark, data_dir)
    scored = MO.predictions(saved_model(spark, data_dir, prefix), test, keep=["id", "label"])
    cuts = scored.groupBy(F.col("probability").alias("cut")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("failures")
    )
    folder = fresh_folder(spark, data_dir, "alarm_cuts")
    curve = running_totals(cuts, [], "cut", {"rows": "alarms", "failures": "caught"}, folder, descending=True)
    failed = curve.agg(F.max("caught")).first()[0]
    return curve.select("cut", "alarms", "caught", *ME.alarm_ratios(F.col("caught"), F.col("alarms"), F.lit(failed)))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well models trained on the past alone would have predicted each year's
    failures.

    A batch belongs to the UTC year of its first validated session. For each
    year but the first, a random forest is fitted on all batches of the years
    before; if these share one verdict, that is the prediction.
    """
    votes = V.validated(inputs.clean_votes(spark, data_dir))
    years = votes.groupBy("id").agg(F.year(utc_date(F.min("session_start"))).alias("year"))
    dated = write_table(materialize_dataset(spark, data_dir).join(years, "id"), fresh_folder(spark, data_dir, "dated_batches"))
    counts = dated.groupBy("year").agg(F.count(F.lit(1)).alias("batches"), F.sum("label").alias("failed")).orderBy("year").collect()
    scored, earlier = [], []
    for year in counts:
        if earlier:
            size, failed = (sum(y[c] for y in earlier) for c in ("batches", "failed"))
            now = dated.where(F.col("year") == year["year"])
            if 0 < failed < size:
                forest = MO.BalancedForest(numTrees=100, seed=SPLIT_SEED)
                pipeline = MO.forest_pipeline(feature_names(), component_names(), forest)
                model = pipeline.fit(dated.where(F.col("year") < year["year"]).drop("year"))
                now = MO.predictions(model, now, keep=["year", "label"])
            else:
                now = now.withColumn("prediction", F.lit(int(failed > 0)))
            scored.append(now.select("year", F.lit(size).cast("long").alias("train_batches"), "label", "prediction"))
        earlier.append(year)
    if not scored:
        scored = [dated.where("false").select("year", F.lit(0).cast("long").alias("train_batches"), "label", F.lit(0).alias("prediction"))]
    alarm, fail = F.col("prediction") == 1, F.col("label") == 1
    counted = reduce(DataFrame.union, scored).groupBy("year", "train_batches").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(fail).alias("failed"), F.count_if(alarm).alias("alarms"), F.count_if(alarm & fail).alias("caught")
    )
    return counted.select("*", *ME.alarm_ratios(F.col("caught"), F.col("alarms"), F.col("failed")))
