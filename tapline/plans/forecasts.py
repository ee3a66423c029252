"""Forecasts from lab readings and comments: brands, tasting modalities, faults
that votes do not show, and the readings behind an alarm."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.config import SPLIT_SEED, VOTE_COLUMNS
from tapline.functions.columns import portable_hash, tokens
from tapline.operators import measurements as M
from tapline.operators import models as MO
from tapline.operators import votes as V
from tapline.operators.features import NullAwareScalerModel, SentinelFiller
from tapline.plans import inputs
from tapline.plans.dataset import brand_names, build_multi_target_dataset, component_names, feature_names
from tapline.plans.models import saved_model, scoring_features
from tapline.plans.prep import train_test_split
from tapline.sources.store import fresh_folder, write_table

FOLDS = 3


def measured_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored features of every measured batch, tasted or not."""
    wide = M.wide_first_readings(inputs.lab_results(spark, data_dir))
    features = scoring_features(wide, V.brand_rollup(inputs.clean_votes(spark, data_dir)))
    return write_table(features, fresh_folder(spark, data_dir, "measured_batches"))


def judged_by_others(df: DataFrame, learner: Pipeline, classes: int) -> DataFrame:
    """``df`` with the ``scores`` of its classes (array) from a model that has learned
    from other batches only: batches are dealt into folds by ``id``, and each fold is
    judged by the model of the rest.

    ``learner`` reads ``label``, null where nothing is to be learned. Where the
    rest has no label, all classes score the same.
    """
    dealt = df.withColumn("_fold", F.pmod(portable_hash(SPLIT_SEED, F.col("id")), F.lit(FOLDS)).cast("int"))
    labelled = {r["_fold"]: r["count"] for r in dealt.where("label IS NOT NULL").groupBy("_fold").count().collect()}
    judged = []
    for fold in range(FOLDS):
        mine = dealt.where(F.col("_fold") == fold)
        if any(n for other, n in labelled.items() if other != fold):
            model = learner.fit(dealt.where((F.col("_fold") != fold) & F.col("label").isNotNull()))
            scores = vector_to_array("probability")
            mine = model.transform(mine.drop("label"))
        else:
            scores = F.array_repeat(F.lit(1 / classes), classes)
        judged.append(mine.select("id", *[c for c in df.columns if c not in ("id", "label")], scores.alias("scores")))
    return reduce(DataFrame.union, judged)


def infer_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand each measured batch most resembles, by its readings.

    It completes batches that nobody has tasted yet. Where it differs from the
    brand named by the panel, samples may have been mixed up. Batches tasted
    under several brands have no known one.
    """
    brands, readings = brand_names(), component_names()
    named = F.filter(F.array(*[F.when(F.col(b) == 1, i) for i, b in enumerate(brands)]), lambda x: x.isNotNull())
    # The label names all brands, so that each fold's model knows the same ones.
    label = F.when(F.size(named) == 1, F.get(named, F.lit(0))).cast("double")
    table = measured_batches(spark, data_dir).select(
        "id", label.alias("label", metadata={"ml_attr": {"type": "nominal", "vals": brands}}), label.cast("int").alias("known"), *readings
    )
    forest = RandomForestClassifier(numTrees=100, maxDepth=10, seed=SPLIT_SEED, maxMemoryInMB=MO.FOREST_MEMORY_MB)
    judged = judged_by_others(table, MO.forest_pipeline(readings, readings, forest), len(brands))
    name = lambda at: F.get(F.array(*map(F.lit, brands)), at)
    best = F.array_max("scores")
    return judged.select(
        "id",
        name(F.col("known")).alias("known_brand"),
        name((F.array_position("scores", best) - 1).cast("int")).alias("brand"),
        best.alias("probability"),
    )


def comment_vote_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with a comment, whether any of their votes is a fail, and whether
    the comment reads like one. Where the two differ, the panel should look again:
    unanswered questions count as passed and can hide faults.
    """
    terms = tokens(F.col("comments"))
    failed = (V.passes() < len(VOTE_COLUMNS)).cast("int")
    votes = inputs.clean_votes(spark, data_dir).where(F.col("id").isNotNull() & (F.size(terms) > 0))
    responses = votes.select("site", "response_id", "id", "rater", failed.alias("failed"), terms.alias("terms"), failed.cast("double").alias("label"))
    stored = write_table(responses.dropDuplicates(["site", "response_id"]), fresh_folder(spark, data_dir, "comment_terms"))
    learner = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=1 << 16, binary=True),
        IDF(inputCol="counts", outputCol="features", minDocFreq=2),
        LogisticRegression(regParam=0.01, maxIter=100),
    ])
    probability = F.get("scores", F.lit(1))
    return judged_by_others(stored, learner, 2).select(
        "site", "response_id", "id", "rater", "failed", (probability > 0.5).cast("int").alias("prediction"), probability.alias("probability")
    )


def forecast_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean vote to expect in every tasting modality, from a batch's features.

    One forest per modality learns from the training rows of the holdout split. A
    forecast is an average of votes seen in training, so it lies between 0 and 1.
    """
    features = feature_names()
    split = train_test_split(spark, data_dir).select("id", "split")
    targets = build_multi_target_dataset(spark, data_dir).join(split.where("split = 'train'"), "id", "left_semi")
    filler = SentinelFiller(inputCols=component_names())
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    ready = lambda df: assembler.transform(filler.transform(df))
    train = MO.spread(write_table(targets, fresh_folder(spark, data_dir, "modality_targets")))
    train = ready(train).select("features", *VOTE_COLUMNS).persist()
    forecast = ready(measured_batches(spark, data_dir)).select("id", "features")
    for target in VOTE_COLUMNS:
        forest = RandomForestRegressor(
            labelCol=target, predictionCol=f"_{target}", numTrees=100, maxDepth=8, minInstancesPerNode=5, seed=SPLIT_SEED, maxMemoryInMB=MO.FOREST_MEMORY_MB
        )
        forecast = forest.fit(train).transform(forecast)
    train.unpersist()
    within = [F.least(F.greatest(F.col(f"_{c}"), F.lit(0.0)), F.lit(1.0)).alias(c) for c in VOTE_COLUMNS]
    return forecast.join(split, "id", "left").select("id", F.coalesce("split", F.lit("new")).alias("split"), *within)


def explain_alarms(spark: SparkSession, data_dir: str, prefix: str = "best") -> DataFrame:
    """How much each lab reading speaks for every failure the saved model predicts.

    ``effect`` is what the probability loses if this one reading is replaced by
    the component's mean in training. Readings are ranked by it within the batch.
    """
    model = saved_model(spark, data_dir, prefix)
    scaler = next(s for s in model.stages if isinstance(s, NullAwareScalerModel))
    means = dict(zip(scaler.getOrDefault("inputCols"), scaler.getOrDefault("means")))
    batches = measured_batches(spark, data_dir)
    alarms = MO.predictions(model, batches).where("prediction = 1").select("id", F.col("probability").alias("_all"))
    reading = F.explode(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("reading")) for c in component_names()]))
    single = batches.join(alarms, "id").select("*", reading.alias("_one")).where("_one.reading IS NOT NULL")
    replaced = single.withColumns({c: F.when(F.col("_one.component") == c, F.lit(means[c])).otherwise(F.col(c)) for c in component_names()})
    scored = MO.predictions(model, replaced, keep=["id", "_one", "_all"])
    effects = scored.select(
        "id", "_one.component", "_one.reading", F.col("_all").alias("probability"), F.col("probability").alias("probability_without"),
        (F.col("_all") - F.col("probability")).alias("effect"),
    )
    return effects.withColumn("rank", F.rank().over(Window.partitionBy("id").orderBy(F.desc("effect"))))
