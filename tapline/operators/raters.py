"""How well raters tell faulty batches from sound ones, learned from votes alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.config import VOTE_COLUMNS
from tapline.operators.votes import passes
from tapline.sources.store import write_table

SKILL = ["detects", "false_alarms"]


def votes_by_rater(votes: DataFrame) -> DataFrame:
    """Votes and fails of each rater per batch, the batch's share of fails, and
    one ``lead`` row per batch, by which batches are counted."""
    per_rater = votes.groupBy("id", "rater").agg(
        (len(VOTE_COLUMNS) * F.count(F.lit(1))).alias("votes"), F.sum(len(VOTE_COLUMNS) - passes()).alias("fails")
    )
    batch = Window.partitionBy("id")
    return per_rater.select(
        "*",
        (F.sum("fails").over(batch) / F.sum("votes").over(batch)).alias("share"),
        (F.row_number().over(batch.orderBy("rater")) == 1).alias("lead"),
    )


def faulty(prior: float, detects: str, false_alarms: str) -> Column:
    """Probability that a batch is faulty, by Bayes' rule from all its votes."""
    hit, alarm = F.col(detects), F.col(false_alarms)
    evidence = F.col("fails") * F.log(hit / alarm) + (F.col("votes") - F.col("fails")) * F.log((1 - hit) / (1 - alarm))
    odds = F.log(F.lit(prior / (1 - prior))) + F.sum(evidence).over(Window.partitionBy("id"))
    return 1 / (1 + F.exp(-odds))


def estimate_skill(rated: DataFrame, new_folder: Callable[[], str], tolerance: float = 1e-8) -> DataFrame:
    """rater, batches, detects and false_alarms from the rows of ``votes_by_rater``.

    Expectation maximisation: how likely each batch is faulty follows from its
    raters' skill, and their skill from that, until no batch changes by more than
    ``tolerance``. A round stores one row per rater in a new folder; batches stay
    where they are, so a round shuffles no more than those rows.
    """
    # Partitioned by batch for all rounds.
    rated = rated.repartition("id").persist()
    believed = rated.withColumns({"q": F.col("share"), "change": F.lit(None).cast("double")} | {f"{c}_before": F.lit(None).cast("double") for c in SKILL})
    prior = earlier = None
    while True:
        q, sound = F.col("q"), 1 - F.col("q")
        skill = believed.groupBy("rater").agg(
            F.count(F.lit(1)).alias("batches"),
            *[((1 + F.sum(w * F.col("fails"))) / (2 + F.sum(w * F.col("votes")))).alias(c) for c, w in zip(SKILL, (q, sound))],
            *[F.first(f"{c}_before").alias(f"{c}_before") for c in SKILL],
            F.sum(F.when(F.col("lead"), q)).alias("faulty"),
            F.count_if("lead").alias("leads"),
            F.max("change").alias("change"),
        )
        skill = write_table(skill, new_folder())
        total = skill.agg(F.sum("faulty").alias("faulty"), F.sum("leads").alias("batches"), F.max("change").alias("change")).first()
        if not total.batches:
            break
        if total.change is not None and total.change <= tolerance:
            skill = skill.select("rater", "batches", *[F.col(f"{c}_before").alias(c) for c in SKILL])
            break
        earlier, prior = prior, (1 + total.faulty) / (2 + total.batches)
        known = skill.select(F.col("rater").alias("_rater"), *SKILL, *[f"{c}_before" for c in SKILL])
        joined = rated.join(known, F.col("rater").eqNullSafe(F.col("_rater")))
        last = faulty(earlier, *[f"{c}_before" for c in SKILL]) if earlier else F.col("share")
        renewed = joined.select("id", "rater", "votes", "fails", "lead", *SKILL, faulty(prior, *SKILL).alias("q"), last.alias("_last"))
        believed = renewed.withColumn("change", F.abs(F.col("q") - F.col("_last"))).withColumnsRenamed({c: f"{c}_before" for c in SKILL})
    rated.unpersist()
    return skill.select("rater", "batches", *SKILL)
