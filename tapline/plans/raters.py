"""Jobs about the raters themselves: their skill where no weights exist, who is
meant by unknown names, and how many of them a verdict takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.config import PASS_THRESHOLD, VOTE_COLUMNS
from tapline.operators import votes as V
from tapline.operators.lookups import attach_weights
from tapline.operators.raters import estimate_skill, votes_by_rater
from tapline.plans import inputs
from tapline.plans.panel import unknown_rater_votes
from tapline.sources.store import fresh_folder


def rater_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each rater fails a faulty batch (``detects``) and a sound one
    (``false_alarms``), estimated from the votes of all raters, validated or not."""
    votes = inputs.clean_votes(spark, data_dir).where(F.col("id").isNotNull())
    return estimate_skill(votes_by_rater(votes), lambda: fresh_folder(spark, data_dir, "rater_skill"))


def plain_name(name: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def recover_rater_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who may be meant by each rater name that has no weight.

    A known rater matches if the names are equal but for case and spaces. If none
    is, those match whose first name starts like the unknown one ('j. doe' for
    'joan doe') while all other words are equal. Only a single match is proposed,
    since a wrong guess would move votes to another person.
    """
    weights = inputs.rater_weights(spark, data_dir)
    unknown = unknown_rater_votes(spark, data_dir).select("rater", "rows").join(weights.select("rater"), "rater", "left_anti")
    words = lambda name: (name, F.substring_index(name, " ", 1), F.expr("substr(plain, length(substring_index(plain, ' ', 1)) + 2)"))
    named = lambda df: df.withColumn("plain", plain_name(F.col("rater"))).select(
        "rater", *[c.alias(n) for c, n in zip(words(F.col("plain")), ("plain", "first", "others"))]
    )
    asked = named(unknown)
    known = named(weights.where(F.col("quality_group").isNotNull()).select("rater").distinct()).withColumnsRenamed(
        {"rater": "candidate", "first": "full"}
    )
    equal = asked.join(known.select("candidate", "plain"), "plain").select("rater", "candidate", F.lit(True).alias("equal"))
    start = F.regexp_replace("first", r"\.$", "")
    short = asked.where(F.col("others") != "").join(known.drop("plain"), "others")
    short = short.where((start != "") & F.col("full").startswith(start)).select("rater", "candidate", F.lit(False).alias("equal"))
    # Equal names come first: the others count only where there are none.
    counted = equal.union(short).groupBy("rater", "equal").agg(F.count(F.lit(1)).alias("matches"), F.min("candidate").alias("proposal"))
    best = counted.groupBy("rater").agg(F.max_by(F.struct("matches", "proposal"), "equal").alias("best"))
    matches = F.coalesce("best.matches", F.lit(0))
    return unknown.join(best, "rater", "left").select(
        "rater", "rows", matches.alias("matches"), F.when(matches == 1, F.col("best.proposal")).alias("proposal")
    )


def responses_until_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """After how many responses each batch's verdict no longer changed, to learn
    how large a panel must be.

    Responses count in order of their session, then number; those of raters
    without a weight above 0 cannot move a verdict and do not count. Responses
    without a time come first.
    """
    votes = V.validated(inputs.clean_votes(spark, data_dir)).select("id", "response_id", "session_start", "rater", V.passes().alias("passes"))
    weighed = attach_weights(votes, inputs.rater_weights(spark, data_dir)).where("weight > 0")
    # Copies of a response, and raters listed twice, arrive as one.
    responses = weighed.groupBy("id", "response_id").agg(
        F.min("session_start").alias("at"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("passes")).alias("passes")
    )
    arrival = Window.partitionBy("id").orderBy("at", "response_id")
    so_far = arrival.rowsBetween(Window.unboundedPreceding, 0)
    score = F.sum("passes").over(so_far) / (len(VOTE_COLUMNS) * F.sum("weight").over(so_far))
    judged = responses.select("id", "at", F.row_number().over(arrival).alias("n"), (score < PASS_THRESHOLD).cast("int").alias("label"), "response_id")
    turned = judged.withColumn("turned", F.coalesce(F.col("label") != F.lag("label").over(arrival), F.lit(False)))
    last_turn = F.max(F.when(F.col("turned") | (F.col("n") == 1), F.struct(F.col("n").cast("long").alias("n"), "at")))
    return turned.groupBy("id").agg(
        F.count(F.lit(1)).alias("responses"),
        last_turn.getField("n").alias("needed"),
        last_turn.getField("at").alias("settled_at"),
        F.count_if("turned").alias("changes"),
        F.max_by("label", "n").alias("label"),
    )
