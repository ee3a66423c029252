"""Jobs over the raters' free-text comments: vocabulary, IDF and TF-IDF.

Comments from sessions before the training cut-off form the training
documents; later comments are weighted with the training vocabulary, as a
model would see them in production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.config import TEXT_TRAINING_END
from tapline.operators import text as TX
from tapline.plans import inputs


def training_end() -> dt.datetime:
    return dt.datetime.fromisoformat(TEXT_TRAINING_END.replace("Z", "+00:00"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with a comment, tagged 'train' or 'test' by session time."""
    merged = inputs.merged_votes(spark, data_dir).where(F.col("comments").isNotNull())
    split = F.when(F.col("session_start") < F.lit(training_end()), "train").otherwise("test")
    return merged.select("site", "response_id", split.alias("split"), "comments")


def comment_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training vocabulary with document frequency and IDF per term."""
    docs = documents(spark, data_dir)
    return TX.fit_idf(docs.where(F.col("split") == "train"), "comments")


def tfidf_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-norm TF-IDF weights of every comment's vocabulary terms.

    Exact re-loaded copies of a response share its (site, response_id) and
    text, so one copy per response is weighted.
    """
    docs = documents(spark, data_dir)
    idf = TX.fit_idf(docs.where(F.col("split") == "train"), "comments")
    unique_docs = docs.dropDuplicates(["site", "response_id"])
    weights = TX.tfidf(unique_docs, ["site", "response_id"], "comments", idf, keep=["split"])
    return weights.select("site", "response_id", "split", "term", "weight")
