"""Exact duplicates: a tree merge of sorted digest runs.

Every partition of the corpus starts as a run of text digests in sorted order.
Runs meet in binomial rounds: in each, those whose numbers differ only in the next
two bits merge into one. A merge passes through the sorted digests once and keeps,
for each text, one identifier and the number of rows seen so far, so what travels
shrinks at every level and a text with a billion copies reaches the last round as
a handful of rows. Long runs are spread over tasks by digest. All of it is
DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import ascii_lower, store

# Numbers of runs have BITS bits, of which each round clears MERGED.
BITS = 6
MERGED = 2


def digest_texts(docs: DataFrame) -> DataFrame:
    """SHA-256 and byte length of each text with A-Z in lower case, and the run
    it starts in."""
    plain = ascii_lower(F.col("text"))
    return docs.select("doc_id", plain.alias("text")).select(
        "doc_id",
        F.sha2(F.col("text"), 256).alias("text_sha256"),
        F.octet_length("text").alias("n_bytes"),
        F.pmod(F.spark_partition_id(), F.lit(1 << BITS)).alias("run"),
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per text: the largest doc_id that has it and its row count.

    Digests only count as equal when the byte lengths agree as well, which is
    checked again at every level. What stays is kept as a struct: Spark merges such
    rows in the order of their keys instead of hashing them.
    """
    same = ["text_sha256", "n_bytes"]
    level = digests.select(*same, "run", F.struct("doc_id").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    for cleared in range(MERGED, BITS + MERGED, MERGED):
        into = F.col("run").bitwiseAND(F.lit(-1 << cleared)).alias("run")
        level = level.groupBy(*same, into).agg(F.max("keep").alias("keep"), F.sum("group_size").alias("group_size"))
    return level.select(*same, F.col("keep.doc_id").alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which row of its text stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The row with the largest doc_id stays. Where a row is repeated with the same
    doc_id, exactly one of the repeats is marked as kept; a null doc_id only
    stays when no row of the text has one. Other columns are ignored; an empty
    table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    digests = store(digest_texts(docs), "digests")
    same = ["text_sha256", "n_bytes"]
    rows = digests.groupBy("doc_id", *same).agg(F.count("*").alias("repeats"))
    return (
        rows.join(merge_runs(digests), same)
        .withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )
