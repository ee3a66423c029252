"""From raw documents to tokens: languages, repeated passages, near duplicates,
source mix and token ids. Each stage reads what the one before has written."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import byte_bpe, language_id, line_dedup, mixing, set_join
from tapline.llm.common import store, store_result, word_count
from tapline.llm.queries import bpe_ranks, documents

# Calibrated probability below which a document has no clear language.
CLEAR = 0.5
# Texts that encoder and decoder get at once.
TEXTS = 512


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; text without letters or
    without a clear language goes."""
    model = language_id.train_language_model(docs, F.lit(True))
    found = language_id.predict_languages(docs.withColumnRenamed("lang", "_lang"), model)
    clear = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= CLEAR)
    return found.where(clear).withColumnRenamed("_lang", "lang").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages found earlier. Those that only repeat others go."""
    # Stored first: a filter on the new text would otherwise make it once more.
    cut = store_result(lambda: line_dedup.remove_repeated_passages(docs), "cut-texts")
    changed = F.size("removed_lines") > 0
    n_chars = F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where(~changed | F.col("text").rlike(r"\S")).withColumn("n_chars", n_chars).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return set_join.drop_near_duplicates(docs, n=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, F.xxhash64("doc_id", "text"))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text.
    Ids are stored first, so that no core holds an encoder and a decoder at once."""
    encoded = store(byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe_ranks()), "token-ids", TEXTS)
    decoded = byte_bpe.decode_tokens(encoded, bpe_ranks(), forget_encoder=True)
    exact = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return store(decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("exact")), "checked-tokens", TEXTS)


STAGES = [
    ("known language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next. What
    a stage has stored for itself is deleted at its end."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store_result(partial(stage, spark, docs, data_dir), name.replace(" ", "-"))
    return docs
