"""The corpus operators applied to whole tables, one function per result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tapline
from tapline.llm import byte_bpe, circulant_minhash, exact_dedup, language_id, language_model, line_dedup, mixing, personal_data, quality, set_join, vector_search
from tapline.llm.common import in_share, store, word_count
from tapline.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder. Python workers import this library too, so they are
    told where the driver found it, unless the session says otherwise."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(tapline.__file__).parents[1]))
    return spark.read.parquet(table_path(data_dir, name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents")


def bpe_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that occur earlier in the corpus."""
    return line_dedup.remove_repeated_passages(documents(spark, data_dir)).select("doc_id", "removed_lines", "text")


def spans_digest(spans: str) -> Column:
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["order"]), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    count = lambda i: F.size(F.filter("base_spans", lambda s: s["order"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])],
        F.sha2(spans_digest("base_spans"), 256).alias("base_sha256"),
        spans_digest("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, data_dir)
    held_out = in_share(F.col("doc_id"), 1, 3)
    model = language_id.train_language_model(docs, ~held_out)
    return language_id.predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = documents(spark, data_dir)
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key")), "sizes")
    mixed = mixing.mix_sources(sized, F.col("key"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds every document, learned from six sevenths
    of them."""
    docs = documents(spark, data_dir)
    held_out = in_share(F.col("doc_id"), 2, 7)
    return language_model.score_texts(docs, ~held_out).select("doc_id", in_share(F.col("doc_id"), 2, 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that the rest resemble those labelled good and
    not toxic. As large a share is kept as the labels find good."""
    labels = read(spark, data_dir, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    return quality.resample_by_importance(documents(spark, data_dir), labels.where(good), 1.0 if share is None else share)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = byte_bpe.encode_texts(documents(spark, data_dir).select("doc_id", "text"), bpe_ranks()).drop("text")
    return byte_bpe.decode_tokens(encoded, bpe_ranks()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of every text stays when exact copies go."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their word triples."""
    return set_join.near_duplicates(documents(spark, data_dir), n=3, percent=90).select("doc_id", "n_shingles", "component_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies (85 % of their word triples in common), and the row of
    each that stays."""
    found = circulant_minhash.near_duplicates(documents(spark, data_dir), n=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
