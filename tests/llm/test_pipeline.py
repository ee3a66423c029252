"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corpus_pipeline
from helpers import sf_dir
from tapline.llm import byte_bpe
from tapline.sources.store import shared_folder


def test_every_stage_runs(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf_dir("sf0.001")).collect()
    assert rows and all(r.exact and r.n_tokens > 0 and len(r.token_ids) == 4 * r.n_tokens for r in rows)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}


def test_texts_cut_down_to_white_space_go(spark):
    passage = "One passage here. \nTwo of its lines. \nThree of them. \n"
    rows = [(1, passage, "en", "a", 0), (2, "\n" + passage + "\n\n", "en", "a", 0), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, passage), (3, None)]


def test_windows_of_passages_are_deleted_before_the_next_stage(spark):
    stored = lambda: {p.name for p in Path(shared_folder(spark).removeprefix("file:")).glob("tapline/llm/*")}
    docs = spark.createDataFrame([(1, "a\nb\nc", 5)], "doc_id long, text string, n_chars long")
    before = stored()
    corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert [name.rpartition("-")[0] for name in stored() - before] == ["cut-texts"]


def test_encoder_and_decoder_get_few_texts_at_once(spark, monkeypatch):
    """Long texts would otherwise fill an executor's memory."""

    def counted(df, *names):
        def run(batches):
            for b in batches:
                yield pa.RecordBatch.from_arrays([*b.columns, *[pa.array([b.num_rows] * b.num_rows, pa.int64())] * len(names)], names=[*b.schema.names, *names])

        return df.mapInArrow(run, T.StructType([*df.schema.fields, *[T.StructField(n, T.LongType()) for n in names]]))

    monkeypatch.setattr(byte_bpe, "encode_texts", lambda docs, ranks: counted(docs, "n_tokens"))
    monkeypatch.setattr(byte_bpe, "decode_tokens", lambda docs, ranks, forget_encoder: counted(docs, "token_ids").withColumn("decoded_text", F.col("text")))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), *[F.lit("x").alias(c) for c in ("lang", "source", "text")]).coalesce(1)
    seen = corpus_pipeline.tokens(spark, docs, "").agg(F.count("*"), F.max("n_tokens"), F.max("token_ids")).first()
    assert tuple(seen) == (3000, corpus_pipeline.TEXTS, corpus_pipeline.TEXTS)
