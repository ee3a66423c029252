"""Quality selection by importance resampling: texts are weighted by the ratio
of two generative models over hashed word n-grams, one of the target texts and
one of the raw corpus, and drawn without replacement by Gumbel top-k."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.common import bucket_sums, collect_buckets, map_texts, store

BUCKETS = 1 << 17
# Standard deviations by which an n-gram's count in the target must differ from
# the one expected to say anything.
CLEAR = 3


class WordHashes(dict):
    """32-bit hashes of words, kept for words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = crc32(word)
        return value


def ngram_buckets(text: str | None, hashes: WordHashes) -> np.ndarray:
    """One bucket per word and per pair of neighbouring words of a whole text.
    Upper and lower case differ, since shouting tells on quality."""
    words = text.encode().split() if text else []
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B1) + one[1:]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (np.concatenate([one, two]) % np.uint64(BUCKETS)).astype(np.int64)


def importance_model(docs: DataFrame, target_ids: DataFrame, max_targets: int = 20_000) -> np.ndarray:
    """Per bucket, the log of its probability in target texts over that in all
    texts of ``docs`` (doc_id, text), with one added to both counts on the
    target's scale. Buckets whose two counts differ by no more than chance get 0:
    rare n-grams would otherwise favour the very texts learned from. All texts
    count towards the raw model. The target model learns from at most
    ``max_targets`` of ``target_ids`` (doc_id), chosen by a hash."""
    first = target_ids.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_targets)
    targets = docs.sparkSession.sparkContext.broadcast({r["doc_id"] for r in first.collect()})

    def make():
        hashes, counts, wanted = WordHashes(), np.zeros(2 * BUCKETS, np.int64), targets.value

        def add(batch):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for mark, shift in ((False, 0), (True, BUCKETS)):
                found = [ngram_buckets(t, hashes) for i, t in zip(ids, texts, strict=True) if (i in wanted) == mark]
                if found:
                    counts[shift : shift + BUCKETS] += np.bincount(np.concatenate(found), minlength=BUCKETS)

        return add, lambda: counts

    counts = collect_buckets(bucket_sums(docs.select("doc_id", "text"), make), 2 * BUCKETS).reshape(2, BUCKETS)
    raw, target = counts.sum(axis=0), counts[1]
    expected = raw * (target.sum() / max(1, raw.sum()))
    clear = np.abs(target - expected) > CLEAR * np.sqrt(expected + 1)
    return np.where(clear, np.log((target + 1) / (expected + 1)), 0.0)


def gumbel(key: Column) -> Column:
    """Gumbel noise that depends on a 64-bit hash only."""
    u = (F.pmod(key, F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(u))


def top_share(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Add ``kept``: whether a row is among the first floor(share * rows) by
    falling ``key``, ties by doc_id. Rows clearly above or below an approximate
    percentile are settled by one comparison; only those near it are ranked."""
    near = 0.0005
    low, high = max(0.0, 1 - share - near), min(1.0, 1 - share + near)
    edges = rows.agg(F.percentile_approx(key, F.array(F.lit(low), F.lit(high)), F.lit(10_000)).alias("e"), F.count("*").alias("n")).first()
    if not edges["n"]:
        return rows.withColumn("kept", F.lit(True))
    low, high = edges["e"] if share < 1 else (float("-inf"), float("-inf"))
    above = rows.where(F.col(key) > high).count()
    middle = F.col(key).between(low, high)
    rank = F.row_number().over(Window.partitionBy("_near").orderBy(F.desc(key), "doc_id"))
    near_rows = rows.where(middle).withColumn("_near", F.lit(1)).withColumn("kept", rank <= int(share * edges["n"]) - above).drop("_near")
    return rows.where(~middle).withColumn("kept", F.col(key) > high).unionByName(near_rows)


def resample_by_importance(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """Draw ``share`` of ``docs`` (doc_id, text) so that they resemble the target.

    Returns one row per document: doc_id, n_grams, log_weight (sum of the log
    ratios over the whole text), draw (log_weight plus Gumbel noise) and kept.
    A null or empty text has weight 0 and is drawn like a text that says nothing
    either way. Repeated rows are drawn alike; without targets all weights are 0.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(importance_model(docs, target_ids))

    def make():
        hashes, table = WordHashes(), ratios.value

        def work(texts):
            found = [ngram_buckets(t, hashes) for t in texts]
            return [len(b) for b in found], [float(table[b].sum()) for b in found]

        return work

    added = T.StructType().add("n_grams", T.LongType()).add("log_weight", T.DoubleType())
    scored = map_texts(docs.select("doc_id", "text"), ["doc_id"], make, added)
    drawn = store(scored.withColumn("draw", F.col("log_weight") + gumbel(F.xxhash64("doc_id", F.lit(seed)))), "quality")
    return top_share(drawn, "draw", share)
