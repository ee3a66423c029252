"""Language identification: sparse multinomial logistic regression on TF-IDF
weighted character n-grams, trained with follow-the-regularised-leader and
elastic-net penalties, then calibrated by one temperature."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.common import bucket_sums, collect_buckets, map_texts

BUCKETS = 1 << 15
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets of all one- to three-character n-grams of a whole text in
    lower case, and how often each occurs."""
    c = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    counts, gram = np.zeros(BUCKETS, np.int64), np.zeros(len(c), np.uint64)
    for n in range(min(3, len(c))):
        gram = (gram[: len(c) - n] * np.uint64(0x100000001B3) + c[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        counts += np.bincount((gram >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    temperature: float = 1.0

    def features(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[at]
        return x / max(np.linalg.norm(x), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; 'und' and 0 without letters."""
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        at, counts = ngram_counts(text)
        p = softmax(self.features(at, counts) @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, epochs: int = 3,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.001,
) -> np.ndarray:
    """Weights from follow-the-regularised-leader steps over sparse rows
    (buckets, values, class). The L1 part keeps most weights at exactly 0."""
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            error = softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] = ni + g * g
    return weights(z, n)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back rows are most likely."""
    grid = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train_language_model(docs: DataFrame, usable: Column, max_rows: int = 4000) -> LanguageModel:
    """Learn from rows of ``docs`` (doc_id, text, lang) for which ``usable`` holds.

    Document frequencies cover every usable row. The classifier is fitted on at
    most about ``max_rows`` of them, the same number per language where there
    are enough, chosen by a hash; a fifth of these only set the temperature.
    Rows without text or language are not usable. Without any usable row the
    model answers 'und'.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")

    def make():
        seen = np.zeros(BUCKETS + 1, np.int64)

        def add(batch):
            for text in batch.column(batch.schema.get_field_index("text")).to_pylist():
                seen[ngram_counts(text)[0]] += 1
                seen[BUCKETS] += 1

        return add, lambda: seen

    frequencies = collect_buckets(bucket_sums(known.select("text"), make), BUCKETS + 1)
    idf = np.log((1 + frequencies[BUCKETS]) / (1 + frequencies[:BUCKETS])) + 1

    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    if not languages:
        return model
    shares = F.create_map(*[F.lit(v) for k in languages for v in (k, max_rows / len(languages) / sizes[k])])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def counted():
        def work(texts):
            pairs = [ngram_counts(t) for t in texts]
            return [p[0].tolist() for p in pairs], [p[1].tolist() for p in pairs]

        return work

    chosen = known.where(draw < shares[F.col("lang")]).withColumn("draw", draw)
    added = T.StructType().add("at", T.ArrayType(T.IntegerType())).add("n", T.ArrayType(T.LongType()))
    sample = map_texts(chosen, ["lang", "draw"], counted, added).toPandas().sort_values(["draw", "lang"])
    rows = []
    for lang, at, counts in zip(sample["lang"], sample["at"], sample["n"], strict=True):
        at = np.asarray(at, int)
        rows.append((at, model.features(at, np.asarray(counts)), languages.index(lang)))
    held, fitted = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    if fitted:
        model.weights = fit_ftrl(fitted, len(languages))
        scores = np.array([x @ model.weights[at] for at, x, _ in held])
        model.temperature = best_temperature(scores, np.array([label for *_, label in held]))
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs`` from the whole of ``text``.

    Null texts and texts without letters get 'und' and 0. Other columns and
    repeated rows pass through; columns named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def make():
        predict = shared.value.predict
        return lambda texts: tuple(zip(*map(predict, texts))) or ((), ())

    added = T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType())
    return map_texts(docs, docs.columns, make, added)
