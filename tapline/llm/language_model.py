"""Scoring whole texts with a gated recurrent language model.

Word counts and the unigram model come from all training texts. The network
learns the frequent words and the classes of rare ones; within a class of rare
words the counts decide. Texts are scored from their first word to their end
mark, however long they are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm import gated_network as network
from tapline.llm.common import store, words_of

# Stands for the end of a text; no word holds a space.
END = b" "
# Words whose counts are sent to every task; counts of the others are joined.
KNOWN = 200_000
# Tokens that a task holds at once while it trains.
CHUNK = 1_000_000


def count_words(texts: DataFrame) -> DataFrame:
    """word (binary) and its count over all rows of ``texts`` (text), ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out():
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                counts[END] += 1
                if len(counts) > 1_000_000:
                    yield out()
                    counts.clear()
        yield out()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The most frequent words with their counts, and what is known of the rest."""

    def __init__(self, words: list[bytes], counts: np.ndarray, tail: np.ndarray, total: int, distinct: int):
        self.index = {w: i for i, w in enumerate(words)}
        self.known = pa.array(words, pa.binary())
        self.log_counts = np.append(np.log10(counts + 1.0), 0.0)
        self.symbols = np.array([i if i < network.HEAD else network.tail_symbol(w) for i, w in enumerate(words)] + [0], np.int32)
        self.tail = np.log10(tail.sum(axis=1) + 1.0)  # of each class of rare words: its count plus its distinct words
        self.total, self.distinct = total, distinct
        self.symbol_counts = np.concatenate([np.zeros(network.HEAD), tail[:, 0]])
        self.symbol_counts[: min(len(counts), network.HEAD)] = counts[: network.HEAD]

    def read(self, texts: pa.StringArray) -> tuple[list[np.ndarray], list[np.ndarray], pa.ListArray]:
        """For each text, the indices of its tokens (the last index if not among the
        known words), their symbols, and the words that are not known."""
        tokens, ends = tokens_of(texts)
        none = len(self.index)
        at = pc.index_in(tokens, value_set=self.known).fill_null(none).to_numpy()
        symbols, other = self.symbols[at], np.flatnonzero(at == none)
        rare = tokens.take(pa.array(other))
        if len(rare):
            symbols[other] = network.tail_symbols(rare)
        rare_ends = np.searchsorted(other, np.append(0, ends)).astype(np.int32)
        return np.split(at, ends[:-1]), np.split(symbols, ends[:-1]), pa.ListArray.from_arrays(pa.array(rare_ends), rare)


def tokens_of(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of all texts with A-Z in lower case, each text followed by its end
    mark, and the places at which the texts end. Null texts have no words."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = parts.flatten().cast(pa.binary())
    # White space around a text leaves empty parts.
    full = pc.binary_length(words).to_numpy() > 0
    text = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy())[full]
    ends = np.cumsum(np.bincount(text, minlength=len(texts)) + 1)
    order = np.full(len(text) + len(texts), len(words))
    order[np.arange(len(text)) + text] = np.flatnonzero(full)
    return pa.concat_arrays([words, pa.array([END], pa.binary())]).take(pa.array(order)), ends


def few(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts, whose words are read at once."""
    return (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """From the stored word counts; at most ``KNOWN`` words reach the driver."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words come in at most a thousand steps of frequency; whole steps are taken
    # from the top for as long as there are no more than KNOWN words.
    step = F.floor(F.log2("n") * 16)
    reached = F.sum("words").over(Window.orderBy(F.desc("step")))
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).withColumn("reached", reached)
    least = steps.where(F.col("reached") <= KNOWN).agg(F.min("step")).first()[0]
    top = counts.where(step >= least if least is not None else F.lit(False)).toArrow()
    top = top.sort_by([("n", "descending"), ("word", "ascending")])
    words, n = top.column("word").to_pylist(), top.column("n").to_numpy()
    symbol = F.crc32(F.substring("word", -2, 2)) % network.TAIL
    tail = np.zeros((network.TAIL, 2))
    for s, count, types in counts.groupBy(symbol.cast("int")).agg(F.sum("n"), F.count("*")).collect():
        tail[s] = count, types
    for word, count in zip(words[: network.HEAD], n.tolist(), strict=False):
        tail[network.tail_symbol(word) - network.HEAD] -= count, 1
    return Vocabulary(words, n, tail, int(total), int(distinct))


def read_chunks(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[list[np.ndarray]]:
    """The symbols of the texts, in lists of about ``CHUNK`` tokens."""
    frequent, texts, size = vocabulary.known[: network.HEAD], [], 0
    for part in (p for batch in batches for p in few(batch)):
        tokens, ends = tokens_of(part.column(0))
        symbols = pc.index_in(tokens, value_set=frequent).fill_null(-1).to_numpy()
        symbols = np.where(symbols < 0, network.tail_symbols(tokens), symbols)
        for text in np.split(symbols, ends[:-1]):
            texts.append(text)
            size += len(text)
            if size >= CHUNK:
                yield texts
                texts, size = [], 0
    if texts:
        yield texts


def deal_texts(texts: DataFrame, share: float, per_task: int) -> DataFrame:
    """``share`` of the texts, chosen by a hash, in partitions of about ``per_task``.
    Copies of a text are chosen and dealt one by one."""
    chosen = texts.where(F.pmod(F.xxhash64("doc_id", "text", F.lit(2)), F.lit(1000)) < int(share * 1000)).select("doc_id", "text")
    tasks, key = max(1, math.ceil(chosen.count() / per_task)), F.xxhash64("doc_id", "text")
    return chosen.repartition(tasks, key).sortWithinPartitions(key).select("text")


def train_network(texts: DataFrame, vocabulary, share: float, per_task: int = 10_000) -> network.Weights:
    """Train on ``share`` of the texts. Every task learns from its own, chunk by
    chunk, starting from the same weights, and the results are averaged by words
    read."""
    start = network.first_weights(vocabulary.value.symbol_counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0

        def counted():
            nonlocal size
            for chunk in read_chunks(batches, vocabulary.value):
                size += sum(map(len, chunk))
                yield chunk

        flat = network.pack(network.train_chunks(start, counted()))
        if size:
            arrays = [pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat * float(size), pa.float64()), pa.array(np.full(len(flat), float(size)))]
            yield pa.RecordBatch.from_arrays(arrays, names=["at", "weight", "size"])

    learned = deal_texts(texts, share, per_task).mapInArrow(run, "at int, weight double, size double")
    mean = learned.groupBy("at").agg((F.sum("weight") / F.sum("size")).alias("weight")).orderBy("at").toPandas()
    return network.unpack(mean["weight"].to_numpy()) if len(mean) else start


def score_texts(docs: DataFrame, training: Column, share: float = 1.0) -> DataFrame:
    """Score the whole text of every row of ``docs`` (doc_id, text).

    The rows for which ``training`` holds are learned from. A text is its words
    with A-Z in lower case and one end mark, so a null or empty text is an end
    mark alone. Equal rows are scored alike; other columns are ignored; without
    training rows every token is unknown.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one unigram model) and score (the network), both log10
    probabilities of the text.
    """
    learn = docs.where(training)
    counts = store(count_words(learn), "word-counts")
    vocabulary = docs.sparkSession.sparkContext.broadcast(build_vocabulary(counts))
    weights = train_network(learn, vocabulary, share)
    schema = "doc_id long, row long, n_tokens long, n_known long, counted double, modelled double, rare array<binary>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value

        def out(rows, texts, rare):
            logp = network.score(weights, [t[1] for t in texts]) / math.log(10)
            made = []
            for (at, symbols), model in zip(texts, logp, strict=True):
                log_counts, tail = v.log_counts[at], symbols >= network.HEAD
                within = log_counts[tail].sum() - v.tail[symbols[tail] - network.HEAD].sum()
                made.append((len(at), np.count_nonzero(at < len(v.index)), log_counts.sum(), model + within))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            arrays = [pa.concat_arrays([r.column(i) for r in rows]) for i in (0, 1)]
            arrays += [pa.array(c, k) for c, k in zip(zip(*made), kinds, strict=True)]
            names = ["doc_id", "row", "n_tokens", "n_known", "counted", "modelled", "rare"]
            return pa.RecordBatch.from_arrays([*arrays, pa.concat_arrays(rare)], names=names)

        rows, texts, rare, size = [], [], [], 0
        for part in (p for batch in batches for p in few(batch)):
            at, symbols, unknown = v.read(part.column(2))
            rows.append(part.select([0, 1]))
            texts += zip(at, symbols, strict=True)
            rare.append(unknown)
            size += sum(map(len, at))
            if size > 3_000_000:
                yield out(rows, texts, rare)
                rows, texts, rare, size = [], [], [], 0
        if rows:
            yield out(rows, texts, rare)

    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    scored = store(numbered.mapInArrow(run, schema), "text-scores")
    words = scored.select("row", F.explode("rare").alias("word"))
    rare = words.join(counts, "word").groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    total, distinct = vocabulary.value.total, vocabulary.value.distinct
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("modelled") + more).alias("score"),
    )
