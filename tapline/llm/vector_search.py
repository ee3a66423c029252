"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are scaled to length 1, turned by a random rotation and put into lists
around centroids. Within a list they lie in blocks of columns. A query adds up
distances block by block; after each block a hypothesis test on the partial
distance abandons the candidates that are very unlikely to come near enough, so
most candidates cost a few dimensions instead of all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.common import store

BLOCK = 16
# Standard deviations that a partial distance may be off before a candidate goes.
DOUBT = 3.0
# Vectors that one task compares with the queries of a list.
PART = 20_000
# Queries that one task compares with such a part.
QUERIES = 20_000


@dataclass
class Lists:
    rotation: np.ndarray
    centroids: np.ndarray

    def place(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return unit @ self.rotation

    def nearest(self, placed: np.ndarray, n: int) -> np.ndarray:
        closeness = placed @ self.centroids.T - 0.5 * (self.centroids**2).sum(axis=1)
        n = min(n, len(self.centroids))
        return np.argpartition(-closeness, n - 1, axis=1)[:, :n]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is neither null nor zero and has only finite parts."""
    e = F.col("embedding").cast("array<double>")
    fine = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & fine).select("vec_id", e.alias("embedding"))


def fit_lists(vectors: DataFrame, n_vectors: int, sample: int = 20_000, rounds: int = 8) -> Lists:
    """Rotation and centroids, from at most about ``sample`` distinct vectors
    chosen by a hash. The number of lists is half the square root of the table's
    size, up to an eighth of the sample."""
    share = min(1.0, sample / max(1, n_vectors))
    rows = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) <= share * (1 << 20)).select("embedding").distinct().limit(2 * sample)
    x = np.array(rows.toPandas()["embedding"].tolist())
    x = x[np.lexsort(x.T)]
    rng = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))
    lists = Lists(rotation, np.empty(0))
    x = lists.place(x)
    k = int(np.clip(np.sqrt(n_vectors) / 2, 1, max(1, len(x) // 8)))
    lists.centroids = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        label = lists.nearest(x, 1)[:, 0]
        counts = np.bincount(label, minlength=k)
        sums = np.zeros_like(lists.centroids)
        np.add.at(sums, label, x)
        lists.centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], lists.centroids)
    return lists


def scan(query: np.ndarray, blocks: list[np.ndarray], k: int) -> np.ndarray:
    """Candidates of a list that survive all tests, by row number.

    Some candidates are measured in full to get a k-th distance to beat.
    After d of D dimensions a candidate goes when its partial distance exceeds
    the share d / D of that, by more than chance allows.
    """
    rows, width = len(blocks[0]), sum(b.shape[1] for b in blocks)
    first = min(rows, 256)
    start = sum(((b[:first] - q) ** 2).sum(axis=1) for b, q in zip(blocks, np.split(query, range(BLOCK, width, BLOCK)), strict=True))
    if rows <= first:
        return np.arange(rows)
    limit = np.partition(start, k - 1)[k - 1]
    alive, partial, seen = np.arange(rows), np.zeros(rows), 0
    for block in blocks:
        part = block if len(alive) == rows else block[alive]
        partial = partial + ((part - query[seen : seen + block.shape[1]]) ** 2).sum(axis=1)
        seen += block.shape[1]
        doubt = (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < width else 1.0
        near = partial <= limit * (seen / width) * doubt + 1e-9
        alive, partial = alive[near], partial[near]
    return alive


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of matching rows in double precision; equal rows get equal values."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def search_part(lists, k: int):
    """Function for one part of a list and the queries that probe it."""

    def run(queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(part):
            part = part.sort_values("vec_id", ignore_index=True)
            ids, original = part["vec_id"].to_numpy(), np.array(part["embedding"].tolist())
            placed = lists.value.place(original)
            blocks = [np.ascontiguousarray(placed[:, i : i + BLOCK]) for i in range(0, placed.shape[1], BLOCK)]
            asked = np.array(queries["embedding"].tolist())
            for query_id, raw, query in zip(queries["query_id"], asked, lists.value.place(asked), strict=True):
                near = scan(query, blocks, k + 1)
                near = near[ids[near] != query_id]
                score = cosine(np.broadcast_to(raw, (len(near), len(raw))), original[near])
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def deal(asked: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of every comparison, by list, part and block: the queries of a
    list are dealt into blocks and its vectors into parts, and every block meets
    every part. ``asked`` has vec_id, embedding and the lists to look into;
    ``index`` has vec_id, embedding and the list of each vector."""
    probes = asked.select(F.col("vec_id").alias("query_id"), "embedding", F.explode("list").alias("list"))
    # One row per list, of which there are at most an eighth of the sample.
    groups = lambda rows, most, name: rows.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    sizes = F.broadcast(store(groups(index, PART, "parts").join(groups(probes, QUERIES, "blocks"), "list"), "list-sizes"))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    mine = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int")
    queries = probes.join(sizes, "list").select("list", numbers("parts").alias("part"), mine("query_id", "blocks").alias("block"), "query_id", "embedding")
    vectors = index.join(sizes, "list").select("list", mine("vec_id", "parts").alias("part"), numbers("blocks").alias("block"), "vec_id", "embedding")
    return queries, vectors


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, probes: float = 0.65) -> DataFrame:
    """For every query row its ``k`` nearest other rows by cosine.

    ``vectors`` has vec_id and embedding; the rows for which ``is_query`` holds
    are the queries. Each query looks into the nearest lists, a share ``probes``
    of all: vectors without clusters need most of them for a recall above 0.9,
    well clustered ones far fewer. Long lists and their queries are dealt out, so
    neither a vector that fills a third of the table nor all queries land in one
    task. Rows with a null, zero or non-finite
    embedding or a null vec_id take no part; ties go to the smaller vec_id; a
    repeated vec_id is one vector (one of its rows). Other columns are ignored.

    Returns query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    fine = store(usable(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    n = fine.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = spark.sparkContext.broadcast(fit_lists(fine, n))
    probed = math.ceil(probes * len(lists.value.centroids))

    def assign(frames):
        for frame in frames:
            if len(frame):
                placed = lists.value.place(np.array(frame["embedding"].tolist()))
                yield frame.assign(list=lists.value.nearest(placed, 1)[:, 0])

    def probe(frames):
        for frame in frames:
            if len(frame):
                placed = lists.value.place(np.array(frame["embedding"].tolist()))
                yield frame.assign(list=lists.value.nearest(placed, probed).tolist())

    index = store(fine.mapInPandas(assign, "vec_id long, embedding array<double>, list int"), "vector-lists")
    asked = store(fine.where(is_query).mapInPandas(probe, "vec_id long, embedding array<double>, list array<int>"), "vector-queries")
    queries, dealt = deal(asked, index)
    group = ["list", "part", "block"]
    found = queries.groupBy(*group).cogroup(dealt.groupBy(*group)).applyInPandas(search_part(lists, k), result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
