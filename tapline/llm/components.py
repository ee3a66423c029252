"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import store


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``root``, for every
    node of ``edges`` (a, b, both long and not null) that is not its own root.

    Rounds of two steps: each node's larger neighbours are tied to its smallest
    one, then its smaller neighbours are. The number of edges never grows, and
    the distance to the root shrinks geometrically, so a few rounds do. Minima
    are combined before the shuffle, so a node with very many edges is harmless.
    """

    def tie(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        return pairs.join(least, "u")

    def signature(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Stored, since each round reads them many times.
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = tie(both).where("v > u AND v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = tie(large)
        edges = store(
            small.select(F.col("v").alias("a"), F.col("least").alias("b")).union(small.select(F.col("u").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct(),
            "components",
        )
        now = signature(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
