"""Mixing sources to target weights by systematic sampling.

Each document of a source expects the same number of copies: the source's
target over its size, in words. Running totals of these expectations, shifted
by one random offset per source, cross whole numbers; a document is emitted
once for every whole number crossed at its place. Documents are placed by
falling size, so that neighbours stand in for each other and the words taken
stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.common import store

# Steps per doubling in the size order, and shares each step is dealt into:
# together they bound the rows that one task has to number.
STEPS = 8
SHARES = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source, one row per source.

    ``sizes`` has source and source_size. Sources in code point order, null
    last, take the weights in turn. The total (``share`` of all words) is split
    by weight; a source stops at ``most`` times its size and what it leaves goes
    to the others by weight. With w the weights, that is min(cap, level * w) for
    one common level, found by going through the sources by cap / w.
    """
    n = len(weights)
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % n + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    return (
        sizes.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("full", F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
        .withColumn("turn", F.when(F.col("level") <= F.col("ratio"), F.row_number().over(by_ratio)))
        .withColumn("level", F.min_by("level", "turn").over(everything))
        .select("source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))
    )


def copies(place: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers crossed between the running totals before and at a place."""
    return (F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)).cast("long")


def mix_sources(
    rows: DataFrame, key: Column, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """Add source_size, target and copies to ``rows`` (source, size and others).

    ``key`` is a hash of what tells rows apart; it orders rows of the same size,
    so reruns agree whatever the partitioning. A null source is a source of its
    own, a document without words has size 0, equal rows are separate documents,
    and an empty table gives an empty result. ``copies`` is at most ``most``
    rounded up. The result may not have columns of those three names before.
    """
    step = F.floor(F.log2(F.col("size") + F.lit(1.0)) * STEPS).cast("int")
    rows = rows.withColumns({"_key": key, "_step": -step}).withColumn("_share", F.pmod("_key", F.lit(SHARES)).cast("int"))
    rows = rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    cell = ["_source", "_step", "_share"]
    cells = store(rows.groupBy("source", *cell).agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    targets = targets.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    before = Window.partitionBy("_source").orderBy("_step", "_share").rowsBetween(Window.unboundedPreceding, -1)
    places = cells.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).select(*cell, "_before").join(targets, "_source")
    inside = Window.partitionBy(*cell).orderBy(F.desc("size"), "_key")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (
        rows.withColumn("_rank", F.row_number().over(inside))
        .join(places, cell)
        .withColumn("copies", copies(F.col("_before") + F.col("_rank"), rate, offset))
        .drop("_key", "_before", "_rank", *cell)
    )
