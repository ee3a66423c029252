"""Exact, reproducible sampling: holdout split, stratified folds, oversampling.

All three need a dense rank of rows in a seeded hash order, which a plain
``row_number()`` over the whole table (or over a binary label) would compute
in one or two tasks. Instead every row gets a 60-bit hash of ``seed:key``;
the hash's top bits cut the table into up to 2**16 buckets per group, bucket
sizes are counted (an aggregate with at most groups x 2**16 rows), and ranks
are bucket offset + rank inside the bucket. The order depends only on the seed
and the key, never on partitioning or input order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.columns import portable_hash

HASH_BITS = 60
DEFAULT_BUCKET_BITS = 16


def with_hash(df: DataFrame, key: str, seed: int | str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    h = portable_hash(seed, F.col(key))
    return df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), HASH_BITS - bucket_bits))


def hash_rank(
    df: DataFrame,
    key: str,
    seed: int | str,
    by: Sequence[str] = (),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row inside its ``by``
    group when ordered by (hash(seed:key), key)."""
    by = list(by)
    hashed = with_hash(df, key, seed, bucket_bits)
    counts = hashed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*by, "_b", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    joined = hashed.join(offsets, [*by, "_b"])
    inner = Window.partitionBy(*by, "_b").orderBy("_h", key)
    return joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(inner)).drop("_h", "_b", "_offset")


def exact_count(fraction: float, n: int) -> int:
    """ceil(fraction * n) computed exactly (0.1 * 30 is 3, not 4)."""
    return math.ceil(Fraction(str(fraction)) * n)


def holdout_split(
    df: DataFrame,
    key: str,
    seed: int = 1234,
    test_fraction: float = 0.1,
    split_col: str = "split",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Mark exactly ceil(test_fraction * n) rows 'test', the rest 'train'.

    The test rows are those first in (hash(seed:key), key) order. Only bucket
    counts reach the driver, and only the one bucket that straddles the cut is
    ranked; every other row is decided by its bucket alone, without a shuffle.
    """
    hashed = with_hash(df, key, seed, bucket_bits)
    counts = sorted(tuple(r) for r in hashed.groupBy("_b").agg(F.count(F.lit(1))).collect())
    n = sum(c for _, c in counts)
    if n == 0:
        raise ValueError("cannot split an empty table")
    k = exact_count(test_fraction, n)
    before, cut, need = 0, None, 0
    for b, c in counts:
        if before + c >= k:
            cut, need = b, k - before
            break
        before += c
    test, train = F.lit("test"), F.lit("train")
    rest = hashed.where(F.col("_b") != cut).withColumn(
        split_col, F.when(F.col("_b") < cut, test).otherwise(train)
    )
    ranked = hashed.where(F.col("_b") == cut).withColumn("_rn", F.row_number().over(Window.orderBy("_h", key)))
    edge = ranked.withColumn(split_col, F.when(F.col("_rn") <= need, test).otherwise(train)).drop("_rn")
    return rest.unionByName(edge).drop("_h", "_b")


def stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    k: int = 3,
    seed: int = 1234,
    fold_col: str = "fold",
) -> DataFrame:
    """Assign folds 0..k-1 so that, within each label, fold sizes differ by at
    most one: rows are ranked per label in seeded hash order and dealt out
    round-robin."""
    ranked = hash_rank(df, key, seed, by=[label], rank_col="_rank")
    return ranked.withColumn(fold_col, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def class_counts(df: DataFrame, label: str = "label", minority: int = 1) -> tuple[int, int]:
    """(rows of the minority class, all other rows)."""
    row = df.agg(
        F.count_if(F.col(label) == minority).alias("minority"), F.count(F.lit(1)).alias("rows")
    ).collect()[0]
    return int(row["minority"]), int(row["rows"]) - int(row["minority"])


def require_minority(minority: int, others: int) -> None:
    if minority == 0:
        raise ValueError("the minority class has no rows")
    if not minority < others:
        raise ValueError(f"the minority class ({minority}) must be smaller than the rest ({others})")


def oversample(
    df: DataFrame,
    key: str,
    label: str = "label",
    minority: int = 1,
    seed: int = 1234,
    copy_col: str = "copy",
) -> DataFrame:
    """Every row once (copy 0) plus others - minority draws, with replacement,
    from the minority rows (copy 1, 2, ...), so both classes end equal.

    Minority rows get a dense index in seeded hash order; draw j picks index
    hash(seed:j) mod m. Draws and minority rows meet in an equi-join on that
    index, which spreads evenly over the cluster whatever the class sizes.
    """
    n_min, n_other = class_counts(df, label, minority)
    require_minority(n_min, n_other)
    deficit = n_other - n_min
    spark: SparkSession = df.sparkSession
    pool = hash_rank(df.where(F.col(label) == minority), key, f"{seed}:pool", rank_col="_idx").withColumn(
        "_idx", F.col("_idx") - 1
    )
    draws = spark.range(1, deficit + 1).select(
        F.col("id").alias(copy_col), (portable_hash(f"{seed}:draw", F.col("id")) % F.lit(n_min)).alias("_idx")
    )
    extra = draws.join(pool, "_idx").drop("_idx")
    base = df.withColumn(copy_col, F.lit(0).cast("bigint"))
    return base.unionByName(extra.select(*base.columns))
