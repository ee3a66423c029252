"""Joins against small lookup tables (rater aliases and weights).

Adaptive execution broadcasts a lookup when its measured bytes allow it, and
otherwise splits hot keys of the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur in more than one row, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def require_unique_keys(df: DataFrame, key: str, what: str) -> DataFrame:
    """Fail when ``key`` repeats in ``df``; return ``df`` otherwise."""
    dupes = repeated_keys(df, key).limit(5).collect()
    if dupes:
        shown = ", ".join(repr(r[key]) for r in dupes)
        raise ValueError(f"{what}: key {key!r} repeats, e.g. {shown}")
    return df


def resolve_names(df: DataFrame, name_col: str, aliases: DataFrame, out_col: str) -> DataFrame:
    """Lower-case ``name_col`` (no trimming) and replace it by its canonical
    form when the alias dictionary lists it. Exactly one lookup step: a
    canonical name that is itself a key is not followed further."""
    lookup = aliases.select(F.col("raw_name").alias("_alias_key"), F.col("canonical_name").alias("_alias_value"))
    lowered = df.withColumn("_lowered", F.lower(F.col(name_col)))
    joined = lowered.join(lookup, lowered["_lowered"] == lookup["_alias_key"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_alias_value"), F.col("_lowered"))).drop(
        "_lowered", "_alias_key", "_alias_value"
    )


def attach_weights(df: DataFrame, weights: DataFrame, rater_col: str = "rater", out_col: str = "weight") -> DataFrame:
    """Left join each row to every weight row of its rater (exact match).

    A rater listed k times yields k rows; an unknown rater keeps one row with a
    null weight.
    """
    lookup = weights.select(F.col("rater").alias("_w_rater"), F.col("quality_group").cast("double").alias(out_col))
    joined = df.join(lookup, df[rater_col] == lookup["_w_rater"], "left")
    return joined.drop("_w_rater")
