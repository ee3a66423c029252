"""Panel votes: merge the plant exports, clean them and reduce them per batch.

The verdict reduces to two sums per batch, so it aggregates partially on the
map side and shuffles one small row per batch and task, however many votes a
batch has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.config import BRANDS, PASS_THRESHOLD, VOTE_COLUMNS
from tapline.functions.columns import batch_id, normalize_brand, recode_vote
from tapline.functions.names import indicator_column_name, normalize_column_names, unique_names
from tapline.operators.lookups import attach_weights, resolve_names

BATCH_NUMBER_POSITION = 4  # zero-based: the fifth column of every export


def merge_site_exports(exports: Sequence[tuple[str, DataFrame]], site_col: str = "site") -> DataFrame:
    """Append any number of plant exports into one vote table.

    The fifth column takes the first export's name (each plant spells the batch
    number column its own way), names are normalised to snake_case, a column
    missing from one export is null in its rows, and ``site`` comes last.
    Values and types are untouched; repeated rows stay.
    """
    if not exports:
        raise ValueError("no exports to merge")
    first_name = exports[0][1].columns[BATCH_NUMBER_POSITION]
    aligned = []
    for site, df in exports:
        raw = list(df.columns)
        raw[BATCH_NUMBER_POSITION] = first_name
        new = normalize_column_names(raw)
        if site_col in new:
            raise ValueError(f"export of {site} already has a column {site_col!r}")
        aligned.append((site, df.toDF(*new)))
    order: list[str] = []
    for _, df in aligned:
        order += [c for c in df.columns if c not in order]
    merged = None
    for site, df in aligned:
        tagged = df.withColumn(site_col, F.lit(site))
        merged = tagged if merged is None else merged.unionByName(tagged, allowMissingColumns=True)
    return merged.select(*order, site_col)


def brand_indicator_columns(brand: Column, brands: Sequence[str] = BRANDS) -> list[Column]:
    """One 0/1 int column per vocabulary brand, named without accents."""
    names = unique_names([indicator_column_name(b) for b in brands], "brands")
    return [F.coalesce((brand == F.lit(b)).cast("int"), F.lit(0)).alias(n) for b, n in zip(brands, names)]


def clean_votes(
    merged: DataFrame,
    aliases: DataFrame,
    brands: Sequence[str] = BRANDS,
    vote_columns: Sequence[str] = VOTE_COLUMNS,
) -> DataFrame:
    """Keyed, de-aliased, recoded votes with brand indicator columns.

    ``id`` is site followed by the batch number (null without one), ``rater``
    the lower-cased name after one alias step, ``brand`` the normalised
    flavor. Each vote is 0 for a fail and 1 otherwise. Every row is kept.
    """
    resolved = resolve_names(merged, "reg_name", aliases, "rater")
    brand = normalize_brand(F.col("flavor"))
    keyed = resolved.select(
        "site",
        "response_id",
        "session_start",
        batch_id(F.col("site"), F.col("brew_number")).alias("id"),
        "rater",
        brand.alias("brand"),
        "is_validated",
        *[recode_vote(F.col(c)).alias(c) for c in vote_columns],
        "comments",
    )
    return keyed.select("*", *brand_indicator_columns(F.col("brand"), brands))


def validated(votes: DataFrame) -> DataFrame:
    """Rows of validated raters (flag exactly 1) that carry a batch id."""
    return votes.where((F.col("is_validated") == 1) & F.col("id").isNotNull())


def passes(vote_columns: Sequence[str] = VOTE_COLUMNS) -> Column:
    """Number of passing votes in a row (recoded votes are 0 or 1)."""
    total = F.lit(0)
    for c in vote_columns:
        total = total + F.col(c)
    return total


def weighted_votes(
    votes: DataFrame,
    weights: DataFrame,
    vote_columns: Sequence[str] = VOTE_COLUMNS,
    keep_votes: bool = False,
) -> DataFrame:
    """Validated votes with each rater's skill weight attached (left join) and
    the number of passing votes. Keeps the vote columns when asked."""
    base = validated(votes)
    extra = list(vote_columns) if keep_votes else []
    picked = base.select("site", "response_id", "id", "rater", "brand", passes(vote_columns).alias("passes"), *extra)
    joined = attach_weights(picked, weights)
    return joined.select("site", "response_id", "id", "rater", "brand", "weight", "passes", *extra)


def weighted_verdicts(
    weighted: DataFrame,
    n_votes: int = len(VOTE_COLUMNS),
    threshold: float = PASS_THRESHOLD,
) -> DataFrame:
    """One verdict per batch from weighted votes.

    ``score`` = sum(weight * passes) / (n_votes * sum(weight)) over rows with a
    weight; 0 when no row has one or the weights add to 0, so such a batch
    fails. ``passed`` is 1 when score >= threshold; ``label`` = 1 - passed, so
    1 means failed. ``rows`` counts every row of the batch.
    """
    w = F.col("weight")
    agg = weighted.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(w), F.lit(0.0)).alias("total_weight"),
        F.coalesce(F.sum(w * F.col("passes")), F.lit(0.0)).alias("_weighted_passes"),
    )
    return verdict_columns(agg, n_votes, threshold)


def verdict_columns(
    agg: DataFrame,
    n_votes: int = len(VOTE_COLUMNS),
    threshold: float = PASS_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score, pass flag and label from the two per-batch sums
    (``total_weight`` and ``_weighted_passes``); ``keep`` lists other columns
    of ``agg`` to carry along."""
    score = F.coalesce(
        F.try_divide(F.col("_weighted_passes"), F.lit(float(n_votes)) * F.col("total_weight")), F.lit(0.0)
    )
    scored = agg.select("id", *keep, "rows", "total_weight", score.alias("score"))
    passed = (F.col("score") >= F.lit(threshold)).cast("int")
    return scored.select(
        "id", *keep, "rows", "total_weight", "score", passed.alias("passed"), (1 - passed).alias("label")
    )


def vote_means(weighted_with_votes: DataFrame, vote_columns: Sequence[str] = VOTE_COLUMNS) -> DataFrame:
    """Plain mean of each recoded vote column per batch (unweighted)."""
    return weighted_with_votes.groupBy("id").agg(*[F.avg(F.col(c)).cast("double").alias(c) for c in vote_columns])


def brand_rollup(votes: DataFrame, brands: Sequence[str] = BRANDS) -> DataFrame:
    """Per batch, 1 for each brand seen on at least one validated row."""
    names = [indicator_column_name(b) for b in brands]
    return validated(votes).groupBy("id").agg(*[F.max(F.col(n)).alias(n) for n in names])


def panel_share_predictions(votes: DataFrame, threshold: float = PASS_THRESHOLD, vote_columns: Sequence[str] = VOTE_COLUMNS) -> DataFrame:
    """Unweighted stand-in verdict per batch: 1 (fail) when the share of
    passing votes over its validated rows is below the threshold."""
    share = F.sum(passes(vote_columns)) / (F.lit(float(len(vote_columns))) * F.count(F.lit(1)))
    return (
        validated(votes)
        .groupBy("id")
        .agg(share.alias("share"))
        .select("id", (F.col("share") < F.lit(threshold)).cast("int").alias("prediction"))
    )
