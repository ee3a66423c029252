"""Jobs over the panel exports: merging, cleaning, lookups and verdicts.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame, except
where a step must happen now (a check that fails the job, a file that must
be written).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.config import VOTE_COLUMNS
from tapline.functions.columns import normalize_brand, recode_vote
from tapline.operators import votes as V
from tapline.operators.lookups import require_unique_keys, resolve_names
from tapline.plans import inputs
from tapline.sources.csv import read_csv, write_csv
from tapline.sources.store import fresh_folder, write_table


def merge_site_votes(spark: SparkSession, data_dir: str, csv_folder: str | None = None) -> DataFrame:
    """Merge the plants' exports into one vote table and keep a headered CSV
    copy of it (the interchange file other teams read).

    Returns the merged table; the CSV lands in ``csv_folder`` or a new folder
    under the shared store.
    """
    merged = inputs.merged_votes(spark, data_dir)
    target = csv_folder or fresh_folder(spark, data_dir, "merged_votes_csv")
    write_csv(merged, target)
    return merged


def votes_csv_round_trip(spark: SparkSession, data_dir: str, csv_folder: str | None = None) -> DataFrame:
    """Write the merged votes as headered CSV to a new folder and read them
    back with every column pinned to its merged type (the batch number as
    text), so keys, nulls and free text come back unchanged."""
    merged = inputs.merged_votes(spark, data_dir)
    target = csv_folder or fresh_folder(spark, data_dir, "votes_csv")
    write_csv(merged, target)
    return read_csv(spark, target, merged.schema)


def clean_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed, de-aliased, recoded votes with brand indicators, every row kept."""
    return inputs.clean_votes(spark, data_dir)


def subset_votes(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Clean only the first ``n`` responses in (site, response_id) order.

    The top-n is taken before any join, so only n rows reach the cleaning.
    """
    head = inputs.merged_votes(spark, data_dir).orderBy("site", "response_id").limit(n)
    return V.clean_votes(head, inputs.rater_aliases(spark, data_dir))


def recode_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of raw vote codes per vote column and what each recodes to."""
    merged = inputs.merged_votes(spark, data_dir)
    long = merged.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("vote_column"), F.col(c).cast("int").alias("code")) for c in VOTE_COLUMNS])
        ).alias("v")
    ).select("v.vote_column", "v.code")
    counted = long.groupBy("vote_column", "code").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("vote_column", "code", recode_vote(F.col("code")).alias("recoded"), "rows")


def normalize_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed brand spelling and its normalised brand."""
    merged = inputs.merged_votes(spark, data_dir)
    counted = merged.groupBy("flavor").agg(F.count(F.lit(1)).alias("responses"))
    return counted.select("flavor", normalize_brand(F.col("flavor")).alias("brand"), "responses")


def brand_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised brands over all responses (validated or not), with
    their 1-based position in code-point order and response counts."""
    merged = inputs.merged_votes(spark, data_dir)
    counted = merged.groupBy(normalize_brand(F.col("flavor")).alias("brand")).agg(
        F.count(F.lit(1)).alias("responses")
    )
    return ranked_vocabulary(spark, data_dir, counted, "brand")


def ranked_vocabulary(spark: SparkSession, data_dir: str, counted: DataFrame, key: str) -> DataFrame:
    """Add the 1-based code-point rank of ``key`` to an aggregated vocabulary.

    The entries are stored in key ranges; a rank is the place within its range
    plus the entries of the ranges before, so no task ranks the whole.
    """
    ranged = counted.repartitionByRange(F.col(key)).withColumn("_range", F.spark_partition_id())
    stored = write_table(ranged, fresh_folder(spark, data_dir, "vocabularies", key))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    cols = [c for c in counted.columns if c != key]
    placed = stored.withColumn("_place", place).join(offsets, "_range")
    return placed.select(key, (F.col("_place") + F.col("_before")).cast("int").alias("position"), *cols)


def resolve_rater_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed rater name, its canonical form and its weight rows."""
    merged = inputs.merged_votes(spark, data_dir)
    names = merged.groupBy("reg_name").agg(F.count(F.lit(1)).alias("responses"))
    resolved = resolve_names(names, "reg_name", inputs.rater_aliases(spark, data_dir), "rater")
    weights = inputs.rater_weights(spark, data_dir).groupBy("rater").agg(F.count(F.lit(1)).alias("weight_rows"))
    weights = weights.withColumnRenamed("rater", "_w_rater")
    joined = resolved.join(weights, resolved["rater"] == weights["_w_rater"], "left")
    return joined.select(
        "reg_name",
        F.lower(F.col("reg_name")).alias("lowered"),
        "rater",
        F.coalesce(F.col("weight_rows"), F.lit(0)).cast("bigint").alias("weight_rows"),
        "responses",
    )


def check_rater_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail on a repeated alias key; report raters listed more than once in
    the weights table."""
    aliases = inputs.rater_aliases(spark, data_dir, check=False)
    require_unique_keys(aliases, "raw_name", "rater_aliases")
    weights = inputs.rater_weights(spark, data_dir)
    q = F.col("quality_group")
    per_rater = weights.groupBy("rater").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(q).alias("distinct_weights"),
        F.count_if(q.isNull()).alias("null_weights"),
    )
    return per_rater.where(F.col("rows") > 1).select(
        "rater", "rows", F.col("distinct_weights").cast("bigint"), F.col("null_weights").cast("bigint")
    )


def weighted_validated_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated votes with each rater's skill weight and passing-vote count."""
    return inputs.weighted_votes(spark, data_dir)


def unknown_rater_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters whose validated votes carry no usable weight."""
    w = inputs.weighted_votes(spark, data_dir).where(F.col("weight").isNull())
    return w.groupBy("rater").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").cast("bigint").alias("batches"))


def weighted_vote_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One skill-weighted pass/fail verdict per batch (label 1 = failed)."""
    return V.weighted_verdicts(inputs.weighted_votes(spark, data_dir))


def vote_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of each recoded vote per batch (multi-target outcomes)."""
    return V.vote_means(inputs.weighted_votes(spark, data_dir, keep_votes=True))


def brand_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand indicators rolled up per batch over validated responses."""
    return V.brand_rollup(inputs.clean_votes(spark, data_dir))
