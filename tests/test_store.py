"""Stored results follow their input, and survive interrupted writes; CSV keeps
text; vocabularies have no size limit; trends on hand-made exports."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from helpers import sf_dir
from tapline.plans import dataset, inputs, panel, trends
from tapline.sources.csv import read_csv, write_csv
from tapline.sources.store import finished_result, next_result


def test_dataset_follows_its_input(spark, scratch):
    folder = scratch / "growing"
    for table in inputs.TABLES:
        (folder / f"{table}.parquet").mkdir(parents=True)
        shutil.copyfile(os.path.join(sf_dir("sf0.001"), f"{table}.parquet"), folder / f"{table}.parquet" / "1.parquet")
    folder = str(folder)
    small = dataset.materialize_dataset(spark, folder).count()
    assert dataset.materialize_dataset(spark, folder).count() == small
    for table in ("lab_results", "tasting_elm"):
        shutil.copyfile(os.path.join(sf_dir("sf0.01"), f"{table}.parquet"), os.path.join(folder, f"{table}.parquet", "2.parquet"))
    assert dataset.materialize_dataset(spark, folder).count() > small


def test_interrupted_write_is_passed_over(spark, scratch):
    base = str(scratch / "results")
    first = next_result(spark, base)
    os.makedirs(f"{first}/table")
    assert finished_result(spark, base, "table") is None
    second = next_result(spark, base)
    assert second != first
    spark.range(3).write.parquet(f"{second}/table")
    assert finished_result(spark, base, "table") == second


def test_csv_keeps_null_empty_and_odd_text(spark, scratch):
    rows = [(0, None), (1, ""), (2, " "), (3, 'say "so"'), (4, "two\nlines"), (5, "a,b")]
    df = spark.createDataFrame(rows, "n int, text string")
    write_csv(df, str(scratch / "texts"))
    assert sorted(map(tuple, read_csv(spark, str(scratch / "texts"), df.schema).collect())) == rows


def test_vocabulary_of_any_size_is_ranked(spark, scratch):
    counted = spark.range(12_000).select(F.concat(F.lit("b"), F.col("id").cast("string")).alias("brand"), F.lit(1).alias("responses"))
    found = panel.ranked_vocabulary(spark, str(scratch), counted, "brand").orderBy("position").collect()
    assert [r.brand for r in found] == sorted(f"b{i}" for i in range(12_000))
    assert [r.position for r in found] == list(range(1, 12_001))


def test_rater_gaps_balance_within_a_batch(spark):
    rows = trends.rater_agreement(spark, sf_dir("sf0.001")).collect()
    assert len({(r.id, r.rater) for r in rows}) == len(rows) > 0
    sums = {}
    for r in rows:
        if r.weight is not None and r.gap is not None:
            sums[r.id] = sums.get(r.id, 0) + r.weight * r.responses * r.gap
    assert sums and max(map(abs, sums.values())) < 1e-6


def test_monthly_trends_add_up(spark):
    folder = sf_dir("sf0.001")
    drift = trends.component_drift(spark, folder).collect()
    assert all(r.month is None or r.month.day == 1 for r in drift)
    assert all((r.n == 0) == (r["mean"] is None) and (r.n < 2) == (r.stddev is None) for r in drift)
    brands = trends.verdict_by_brand(spark, folder).collect()
    assert all(isinstance(r.month, dt.date) and 0 <= r.failed <= r.batches and r.share_failed == r.failed / r.batches for r in brands)
    assert sum(r.batches for r in brands) >= panel.weighted_vote_label(spark, folder).count()


def test_months_are_those_of_utc(spark, scratch):
    """Readings and sessions (made up) on both sides of a month's end in UTC, with
    the session in another time zone."""
    at = lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc)
    lab = [(1, "ELM", "000000001", "pH", 4.0, at(2021, 1, 31, 23, 59)), (2, "ELM", "000000002", "pH", 6.0, at(2021, 2, 1, 0, 1))]
    lab += [(3, "ELM", "000000003", "pH", 5.0, at(2021, 2, 9)), (4, "ELM", "000000003", "pH", 9.0, at(2021, 2, 9))]
    votes = [(i, at(2021, 1 + i, 1, 0, 30), "Ann", "Red", f"00000000{i}", 2 * (i == 2)) for i in (1, 2)]
    frame = spark.createDataFrame(lab, "ResultId long, Site string, BatchName string, ComponentName string, ResultValue double, SampledAt timestamp")
    frame.withColumns({"Units": F.lit(""), "EnteredOn": F.col("SampledAt")}).write.parquet(str(scratch / "months/lab_results.parquet"))
    panel_votes = spark.createDataFrame(votes, "ResponseId long, SessionStart timestamp, RegName string, Flavor string, BrewNumber string, AromaCode int")
    codes = {c: F.col("AromaCode") for c in ("AppearanceCode", "FlavorCode", "BodyCode", "FreshCode")}
    panel_votes = panel_votes.withColumns(codes | {"IsValidated": F.lit(1), "Comments": F.lit("fine")})
    panel_votes.write.parquet(str(scratch / "months/tasting_elm.parquet"))
    panel_votes.where("false").write.parquet(str(scratch / "months/tasting_wdl.parquet"))
    spark.createDataFrame([], "raw_name string, canonical_name string").write.parquet(str(scratch / "months/rater_aliases.parquet"))
    spark.createDataFrame([("ann", 2.0)], "rater string, quality_group double").write.parquet(str(scratch / "months/rater_weights.parquet"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        drift = {r.month: (r.n, r["mean"], r.stddev) for r in trends.component_drift(spark, str(scratch / "months")).collect()}
        brands = {r.month: (r.brand, r.batches, r.failed) for r in trends.verdict_by_brand(spark, str(scratch / "months")).collect()}
        gaps = {r.id: (r.pass_share, r.score, r.gap) for r in trends.rater_agreement(spark, str(scratch / "months")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert drift == {dt.date(2021, 1, 1): (1, 4.0, None), dt.date(2021, 2, 1): (2, 5.5, 0.5**0.5)}
    assert brands == {dt.date(2021, 2, 1): ("red", 1, 0), dt.date(2021, 3, 1): ("red", 1, 1)}
    assert gaps == {"ELM000000001": (1.0, 1.0, 0.0), "ELM000000002": (0.0, 0.0, 0.0)}
