"""Sampling operators: exact sizes, balance, and independence from how the
rows are partitioned, checked against a plain-Python recomputation."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tapline.operators import sampling as S


def _h(seed, key) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:15], 16)


def _table(spark, n, parts):
    rows = [(f"k{i:05d}", 1 if i % 7 == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "id string, label int").repartition(parts)


def test_holdout_split_exact_and_brute_force(spark):
    df = _table(spark, 1003, 5)
    got = {r["id"]: r["split"] for r in S.holdout_split(df, "id", 1234, 0.1).collect()}
    keys = sorted(got, key=lambda k: (_h(1234, k), k))
    expect = {k: ("test" if i < 101 else "train") for i, k in enumerate(keys)}
    assert got == expect


def test_holdout_split_does_not_depend_on_partitioning(spark):
    a = S.holdout_split(_table(spark, 500, 1), "id", 9, 0.25, bucket_bits=4)
    b = S.holdout_split(_table(spark, 500, 7), "id", 9, 0.25, bucket_bits=4)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where(F.col("split") == "test").count() == 125


def test_stratified_folds_balanced_per_label(spark):
    folds = S.stratified_folds(_table(spark, 301, 3), "id", "label", 3, 1234)
    counts = {(r["label"], r["fold"]): r["count"] for r in folds.groupBy("label", "fold").count().collect()}
    for label in (0, 1):
        sizes = [counts.get((label, f), 0) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_oversample_equalizes_and_draws_from_minority(spark):
    df = _table(spark, 200, 4)
    out = S.oversample(df, "id", seed=5)
    n_min = df.where("label = 1").count()
    n_other = 200 - n_min
    by_label = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert by_label == {0: n_other, 1: n_other}
    assert out.where("copy = 0").count() == 200
    minority = sorted((r["id"] for r in df.where("label = 1").collect()), key=lambda k: (_h("5:pool", k), k))
    expect = sorted(minority[_h("5:draw", j) % n_min] for j in range(1, n_other - n_min + 1))
    got = sorted(r["id"] for r in out.where("copy > 0").collect())
    assert got == expect


def test_exact_count():
    assert S.exact_count(0.1, 30) == 3
    assert S.exact_count(0.1, 31) == 4
