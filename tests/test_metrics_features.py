"""Metrics, scaling, filling and TF-IDF against plain-Python recomputation
on small rows built here (with nulls and edge cases)."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

from tapline.config import SENTINEL
from tapline.operators import features as FE
from tapline.operators import text as TX


def _report(pairs):
    def r(num, den):
        return num / den if den else 0.0

    out = {}
    for k in (0, 1):
        tp = sum(1 for y, p in pairs if y == k and p == k)
        fp = sum(1 for y, p in pairs if y != k and p == k)
        s = sum(1 for y, _ in pairs if y == k)
        prec, rec = r(tp, tp + fp), r(tp, s)
        out[str(k)] = (prec, rec, r(2 * prec * rec, prec + rec), s)
    n = len(pairs)
    out["macro avg"] = tuple((out["0"][i] + out["1"][i]) / 2 for i in range(3)) + (n,)
    out["weighted avg"] = tuple(r(out["0"][i] * out["0"][3] + out["1"][i] * out["1"][3], n) for i in range(3)) + (n,)
    return out


def test_scaler_and_filler(spark):
    rows = [(1, 1.0, 5.0, None), (2, 2.0, 5.0, None), (3, None, 5.0, None), (4, 6.0, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    out = {r["id"]: r for r in FE.scale_and_fill(df, ["a", "b", "c"]).collect()}
    m, s = statistics.mean([1.0, 2.0, 6.0]), statistics.stdev([1.0, 2.0, 6.0])
    assert math.isclose(out[1]["a"], (1.0 - m) / s)
    assert out[3]["a"] == SENTINEL
    assert all(out[i]["b"] == SENTINEL for i in out)        # no spread: every value missing
    assert all(out[i]["c"] == SENTINEL for i in out)        # one value: no standard deviation
    moments = {r["feature"]: r for r in FE.column_moments(df, ["a", "c"]).collect()}
    assert moments["a"]["n"] == 3 and moments["c"]["stddev"] is None


def test_scaler_round_trip(spark, scratch):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "a double")
    model = FE.NullAwareScaler(inputCols=["a"]).fit(df)
    path = str(scratch / "scaler")
    model.write().save(path)
    loaded = FE.NullAwareScalerModel.load(path)
    assert [tuple(r) for r in loaded.transform(df).collect()] == [tuple(r) for r in model.transform(df).collect()]


def test_tfidf_matches_brute_force(spark):
    import re

    docs = [("d1", "Hoppy hoppy citrus"), ("d2", "citrus and malt"), ("d3", None), ("d4", "malt malt a")]
    train = [d for d in docs if d[0] in ("d1", "d2", "d3")]
    df = spark.createDataFrame(docs, "doc string, text string")
    idf = TX.fit_idf(df.where("doc in ('d1','d2','d3')"), "text")
    got = {(r["doc"], r["term"]): r["weight"] for r in TX.tfidf(df, ["doc"], "text", idf).collect()}

    def toks(t):
        return re.findall(r"[^\W]{2,}", (t or "").lower())

    n = len(train)
    dfreq = Counter(t for _, text in train for t in set(toks(text)))
    idf_py = {t: math.log((1 + n) / (1 + c)) + 1 for t, c in dfreq.items()}
    expect = {}
    for doc, text in docs:
        raw = {t: c * idf_py[t] for t, c in Counter(toks(text)).items() if t in idf_py}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        expect.update({(doc, t): v / norm for t, v in raw.items()})
    assert got.keys() == expect.keys()
    assert all(math.isclose(got[k], expect[k]) for k in expect)
