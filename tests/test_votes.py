"""Panel vote operators against hand-computed verdicts. Rater names, brands
and votes below are made up for the tests."""

from __future__ import annotations

import pytest

from tapline.operators import lookups as L
from tapline.operators import votes as V


def test_resolve_names_takes_exactly_one_step(spark):
    df = spark.createDataFrame([("Bob",), ("ROB",), ("amy",), (None,)], "reg_name string")
    aliases = spark.createDataFrame([("bob", "rob"), ("rob", "robert")], "raw_name string, canonical_name string")
    got = [r["rater"] for r in L.resolve_names(df, "reg_name", aliases, "rater").collect()]
    assert sorted(got, key=str) == sorted(["rob", "robert", "amy", None], key=str)


def test_attach_weights_repeats_and_keeps_unknown(spark):
    df = spark.createDataFrame([("ann", 1), ("bo", 2)], "rater string, x int")
    w = spark.createDataFrame([("ann", 3), ("ann", 5)], "rater string, quality_group int")
    got = sorted((r["rater"], r["weight"]) for r in L.attach_weights(df, w).collect())
    assert got == [("ann", 3.0), ("ann", 5.0), ("bo", None)]


def test_require_unique_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "raw_name string")
    with pytest.raises(ValueError):
        L.require_unique_keys(df, "raw_name", "aliases")
    assert L.require_unique_keys(df.distinct(), "raw_name", "aliases").count() == 2


def test_weighted_verdicts_by_hand(spark):
    rows = [
        ("B1", 2.0, 5), ("B1", 1.0, 4), ("B1", None, 0),   # (2*5 + 1*4) / (5 * 3) = 0.9333 -> pass
        ("B2", 1.0, 4), ("B2", 1.0, 5),                    # 9 / 10 = 0.9 -> pass (threshold is inclusive)
        ("B3", 1.0, 4),                                     # 0.8 -> fail
        ("B4", None, 5),                                    # no weight -> score 0 -> fail
        ("B5", 0.0, 5),                                     # weights add to 0 -> fail
    ]
    df = spark.createDataFrame(rows, "id string, weight double, passes int")
    got = {r["id"]: (r["rows"], r["score"], r["label"]) for r in V.weighted_verdicts(df).collect()}
    assert got["B1"][0] == 3 and abs(got["B1"][1] - 14 / 15) < 1e-12 and got["B1"][2] == 0
    assert got["B2"][2] == 0 and abs(got["B2"][1] - 0.9) < 1e-12
    assert got["B3"][2] == 1
    assert got["B4"] == (1, 0.0, 1)
    assert got["B5"] == (1, 0.0, 1)


def test_merge_site_exports_aligns_fifth_column(spark):
    a = spark.createDataFrame([(1, "t", "Ann", "Fig", "123456789", 1)],
                              "ResponseId int, SessionStart string, RegName string, Flavor string, BrewNumber string, IsValidated int")
    b = spark.createDataFrame([(2, "t", "Bo", "Fig", "987654321", 0, "extra")],
                              "ResponseId int, SessionStart string, RegName string, Flavor string, BatchNo string, IsValidated int, Note string")
    merged = V.merge_site_exports([("ELM", a), ("WDL", b)])
    assert merged.columns == ["response_id", "session_start", "reg_name", "flavor", "brew_number", "is_validated", "note", "site"]
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, "t", "Ann", "Fig", "123456789", 1, None, "ELM"), (2, "t", "Bo", "Fig", "987654321", 0, "extra", "WDL")]


def test_panel_share_predictions(spark):
    rows = [
        ("B1", 1, 1, 1, 1, 1, 1), ("B1", 1, 1, 1, 1, 1, 0),   # share 0.9: not below the threshold
        ("B1", 0, 0, 0, 0, 0, 0),                             # not validated: ignored
        ("B2", 1, 1, 1, 1, 1, 1), ("B2", 1, 0, 0, 0, 0, 0),   # share 0.5
    ]
    df = spark.createDataFrame(rows, "id string, is_validated int, aroma_code int, appearance_code int, flavor_code int, body_code int, fresh_code int")
    got = {r["id"]: r["prediction"] for r in V.panel_share_predictions(df).collect()}
    assert got == {"B1": 0, "B2": 1}
