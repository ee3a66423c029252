"""Column expressions and column-name rules on small rows built here,
including odd ones: nulls, NaN, accents, long digit runs."""

from __future__ import annotations

import math

import pytest

from tapline.functions import columns as C
from tapline.functions import names as N


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr(df)).collect()]


def test_batch_number_takes_first_nine_ascii_digits(spark):
    rows = [("ELM 123456789 final",), ("x1234567890123",), ("12345678",), (None,), ("no digits",), ("٣٣٣٣٣٣٣٣٣",)]
    got = _one(spark, rows, "name string", lambda d: C.batch_number(d["name"]))
    assert got == ["123456789", "123456789", None, None, None, None]


def test_batch_id_is_null_without_a_number(spark):
    got = _one(spark, [("ELM", "123456789"), ("WDL", None), (None, "1")], "s string, n string",
               lambda d: C.batch_id(d["s"], d["n"]))
    assert got == ["ELM123456789", None, None]


def test_nan_becomes_null(spark):
    got = _one(spark, [(1.5,), (float("nan"),), (None,)], "v double", lambda d: C.nan_to_null(d["v"]))
    assert got == [1.5, None, None]


def test_normalize_brand_strips_ascii_punctuation_only(spark):
    rows = [("Fig & Rye",), ("Kölsch-Blonde!",), ("Saison D'Été",), ("back\\slash",), (None,)]
    got = _one(spark, rows, "f string", lambda d: C.normalize_brand(d["f"]))
    assert got == ["fig  rye", "kölschblonde", "saison dété", "back\\slash", None]


def test_recode_vote_fails_only_code_two(spark):
    got = _one(spark, [(1,), (2,), (3,), (None,), (0,)], "c int", lambda d: C.recode_vote(d["c"]))
    assert got == [1, 0, 1, 1, 1]


def test_tokens_are_unicode_words_of_two_or_more(spark):
    got = _one(spark, [("Très bon, a B2 beer_x!",), (None,), ("",)], "t string", lambda d: C.tokens(d["t"]))
    assert got[0] == ["très", "bon", "b2", "beer_x"]
    assert got[2] == []


def test_portable_hash_matches_md5_prefix(spark):
    import hashlib

    got = _one(spark, [("k1",), ("é",)], "k string", lambda d: C.portable_hash(7, d["k"]))
    expect = [int(hashlib.md5(f"7:{k}".encode()).hexdigest()[:15], 16) for k in ("k1", "é")]
    assert got == expect


def test_column_name_rules():
    assert N.normalize_column_name("ResponseId") == "response_id"
    assert N.normalize_column_name("pH") == "p_h"
    assert N.normalize_column_name("CO2Level") == "co2level"
    assert N.normalize_column_name("Brew Number") == "brew_number"
    with pytest.raises(ValueError):
        N.normalize_column_names(["IsValidated", "is_validated"])
    assert N.feature_column_name("Haze 25°") == "haze_25"
    assert N.feature_column_name("pH") == "ph"
    assert N.indicator_column_name("saison dété") == "saison_dete"
    assert N.indicator_column_name("fig  rye") == "fig_rye"
    assert N.column_range(["a", "b", "c", "d"], "b", "c") == ["b", "c"]
    assert N.column_range(["a", "b", "c"], "c", "a") == []
    with pytest.raises(KeyError):
        N.column_range(["a"], "a", "z")
    with pytest.raises(ValueError):
        N.unique_names(["ph", "ph"], "components")
    assert not math.isnan(len(N.normalize_column_names(["A", "B"])))
