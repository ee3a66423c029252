"""Test helpers: compare a Spark result with an independent DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "lab_results",
    "tasting_elm",
    "tasting_wdl",
    "rater_aliases",
    "rater_weights",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return norm(float(v), places)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of(records, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in records)


def spark_rows(df, places: int = 6) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], places)


def duck_rows(con, sql: str, places: int = 6) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall(), places)


def assert_same(df, con, sql: str, places: int = 6) -> None:
    cols, expected = duck_rows(con, sql, places)
    assert df.columns == cols, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    got = spark_rows(df, places)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} sql {sum(expected.values())}\n"
            f" only in sql: {missing}\n only in spark: {extra}"
        )
