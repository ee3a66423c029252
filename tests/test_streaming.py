"""Streaming jobs survive stops and restarts: rows arriving in two parts,
with the query stopped in between, give the batch job's result, and a run
with nothing new changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import rows_of, sf_dir
from tapline.operators import measurements as M
from tapline.sources import tables
from tapline.streaming import pipelines as P
from tapline.streaming.upsert import UpsertTable


def test_clean_measurements_stream_restarts(spark, scratch):
    source = os.path.join(sf_dir("odd"), "lab_results.parquet")
    raw = spark.read.parquet(source)
    incoming = str(scratch / "lab_incoming")
    table, checkpoint = str(scratch / "wide"), str(scratch / "wide_checkpoint")
    part = F.abs(F.hash("ResultId")) % 2

    raw.where(part == 0).write.mode("append").parquet(incoming)
    P.run_clean_measurements(spark, incoming, table, checkpoint)
    raw.where(part == 1).write.mode("append").parquet(incoming)
    after_restart = P.run_clean_measurements(spark, incoming, table, checkpoint)
    again = P.run_clean_measurements(spark, incoming, table, checkpoint)

    expected = M.wide_first_readings(tables.normalize_lab_results(raw))
    want = rows_of([tuple(r) for r in expected.select(*after_restart.columns).collect()])
    assert rows_of([tuple(r) for r in after_restart.collect()]) == want
    assert rows_of([tuple(r) for r in again.collect()]) == want


def test_upserts_read_a_bounded_part_of_the_past(spark, scratch):
    """Forty rewrites of the same keys, one of them replayed."""
    schema = spark.createDataFrame([], "id string, n long").schema
    table = UpsertTable(str(scratch / "upserts"), ["id"], schema)
    for batch in [*range(20), 19, *range(20, 40)]:
        table.write_batch(spark.range(10).select(F.concat(F.lit("k"), F.col("id") + batch % 2).alias("id"), F.lit(batch).alias("n")), batch)
    snapshot, changes = table.parts(spark)
    assert snapshot.count() + changes.count() <= 3 * 11
    assert sorted(map(tuple, table.current(spark).collect())) == sorted([("k0", 38)] + [(f"k{i}", 39) for i in range(1, 11)])
