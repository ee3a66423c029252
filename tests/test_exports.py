"""The batch table straight from CSV exports, on made-up exports and on the odd
tables written as CSV."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, sf_dir
from tapline.config import SITE_EXPORTS
from tapline.plans import dataset
from tapline.sources import csv
from tapline.sources import exports
from tapline.sources.csv import write_csv

LAB = "ResultId,Site,BatchName,ComponentName,ResultValue,Units,SampledAt,EnteredOn"
PANEL = "ResponseId,SessionStart,RegName,Flavor,BrewNo,AromaCode,AppearanceCode,FlavorCode,BodyCode,FreshCode,IsValidated,Comments"


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_dataset_equals_the_one_from_tables(spark, scratch, zone):
    """Exports split into files of their own order, read in any time zone."""
    folder, paths = sf_dir("odd"), {}
    for table in ("lab_results", *SITE_EXPORTS.values()):
        paths[table] = str(scratch / f"{table}-{zone[:3]}")
        write_csv(spark.read.parquet(f"{folder}/{table}.parquet").repartition(3), paths[table])
    expected = dataset.batch_dataset(spark, folder)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = dataset.dataset_from_csv_exports(spark, folder, paths["lab_results"], {site: paths[t] for site, t in SITE_EXPORTS.items()})
        assert found.schema == expected.schema
        assert rows_of(map(tuple, found.collect())) == rows_of(map(tuple, expected.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_columns_keep_their_types(spark, scratch):
    """Columns in another order, a further one, and text that looks like numbers."""
    path = scratch / "lab.csv"
    names = ["Note", *reversed(LAB.split(","))]
    path.write_text(
        ",".join(names) + '\n7,2021-01-02T03:04:05.000006+01:00,2021-01-02T03:04:05.000000Z,"%,""x""",NaN,pH,000000012,ELM,1\n'
        + '"a\nb",,,,,,"","",2\n'
    )
    rows = exports.read_lab_export(spark, str(path)).orderBy("ResultId").collect()
    assert (rows[0].BatchName, rows[0].Units, rows[0].Note, rows[1].Note) == ("000000012", '%,"x"', "7", "a\nb")
    assert (rows[1].ResultValue, rows[1].Units, rows[1].Site) == (None, None, "")
    micros = exports.read_lab_export(spark, str(path)).where("ResultId = 1").select(F.unix_micros("EnteredOn")).first()[0]
    assert micros == 1609553045000006


@pytest.mark.parametrize(("header", "read"), [(LAB, exports.read_lab_export), (PANEL, exports.read_panel_export)])
def test_missing_columns_are_refused(spark, scratch, header, read):
    names = header.split(",")
    path = scratch / f"{names[0]}.csv"
    path.write_text(",".join(n for n in names if n not in ("SampledAt", "SessionStart")) + "\n")
    with pytest.raises(ValueError, match="missing"):
        read(spark, str(path))


def test_large_tables_are_written_as_many_files(spark, scratch, monkeypatch):
    """A file is read by one task."""
    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    path = str(scratch / "many-files")
    csv.write_csv(spark.range(95).coalesce(1), path)
    back = csv.read_csv(spark, path, spark.range(1).schema)
    assert len(back.inputFiles()) == 10 and sorted(r.id for r in back.collect()) == list(range(95))
