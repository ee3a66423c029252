"""Helpers shared by the corpus operators: text normalisation, word patterns,
stored intermediate tables and mapping over whole texts in Arrow batches."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources.store import delete_table, shared_folder, write_table

# A word is a run of characters other than the space and the five control
# characters from tab to carriage return. bytes.split() splits at the same ones.
WORD = r"[^\x20\x09-\x0D]+"
# Spark's setting to delete shuffle files at the end of a query.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's setting for the rows that a Python function gets at once.
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Spark's setting for how Parquet files are compressed.
CODEC = "spark.sql.parquet.compression.codec"
# Folders of the tables stored on the way to a result, while ``store_result`` runs.
STORED: ContextVar[list[str] | None] = ContextVar("stored", default=None)
# Folders of all tables that ``store`` has written, by the table it returned.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def store(df: DataFrame, name: str, arrow_rows: int | None = None) -> DataFrame:
    """Write an intermediate table to a new folder in the cluster's shared
    checkpoint folder and return the stored copy. Later stages then read files
    that survive a lost executor, and nothing upstream is computed twice. The
    shuffles behind the table have served their purpose and free their disk. Whole
    texts take the least room with zstd.

    ``arrow_rows`` limits the rows that Python functions in ``df`` get at once.
    Executors hold such a batch several times over, which counts for long texts."""
    conf = df.sparkSession.conf
    during = {FREE_SHUFFLES: "true", CODEC: "zstd"} | ({ARROW_ROWS: str(arrow_rows)} if arrow_rows else {})
    before = {key: conf.get(key, None) for key in during}
    for key, value in during.items():
        conf.set(key, value)
    folder = f"{shared_folder(df.sparkSession)}/tapline/llm/{name}-{uuid.uuid4().hex}"
    try:
        table = write_table(df, folder)
        FOLDERS[table] = folder
        if (stored := STORED.get()) is not None:
            stored.append(folder)
        return table
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by ``store`` that nothing reads any more."""
    for table in tables:
        delete_table(table.sparkSession, FOLDERS.pop(table))


def store_result(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``make()`` returns, then delete the tables that were
    stored on the way to it: nothing reads them any more, and they would fill the disk."""
    around, stored = STORED.get(), []
    token = STORED.set(stored)
    try:
        result = store(make(), name)
    finally:
        STORED.reset(token)
    *passing, folder = stored
    for path in passing:
        delete_table(result.sparkSession, path)
    if around is not None:
        around.append(folder)
    return result


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes empty text. The built-in
    lower() does exactly that on pure ASCII texts and is much faster there."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def content_key(*cols: Column) -> list[Column]:
    """Two 64-bit hashes that together stand for the given values, for joining
    results back to rows whose own identifier may be null or repeated."""
    return [F.xxhash64(*cols), F.xxhash64(F.lit("second"), *reversed(cols))]


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case."""
    return text.encode().lower().split() if text else []


def map_texts(df: DataFrame, columns: list[str], make: Callable[[], Callable], added: T.StructType, read: str = "text") -> DataFrame:
    """Keep ``columns`` of ``df`` and add those that a Python function makes of
    each Arrow batch.

    ``make()`` runs once per task (to set up caches and tables) and returns a
    function from a list of the values of column ``read`` to one list or Arrow
    array per added column.
    """
    schema = T.StructType([df.schema[c] for c in columns] + added.fields)
    kinds = {f.name: f.dataType for f in added.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                made = work(part.column(part.schema.get_field_index(read)).to_pylist())
                arrays = [part.column(part.schema.get_field_index(c)) for c in columns]
                arrays += [
                    x if isinstance(x, pa.Array) else pa.array(x, to_arrow_type(kind))
                    for x, kind in zip(made, kinds.values(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=[*columns, *kinds])

    extra = [] if read in columns else [read]
    return df.select(*columns, *extra).mapInArrow(run, schema)


def bucket_sums(df: DataFrame, make: Callable[[], tuple[Callable, Callable]]) -> DataFrame:
    """Sum a fixed number of buckets over all rows: ``bucket int, total long``.

    ``make()`` runs once per task and returns two functions: one that takes in
    an Arrow batch, and one that gives the task's totals as an array at the
    end. Only buckets above 0 travel, once per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add, totals = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                add(batch.slice(at, 1024))
        found = totals()
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(found[at], pa.int64())], names=["bucket", "total"])

    return df.mapInArrow(run, "bucket int, total long").groupBy("bucket").agg(F.sum("total").alias("total"))


def collect_buckets(sums: DataFrame, n: int) -> np.ndarray:
    """The totals of ``n`` buckets as an array; at most ``n`` rows reach the driver."""
    out = np.zeros(n)
    rows = sums.where(F.col("bucket") < n).toPandas()
    out[rows["bucket"].to_numpy(int)] = rows["total"].to_numpy(float)
    return out


def in_share(key: Column, remainder: int, modulus: int) -> Column:
    """Whether crc32 of a key as text leaves ``remainder``; null counts as empty."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus == remainder
