"""An upsert-by-key table on plain Parquet, fed by ``foreachBatch``.

Each micro-batch appends its changed rows tagged with the batch id; the
current table keeps, per key, the row of the latest batch. A micro-batch that
is replayed after a failure writes the same rows for the same batch id again
(the stateful query recomputes it from its checkpoint), so a replay changes
nothing in the current table: the write is idempotent without deleting
anything.

Once the changes outnumber the rows of the current table, that table is stored
as a snapshot. Readers take the latest snapshot and the changes after it, so what
they read is at most a few times the current table, however long the stream has
run. A snapshot is written only after as many changes as it has rows, so all of
them together never exceed the changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tapline.sources.store import finished_result, next_result, write_table

EPOCH_COL = "_batch_id"


class UpsertTable:
    def __init__(self, path: str, key: Sequence[str], schema: T.StructType):
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.log_schema = T.StructType([*schema.fields, T.StructField(EPOCH_COL, T.LongType())])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: append the batch's rows tagged with its id."""
        tagged = batch.select(*self.schema.fieldNames()).withColumn(EPOCH_COL, F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy(EPOCH_COL).parquet(f"{self.path}/changes")
        self.compact(batch.sparkSession, batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Store a snapshot up to ``batch_id`` if the changes since the last one
        outnumber its rows. Its end is written last and marks it as finished."""
        snapshot, changes = self.parts(spark)
        if changes.count() > snapshot.count():
            target = next_result(spark, f"{self.path}/snapshots")
            write_table(self.latest(snapshot.union(changes)), f"{target}/rows")
            write_table(spark.range(batch_id, batch_id + 1), f"{target}/end")

    def parts(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """The latest snapshot, and the changes after it."""
        none = spark.createDataFrame([], self.log_schema)
        try:
            changes = spark.read.schema(self.log_schema).parquet(f"{self.path}/changes")
        except AnalysisException:
            return none, none
        found = finished_result(spark, f"{self.path}/snapshots", "end")
        if not found:
            return none, changes
        end = spark.read.parquet(f"{found}/end").first()[0]
        return spark.read.schema(self.log_schema).parquet(f"{found}/rows"), changes.where(F.col(EPOCH_COL) > end)

    def latest(self, log: DataFrame) -> DataFrame:
        """The last row of each key, with the batch that wrote it."""
        values = [c for c in self.log_schema.fieldNames() if c not in self.key]
        last = log.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col(EPOCH_COL)).alias("_row"))
        return last.select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*self.log_schema.fieldNames())

    def current(self, spark: SparkSession) -> DataFrame:
        """Latest row per key over all batches written so far."""
        snapshot, changes = self.parts(spark)
        return self.latest(snapshot.union(changes)).drop(EPOCH_COL)
