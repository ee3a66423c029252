"""Running totals over a whole table in order, without one task that sorts it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.sources.store import write_table


def running_totals(df: DataFrame, by: Sequence[str], order: str, sums: dict[str, str], folder: str, descending: bool = False) -> DataFrame:
    """``df`` with the sum of each column of ``sums`` (column: new name) over all
    rows of the same ``by`` up to and including the row, in the order of ``order``.

    Rows with equal ``by`` and ``order`` must have been combined into one. They
    are dealt into ranges of the order and stored in ``folder``, which must not
    exist yet. A total is the one within the range plus those of the ranges
    before, so a single large group is shared by many tasks.
    """
    place = F.col(order).desc() if descending else F.col(order).asc()
    ranged = df.repartitionByRange(*by, place).withColumn("_range", F.spark_partition_id())
    stored = write_table(ranged, folder)
    within = Window.partitionBy("_range", *by).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("_range", *by).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    before = totals.select("_range", *by, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    placed = stored.withColumns({f"_within_{c}": F.sum(c).over(within) for c in sums}).join(before, ["_range", *by])
    return placed.select(*df.columns, *[(F.col(f"_within_{c}") + F.col(f"_before_{c}")).alias(new) for c, new in sums.items()])
