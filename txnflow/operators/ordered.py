"""Ordered scans within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """``rows`` with ``_previous``, a struct of ``columns`` of the row before it with the same key; null for the first.

    No key may be null, and ``order`` must tell the rows of a key apart. The table is cut into
    ranges of (key, order), so a key with very many rows spreads over several tasks. Each range then
    needs a single row from the ones before it. The ranges are checkpointed, because their bounds are
    sampled anew when a lost partition is computed again.
    """
    ranges = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    carried = F.struct(F.col(key).alias("key"), F.struct(*columns).alias("row"))
    last = ranges.groupBy("_range").agg(F.max_by(carried, F.struct(key, *order)).alias("_carried"))
    # One row per range: small enough for one task and for a broadcast.
    before = last.select("_range", F.lag("_carried").over(Window.orderBy("_range")).alias("_carried"))
    inside = F.lag(F.struct(*columns)).over(Window.partitionBy("_range", key).orderBy(*order))
    scanned = ranges.withColumn("_inside", inside).join(F.broadcast(before), "_range")
    from_before = F.when(F.col("_carried.key") == F.col(key), F.col("_carried.row"))
    return scanned.withColumn("_previous", F.coalesce("_inside", from_before)).drop("_range", "_inside", "_carried")
