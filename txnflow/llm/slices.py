"""Total orders over a whole table without one task that holds it all.

A running sum or a "latest row so far" needs every earlier row. `ordered_slices` cuts
the order into range partitions of similar size and numbers them; a caller then works
inside each slice and carries one small row per slice over to the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of a table that `small_side` sends to every executor.
BROADCAST_ROWS = 100_000


def ordered_slices(df: DataFrame, *order: str) -> DataFrame:
    """`df` with a column `slice`: rows of a later slice never sort before an earlier one.

    The result is checkpointed, because range bounds are sampled anew when a lost
    partition is recomputed and rows would then change their slice.
    """
    return df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """`df`, checkpointed, with a broadcast hint if it has at most `BROADCAST_ROWS` rows."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
