"""Keeping one whole row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per distinct ``keys`` (nulls equal): the least by its other columns.

    Written as an aggregate of ``min(struct(...))`` so the survivor is one input
    row, deterministic, and the map side already keeps one row per key.
    """
    others = [c for c in rows.columns if c not in keys]
    if not others:
        return rows.select(*keys).distinct()
    return (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(*others)).alias("_kept"))
        .select(*keys, *[F.col("_kept").getField(c).alias(c) for c in others])
        .select(*rows.columns)
    )
