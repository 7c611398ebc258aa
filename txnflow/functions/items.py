"""Measures over one message's item list, computed inside the row.

These give the same values as exploding the items and grouping them back, but need
no shuffle. They are the per-message half of every summary: a group's measures are
the sums of its messages' measures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.schema import TOTAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_names(items: Column | str) -> Column:
    """Non-null product names joined by ',' in item order; null when there are none."""
    names = _col(items).getField("product_name")
    return F.when(F.exists(names, lambda name: name.isNotNull()), F.array_join(names, ","))


def item_price_total(items: Column | str) -> Column:
    """Sum of unit_price x quantity over items where both are set; null if none is."""
    zero = F.lit(None).cast(TOTAL)

    def add(acc: Column, x: Column) -> Column:
        line = x.getField("unit_price") * x.getField("quantity")
        return F.when(line.isNull(), acc).otherwise(
            (F.coalesce(acc, F.lit(0).cast(TOTAL)) + line).cast(TOTAL)
        )

    return F.aggregate(_col(items), zero, add)


def item_quantity_total(items: Column | str) -> Column:
    """Sum of the non-null quantities; null if every quantity is null."""
    zero = F.lit(None).cast("bigint")

    def add(acc: Column, x: Column) -> Column:
        q = x.getField("quantity")
        return F.when(q.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + q)

    return F.aggregate(_col(items), zero, add)
