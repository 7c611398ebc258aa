"""Totals on a stream that take back a transaction's earlier version when a newer one arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow import operators as op
from txnflow.schema import TOTAL

GROUP = ["merchant_category", "currency"]


def category_changes(records: DataFrame) -> DataFrame:
    """Changes of the totals per merchant category and currency, as records arrive in any order.

    Each transaction counts once, by its newest accepted record. The state has one entry per
    transaction id with a short note of each of its records, and is never evicted, because a
    correction may arrive at any time.
    """
    rows = op.accepted_messages(op.parse_records(records)).select(
        F.lower("transaction_id").alias("transaction_id"),
        # The position of the record comes first, as it orders versions.
        F.struct(
            F.unix_micros("timestamp").alias("micros"),
            F.col("partition").cast("long").alias("partition"),
            "offset",
            *GROUP,
            (F.coalesce("amount", F.lit(0)) * 100).cast("long").alias("cents"),
            F.current_timestamp().alias("arrived"),  # one value per micro-batch, also when it is replayed
        ).alias("version"),
    )
    known = rows.groupBy("transaction_id").agg(F.collect_list("version").alias("versions"))
    now = F.current_timestamp()
    newest = known.select(
        F.array_max("versions").alias("new"),
        F.array_max(F.filter("versions", lambda v: v["arrived"] != now)).alias("old"),
    ).where(F.col("new.arrived") == now)
    gain = F.struct(*[F.col(f"new.{c}").alias(c) for c in GROUP], F.col("new.cents").alias("cents"), F.lit(1).cast("long").alias("transactions"))
    loss = F.struct(*[F.col(f"old.{c}").alias(c) for c in GROUP], (-F.col("old.cents")).alias("cents"), F.lit(-1).cast("long").alias("transactions"))
    return newest.select(F.inline(F.when(F.col("old").isNull(), F.array(gain)).otherwise(F.array(gain, loss))))


class RunningTotalsSink:
    """Adds the changes of each micro-batch to the totals before it.

    The totals after micro-batch n are in ``<path>/batch_id=<n>``. A replayed batch starts from the same
    earlier totals and writes the same rows again. Only sums per group pass from batch to batch.
    """

    def __init__(self, path: str, keys: list[str], measures: list[str]):
        self.path, self.keys, self.measures = path.rstrip("/"), keys, measures

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={int(batch_id)}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changes = self._sum(batch)
        if batch_id:
            changes = self._sum(changes.union(batch.sparkSession.read.schema(changes.schema).parquet(self._folder(batch_id - 1))))
        changes.coalesce(1).write.mode("overwrite").parquet(self._folder(batch_id))

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])


def current_totals(changelog: DataFrame) -> DataFrame:
    """The totals after the last micro-batch, without groups that no transaction belongs to any more."""
    last = changelog.agg(F.max("batch_id")).first()[0]
    amount: Column = (F.col("cents").cast(TOTAL) / 100).cast(TOTAL)
    rows = changelog.where((F.col("batch_id") == F.lit(last)) & (F.col("transactions") > 0))
    return rows.select(*GROUP, amount.alias("total_amount"), F.col("transactions").alias("transaction_count"))
