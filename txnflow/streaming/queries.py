"""Streaming versions of the jobs, as DataFrame -> streaming DataFrame functions.

Each takes the stream of topic records (Kafka's columns, or a replay of a mirror)
and returns the streaming DataFrame to write. They reuse the batch operators, so
a stream and a batch over the same records agree.

State, per query:

* transaction and account summaries: one entry per group, never evicted (no
  watermark), because a message may arrive long after its transaction date;
* dedup: one entry per distinct (merchant, date, amount, id) key, unbounded unless
  a watermark is given;
* message summaries and the record stream itself: no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow import operators as op
from txnflow.operators import totals
from txnflow.schema import DEDUP_KEY
from txnflow.sources.topic import decode_records


def ingest(records: DataFrame) -> DataFrame:
    """Each record's position, time, key and payload as text; nothing parsed or dropped."""
    return decode_records(records)


def quarantine(records: DataFrame) -> DataFrame:
    """Records the summary drops or the serving table cannot store, with one reason each.

    Stateless: each rejected record is emitted once, in the micro-batch that reads it.
    """
    return op.validate_messages(op.parse_records(records))


def messages(records: DataFrame) -> DataFrame:
    """Parsed messages of the record stream."""
    return op.parse_messages(records)


def transaction_summary(records: DataFrame) -> DataFrame:
    """Per-transaction summary with the newest record position per group, for update mode."""
    return op.transaction_summary(messages(records), latest=True)


def message_summary(records: DataFrame) -> DataFrame:
    """Stateless per-message summaries, for append mode."""
    return op.message_summary(messages(records))


def account_summary(records: DataFrame) -> DataFrame:
    """Per-account products, spend and quantity, for update mode."""
    return op.account_summary(messages(records))


def account_products(records: DataFrame) -> DataFrame:
    """Items, spend and quantity per account and product, for update mode; one small state row per pair."""
    return op.account_products(messages(records))


def cleaned_messages(records: DataFrame) -> DataFrame:
    """Valid messages with transaction_date as a UTC timestamp and money defaults applied."""
    return op.fill_defaults(op.coerce_types(op.valid_messages(messages(records))))


def dedup(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """One message per (merchant_name, transaction_date, amount, transaction_id).

    Without ``watermark`` the seen keys are kept forever, so however late a copy
    arrives it is dropped; with one, keys older than the watermark are evicted and
    later copies of them are dropped as late data.
    """
    cleaned = cleaned_messages(records)
    if watermark:
        cleaned = cleaned.withWatermark("transaction_date", watermark)
    return cleaned.dropDuplicates(DEDUP_KEY)


def group_totals(records: DataFrame, key: str = "merchant_category") -> DataFrame:
    """Total amount and count per ``key`` over deduplicated messages, for update mode."""
    return totals.group_totals(dedup(records), key)


def late_data(records: DataFrame, delay: str = "1 day") -> DataFrame:
    """Per-message summaries of valid messages, dropping those later than the watermark.

    The watermark trails the greatest transaction date seen by ``delay``. A message
    whose date is older than the watermark when it arrives is dropped; the state
    kept to do so is one entry per record until the watermark passes it.
    """
    summaries = op.message_summary(messages(records), keep=["partition", "offset"])
    return summaries.withWatermark("transaction_date", delay).dropDuplicatesWithinWatermark(
        ["partition", "offset"]
    )


def daily_account_stats(records: DataFrame, delay: str = "1 day", window_duration: str = "1 day") -> DataFrame:
    """Daily per-account total, average and count over deduplicated messages.

    With a watermark of ``delay`` on the transaction date, a window is emitted once
    (append mode) when the watermark passes its end, and its state is then dropped.
    """
    rows = dedup(records, watermark=delay)
    return (
        rows.groupBy(F.window("transaction_date", window_duration).alias("w"), "account_number")
        .agg(
            F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
            F.count(F.lit(1)).alias("_rows"),
            F.count("transaction_id").alias("transaction_count"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "account_number",
            "total_amount",
            (F.col("total_amount").cast("double") / F.col("_rows")).alias("avg_amount"),
            "transaction_count",
        )
    )
