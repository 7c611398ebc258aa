"""Dedup of summary rows, and totals, daily windows and running totals over them.

These read one row per transaction occurrence (after ``dedup_transactions``), so an
amount is not repeated per item and itemless messages are already gone. Amounts
are added as they are: currencies together, withdrawals not negated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions import utc_date
from txnflow.operators.dedup import keep_one_per_key
from txnflow.operators.parse import coerce_types, fill_defaults, valid_messages
from txnflow.schema import DEDUP_KEY, TOTAL


def dedup_transactions(summary: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep one whole summary row per (merchant_name, transaction_date, amount, transaction_id).

    Nulls compare equal. Among rows sharing the key, the least by the remaining
    columns survives; every column comes from that one row.
    """
    return keep_one_per_key(summary, keys or DEDUP_KEY)


def distinct_transactions(messages: DataFrame, columns: list[str]) -> DataFrame:
    """The dedup key and ``columns`` of one valid message per (merchant_name, transaction_date, amount, transaction_id).

    What totals need of ``dedup_transactions``, without product lists: messages are reduced to these
    columns before the shuffle, and on the map side to one row per key. Copies of a record collapse.
    """
    cleaned = fill_defaults(coerce_types(valid_messages(messages)))
    return keep_one_per_key(cleaned.select(*DEDUP_KEY, *columns), DEDUP_KEY)


def group_totals(rows: DataFrame, key: str = "merchant_category") -> DataFrame:
    """Total amount and count of rows with an id, per value of ``key`` (null one group)."""
    return rows.groupBy(key).agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.count("transaction_id").alias("transaction_count"),
    )


def category_totals(rows: DataFrame) -> DataFrame:
    """Total amount and transaction count per merchant category."""
    return group_totals(rows, "merchant_category")


def merchant_totals(rows: DataFrame) -> DataFrame:
    """Total amount and transaction count per merchant name."""
    return group_totals(rows, "merchant_name")


def daily_account_stats(rows: DataFrame, window_duration: str = "1 day") -> DataFrame:
    """Per account and UTC day window: total, average and count of amounts.

    Rows without a date fall out. The average is the sum over the rows divided by
    their number, as double.
    """
    return (
        rows.where(F.col("transaction_date").isNotNull())
        .groupBy(F.window("transaction_date", window_duration).alias("w"), "account_number")
        .agg(
            F.sum("amount").cast(TOTAL).alias("total_amount"),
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


def daily_category_totals(rows: DataFrame) -> DataFrame:
    """Per UTC day and merchant category: total amount and transaction count."""
    return (
        rows.where(F.col("transaction_date").isNotNull())
        .groupBy(utc_date("transaction_date").alias("day"), "merchant_category")
        .agg(
            F.sum("amount").cast(TOTAL).alias("total_amount"),
            F.count("transaction_id").alias("transaction_count"),
        )
    )


def running_total(
    rows: DataFrame,
    account: str = "account_number",
    date: str = "transaction_date",
    amount: str = "amount",
    result_type: str = "decimal(38,2)",
) -> DataFrame:
    """Running total of ``amount`` per account in date order; same-day rows share one total.

    Rows with a null date come first and share the sum over the account's null-date
    rows. Planned for skew: amounts are first summed per (account, day) with map-side
    pre-aggregation, the running sum runs over that small daily table (one row per
    account-day, so a hot account holds at most one row per day), and the result is
    joined back on (account, day), where adaptive execution can split a hot pair.
    """
    daily = rows.groupBy(account, date).agg(F.sum(amount).alias("_day_sum"))
    w = (
        Window.partitionBy(account)
        .orderBy(F.col(date).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = daily.select(
        F.col(account).alias("_acct"),
        F.col(date).alias("_date"),
        F.sum("_day_sum").over(w).cast(result_type).alias("running_total"),
    )
    joined = rows.join(
        cumulative,
        on=rows[account].eqNullSafe(cumulative["_acct"]) & rows[date].eqNullSafe(cumulative["_date"]),
        how="inner",
    )
    return joined.drop("_acct", "_date")


def end_of_day_balance(messages: DataFrame, record_copies: bool = False) -> DataFrame:
    """Per account and transaction day: the balance after the day's last transaction.

    Among the account's valid messages dated that day (UTC), the one whose record is
    latest by (timestamp, partition, offset) gives ``balance_after_transaction`` (null
    if it carried none); ``transactions`` counts the day's valid messages. Messages
    without a valid date are left out. ``max_by`` over a fixed-width order key keeps
    this a hash aggregation with map-side pre-aggregation, so a hot account is
    reduced before the shuffle.
    """
    from txnflow.operators.summary import record_order

    rows = (
        coerce_types(valid_messages(messages))
        .where(F.col("transaction_date").isNotNull())
        .select(
            "account_number",
            utc_date("transaction_date").alias("day"),
            record_order().alias("_order"),
            "balance_after_transaction",
        )
    )
    if record_copies:
        # Copies of a record share its position, so they collapse here.
        rows = rows.distinct()
    return rows.groupBy("account_number", "day").agg(
        F.max_by("balance_after_transaction", "_order").alias("balance_after_transaction"),
        F.count(F.lit(1)).alias("transactions"),
    )
