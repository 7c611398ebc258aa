"""Payments that deserve a second look: sent twice under two ids, or far above an account's usual amount."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.history import POSITION, first_records
from txnflow.operators.reports import accepted_messages

_PAYER = ["account_number", "merchant_name", "currency"]
# Times are numbers in Python, so that the session's time zone can't change them.
_PAIR = """transaction_id string, account_number string, merchant_name string, currency string, amount decimal(18,2), micros long,
    earlier_transaction_id string, earlier_amount decimal(18,2), earlier_micros long"""


def possible_double_payments(parsed: DataFrame, days: int = 3, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Payments that resemble an earlier one with another id, each with the latest such payment.

    Input is ``parse_records`` output. Of each transaction only the first accepted record counts;
    those without an account, merchant, currency or amount are left out. Two payments resemble each
    other if these three texts are equal, at most ``days`` lie between them, and their amounts differ by
    at most ``tolerance`` (less than 1) times the greater one.

    Payments meet in cells of amount and time that are several times as wide as what may lie between
    them. One near a border is sent to the next cell too, so no pair is lost. A busy account thus
    spreads over many cells, and within a cell a payment is compared with amounts, not with all others.
    """
    share, whole = tolerance.as_integer_ratio()
    least = whole - share
    width = -8 * math.log(least / whole)
    seconds = days * 86400

    def amount_cell(factor: float) -> Column:
        return F.coalesce(F.floor(F.log(F.abs("amount").cast("double") * factor) / width), F.lit(0))

    def time_cell(later: int) -> Column:
        return F.floor((F.unix_seconds("timestamp") + later) / (4 * seconds))

    # Slightly more than the tolerance, so that rounding loses no pair.
    reach = least / whole * (1 - 1e-9)
    payments = first_records(parsed, [*_PAYER, "amount"]).dropna(subset=[*_PAYER, "amount"])
    cells = (
        payments.withColumns({"_sign": F.signum("amount").cast("int"), "_own": F.struct(amount_cell(1.0).alias("a"), time_cell(0).alias("t"))})
        .withColumn("_a", F.explode(F.array_distinct(F.array(amount_cell(reach), amount_cell(1 / reach)))))
        .withColumn("_t", F.explode(F.array_distinct(F.array(time_cell(0), time_cell(seconds)))))
        .withColumn("_judged", (F.col("_own.a") == F.col("_a")) & (F.col("_own.t") == F.col("_t")))
        .withColumn("micros", F.unix_micros("timestamp")).drop("_own", "timestamp")
    )
    cell = [*_PAYER, "_sign", "_a", "_t"]
    # Most cells hold a single payment and never reach Python.
    meeting = cells.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*cell))).where("_n > 1")

    def latest_similar(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["micros", *POSITION[1:]], ignore_index=True)
        cents = [abs(int(a.scaleb(2))) for a in rows["amount"]]
        amounts: list[int] = []
        last: dict[int, int] = {}
        found: list[tuple[int, int]] = []
        for row, (size, judged) in enumerate(zip(cents, rows["_judged"])):
            if judged:
                low, high = -(-size * least // whole), size * whole // least
                near = amounts[bisect_left(amounts, low) : bisect_right(amounts, high)]
                if near:
                    found.append((row, max(last[a] for a in near)))
            if size not in last:
                insort(amounts, size)
            last[size] = row
        later, earlier = (rows.iloc[[pair[k] for pair in found]].reset_index(drop=True) for k in (0, 1))
        out = later[["transaction_id", *_PAYER, "amount", "micros"]]
        return out.assign(**{f"earlier_{c}": earlier[c] for c in ("transaction_id", "amount", "micros")})

    pairs = meeting.groupBy(*cell).applyInPandas(latest_similar, _PAIR)
    # The latest similar payment is the nearest in time: if it is too far away, so are all others.
    near = pairs.where(F.col("micros") - F.col("earlier_micros") <= seconds * 1_000_000)
    return near.select(
        "transaction_id", *_PAYER, "amount", F.timestamp_micros("micros").alias("timestamp"),
        "earlier_transaction_id", "earlier_amount", F.timestamp_micros("earlier_micros").alias("earlier_timestamp"),
    )


def unusual_payments(parsed: DataFrame, factor: int = 10, least_payments: int = 20) -> DataFrame:
    """Payments above ``factor`` times the median of their account and currency.

    Input is ``parse_records`` output. Of each transaction only the newest accepted record counts; those
    without an account, currency or amount are left out. Accounts with fewer than ``least_payments``
    payments in a currency, or a median of zero or less, have no usual amount.

    The median is exact. It is read off the counts per distinct amount, so that an account's many
    payments are summed up before they meet.
    """
    group = ["account_number", "currency"]
    newest = F.max(F.struct(*POSITION, *group, "amount")).alias("_newest")
    payments = (
        accepted_messages(parsed).groupBy(F.lower("transaction_id").alias("transaction_id")).agg(newest)
        .select("transaction_id", "_newest.*").dropna(subset=[*group, "amount"])
    )
    upto = Window.partitionBy(*group).orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = payments.groupBy(*group, "amount").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumns({"_upto": F.sum("_n").over(upto), "payments": F.sum("_n").over(Window.partitionBy(*group))})
    # Ranks of the two middle payments; they are the same one if the number is odd.
    in_middle = [(F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank) for rank in (F.expr("(payments + 1) div 2"), F.expr("payments div 2 + 1"))]
    usual = (
        counts.where((F.col("payments") >= least_payments) & (in_middle[0] | in_middle[1]))
        .groupBy(*group, "payments").agg((F.min("amount") + F.max("amount")).alias("_twice")).where("_twice > 0")
    )
    above = payments.join(usual, group).where(F.col("amount") * 2 > F.col("_twice") * factor)
    return above.select("transaction_id", *group, "amount", "timestamp", "payments", (F.col("_twice").cast("double") / 2).alias("median_amount"))
