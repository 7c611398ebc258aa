"""What a serving table forgets: earlier versions of a transaction, and the chain of balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.ordered import with_previous
from txnflow.operators.parse import summary_header
from txnflow.operators.reports import accepted_messages
from txnflow.operators.summary import with_message_measures
from txnflow.schema import MEASURES, MESSAGE_FIELDS, SUMMARY_KEY

POSITION = ["timestamp", "partition", "offset"]


def transaction_history(parsed: DataFrame) -> DataFrame:
    """Every version of each transaction, with the time it was valid.

    Input is ``parse_records`` output; rejected records take no part, and repeated rows of a
    record count once. Per id (lower-case), a version begins with the first record and with each
    one whose message differs from the one before it by (timestamp, partition, offset). So an
    unchanged redelivery extends a version, and a return to earlier content begins one.
    ``valid_to`` is null for the last version. The other columns summarise the version's first message.

    All steps share one shuffle and one sort by id. The records of one id pass through one task as
    sorted rows, which spill to disk if there are very many.
    """
    same_id = F.lower("transaction_id").alias("transaction_id")
    content = F.sha2(F.to_json(F.struct(same_id, *MESSAGE_FIELDS[1:])), 256)
    messages = accepted_messages(parsed).withColumn("_content", content).withColumn("transaction_id", same_id)
    rows = with_message_measures(summary_header(messages, [*POSITION, "_content"]))
    by_id = Window.partitionBy("transaction_id")
    in_order = by_id.orderBy(*POSITION)

    rows = rows.withColumn("_before", F.lag(F.struct("partition", "offset", "_content")).over(in_order))
    copy = (F.col("_before.partition") == F.col("partition")) & (F.col("_before.offset") == F.col("offset"))
    rows = rows.where(~F.coalesce(copy, F.lit(False)))
    rows = rows.withColumns({"_number": F.row_number().over(in_order), "_total": F.count(F.lit(1)).over(by_id)})
    starts = rows.where(F.col("_before").isNull() | (F.col("_before._content") != F.col("_content")))
    starts = starts.withColumns({"version": F.row_number().over(in_order), "_next": F.lead(F.struct("timestamp", "_number")).over(in_order)})
    return starts.select(
        "transaction_id",
        F.col("version").cast("bigint").alias("version"),
        F.col("timestamp").alias("valid_from"),
        F.col("_next.timestamp").alias("valid_to"),
        (F.coalesce("_next._number", F.col("_total") + 1) - F.col("_number")).cast("bigint").alias("records"),
        *SUMMARY_KEY[1:],
        F.coalesce("products_list", F.lit("")).alias("products_list"),
        *MEASURES[1:],
    )


def first_records(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Per id (lower-case), position and ``columns`` of the first accepted record; later versions and copies are left out."""
    rows = accepted_messages(parsed).withColumn("transaction_id", F.lower("transaction_id"))
    first = F.min(F.struct(*POSITION, *columns)).alias("_first")
    return rows.groupBy("transaction_id").agg(first).select("transaction_id", "_first.*")


def balance_breaks(parsed: DataFrame) -> DataFrame:
    """Records whose balance does not follow from the account's previous balance and the amount.

    Input is ``parse_records`` output. Of each transaction only the first accepted record counts.
    Those without an account, amount or balance are left out; the others form one chain per
    account, by (timestamp, partition, offset). A deposit adds its amount, a withdrawal takes it
    off, and any other type may do either. The first record of an account has nothing to follow.
    """
    needed = ["account_number", "amount", "balance_after_transaction"]
    chain = first_records(parsed, ["account_number", "transaction_type", "amount", "balance_after_transaction"]).dropna(subset=needed)
    chain = with_previous(chain, "account_number", POSITION, ["transaction_id", "balance_after_transaction"])
    change = F.col("balance_after_transaction") - F.col("_previous.balance_after_transaction")
    kind = F.lower(F.trim("transaction_type"))
    follows = F.when(kind == "deposit", change == F.col("amount")).when(kind == "withdrawal", change == -F.col("amount"))
    follows = follows.otherwise(F.abs(change) == F.abs("amount"))
    return chain.where(F.col("_previous").isNotNull() & ~follows).select(
        "transaction_id", "account_number", "partition", "offset", "timestamp", "transaction_type", "amount", "balance_after_transaction",
        F.col("_previous.transaction_id").alias("previous_transaction_id"),
        F.col("_previous.balance_after_transaction").alias("previous_balance"),
    )
