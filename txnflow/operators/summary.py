"""Per-message, per-transaction and per-account summaries of bought items.

Each message is first reduced on its own: the product names joined, the spend and
the quantity summed over its item list, inside the row. A summary of many messages
is then one grouped aggregation of those per-message rows, so the map side
pre-aggregates and only one shuffle is needed; there is no explode-then-regroup.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions import item_price_total, item_quantity_total, product_names
from txnflow.operators.dedup import keep_one_per_key
from txnflow.operators.parse import summary_header, valid_messages
from txnflow.schema import MEASURES, MESSAGE_FIELDS, SUMMARY_KEY, TOTAL

# Column holding the position of a group's newest record, which orders versions
# of a transaction: record time, then partition and offset to break ties.
LATEST = "_latest"


def record_order() -> Column:
    """The record's (timestamp, partition, offset) as one sortable decimal(38,0).

    Microseconds since the epoch fill the high digits, then six digits of
    partition and sixteen of offset, so comparing the numbers compares the triples.
    A fixed-width number keeps ``max`` in hash aggregation and in streaming state,
    where a struct would force sort-based aggregation.
    """
    micros = F.unix_micros("timestamp").cast("decimal(38,0)")
    return (
        micros * F.lit(Decimal(10**22)).cast("decimal(38,0)")
        + F.col("partition").cast("decimal(38,0)") * F.lit(Decimal(10**16)).cast("decimal(38,0)")
        + F.col("offset").cast("decimal(38,0)")
    ).cast("decimal(38,0)")


def with_message_measures(headers: DataFrame) -> DataFrame:
    """Replace the item list by the message's three measures."""
    items = F.col("transaction_items")
    return headers.withColumns(
        {
            "products_list": product_names(items),
            "total_price_spent": item_price_total(items),
            "total_quantity_bought": item_quantity_total(items),
        }
    ).drop("transaction_items")


def _message_rows(messages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per valid message; products_list is null if no item has a name."""
    return with_message_measures(summary_header(valid_messages(messages), keep))


def message_summary(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per valid message: its 18 cleaned header columns and its own measures.

    Needs no shuffle and no state; summing these rows by header gives the
    transaction summary. products_list is empty if no item has a name.
    """
    rows = _message_rows(messages, ["partition", "offset"] if keep is None else keep)
    return rows.withColumn("products_list", F.coalesce("products_list", F.lit("")))


def merged_measures(ordered: bool = True) -> list[Column]:
    """Aggregations that merge per-message measures into one group's measures.

    Messages without a name are skipped; an empty name is a name. With ``ordered`` the pieces are sorted, so the text does not depend on
    arrival order; that suits small groups (one transaction). For groups that can be
    huge (a settlement account) the sort is skipped: the names are the same as a
    multiset and no single task has to sort the account's whole list.
    """
    names = F.collect_list("products_list")
    if ordered:
        names = F.array_sort(names)
    return [
        F.coalesce(F.array_join(names, ","), F.lit("")).alias("products_list"),
        F.sum("total_price_spent").cast(TOTAL).alias("total_price_spent"),
        F.sum("total_quantity_bought").cast("bigint").alias("total_quantity_bought"),
    ]


def summarize(per_message: DataFrame, keys: list[str], latest: bool = False, ordered: bool = True) -> DataFrame:
    """Group per-message summaries by ``keys`` and merge their measures.

    With ``latest``, each group also carries the position of its newest record,
    which decides between competing versions of one transaction downstream.
    """
    aggs = merged_measures(ordered)
    if latest:
        aggs.append(F.max(LATEST).alias(LATEST))
    return per_message.groupBy(*keys).agg(*aggs)


def record_summaries(messages: DataFrame, keep: list[str], record_copies: bool) -> DataFrame:
    """Per-message summaries, with repeated rows of one record dropped when ``record_copies``.

    A topic archive may hold a record (partition, offset) more than once, always as
    a whole copy. Dropping copies after each message is reduced to its header and
    three measures shuffles those small rows instead of the raw payloads; the
    distinct hashes whole rows, so copies of a hot message still spread by offset.
    """
    position = ["partition", "offset"]
    rows = _message_rows(messages, list(dict.fromkeys(keep + (position if record_copies else []))))
    if record_copies:
        rows = rows.distinct()
        rows = rows.drop(*[c for c in position if c not in keep])
    return rows


def transaction_summary(messages: DataFrame, latest: bool = False, record_copies: bool = False) -> DataFrame:
    """One row per distinct transaction header over all valid messages.

    Nulls group together and text compares exactly. A message delivered twice
    counts twice; one id with two different headers gives two rows. Set
    ``record_copies`` when ``messages`` may repeat a record (an archive mirror).
    """
    keep = ["timestamp", "partition", "offset"] if latest else []
    per_message = record_summaries(messages, keep, record_copies)
    if latest:
        per_message = per_message.withColumn(LATEST, record_order())
    out = summarize(per_message, SUMMARY_KEY, latest)
    return out.select(*SUMMARY_KEY, *MEASURES, *([LATEST] if latest else []))


def account_summary(messages: DataFrame, record_copies: bool = False) -> DataFrame:
    """Per account number (text as sent): products, spend and quantity over its valid messages."""
    per_message = record_summaries(messages, [], record_copies)
    return summarize(per_message, ["account_number"], ordered=False).select("account_number", *MEASURES)


def account_products(messages: DataFrame, record_copies: bool = False) -> DataFrame:
    """Per account and product name: items bought, money spent and quantity.

    Covers all items of valid messages. Null is a group of its own in either column, and a
    null list element counts as an item without a name. A settlement account gets a row per
    product, so no value grows with its number of messages. Set ``record_copies`` when
    ``messages`` may repeat a record (an archive mirror).
    """
    bought = F.transform(
        "transaction_items",
        lambda item: F.struct(
            item.getField("product_name").alias("product_name"),
            item.getField("quantity").alias("quantity"),
            (item.getField("unit_price") * item.getField("quantity")).cast(TOTAL).alias("spent"),
        ),
    )
    rows = valid_messages(messages).select("partition", "offset", "account_number", bought.alias("bought"))
    if record_copies:
        rows = rows.distinct()
    return (
        rows.select("account_number", F.explode("bought").alias("item"))
        .groupBy("account_number", F.col("item.product_name").alias("product_name"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("item.spent").cast(TOTAL).alias("total_price_spent"),
            F.sum("item.quantity").cast("bigint").alias("total_quantity_bought"),
        )
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One record per distinct parsed message: equal in all 15 fields, items in order.

    Redelivered copies of a message collapse to one; a re-send that differs in any
    field (a new amount, an upper-cased id) stays separate. Record columns of the
    survivor are those of its earliest copy.
    """
    return keep_one_per_key(messages, MESSAGE_FIELDS)


def transaction_summary_dedup(messages: DataFrame) -> DataFrame:
    """Transaction summary with redelivered copies of a message counted once."""
    return transaction_summary(distinct_messages(messages))


def account_summary_dedup(messages: DataFrame) -> DataFrame:
    """Account summary with redelivered copies of a message counted once."""
    return account_summary(distinct_messages(messages))
