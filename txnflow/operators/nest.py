"""Build transaction messages from flat pending headers and line items, and encode
them as topic records.

Items are grouped per transaction before the join, so the join carries one row per
transaction on each side; a transaction's item list is bounded by its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.schema import MONEY


def _date_text(c: str):
    return F.date_format(F.col(c), "yyyy-MM-dd")


def nest_transactions(headers: DataFrame, items: DataFrame, keep_account_number: bool = False) -> DataFrame:
    """One message per header, its items ordered by (line_no, item_id).

    Items join headers on transaction id ignoring letter case; repeated item rows
    (whole copies) count once and items matching no header are dropped. A header without items
    gets an empty list. The shipping block is null when all five of its fields are.
    With ``keep_account_number``, the numeric account number is kept as
    ``_account_number`` for encoding it as a JSON number.
    """
    per_txn = (
        items.distinct()
        .groupBy(F.lower("transaction_id").alias("_tid"))
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "line_no",
                        "item_id",
                        "product_name",
                        "quantity",
                        F.col("unit_price").cast(MONEY).alias("unit_price"),
                    )
                )
            ).alias("_items")
        )
    )
    joined = headers.join(per_txn, F.lower(headers["transaction_id"]) == per_txn["_tid"], "left")
    item_list = F.coalesce(
        F.transform(
            "_items",
            lambda x: F.struct(
                x.getField("item_id").alias("item_id"),
                x.getField("product_name").alias("product_name"),
                x.getField("quantity").alias("quantity"),
                x.getField("unit_price").alias("unit_price"),
            ),
        ),
        F.array().cast("array<struct<item_id:string,product_name:string,quantity:int,unit_price:decimal(18,2)>>"),
    )
    ship_cols = ["shipping_address", "shipping_method", "shipping_cost", "estimated_delivery", "tracking_number"]
    shipping = F.when(
        F.greatest(*[F.col(c).isNotNull() for c in ship_cols]),
        F.struct(
            F.col("shipping_address").alias("address"),
            F.col("shipping_method").alias("shipping_method"),
            F.col("shipping_cost").cast(MONEY).alias("shipping_cost"),
            _date_text("estimated_delivery").alias("estimated_delivery"),
            F.col("tracking_number").alias("tracking_number"),
        ),
    )
    extra = [F.col("account_number").alias("_account_number"), "created_at"] if keep_account_number else []
    return joined.select(
        "transaction_id",
        F.col("account_number").cast("string").alias("account_number"),
        "account_holder",
        "transaction_type",
        F.col("amount").cast(MONEY).alias("amount"),
        "currency",
        _date_text("transaction_date").alias("transaction_date"),
        "merchant_name",
        "merchant_category",
        "location",
        F.col("balance_after_transaction").cast(MONEY).alias("balance_after_transaction"),
        item_list.alias("transaction_items"),
        shipping.alias("shipping_info"),
        "customer_feedback",
        "discount_applied",
        *extra,
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Topic records for nested messages: key, UTF-8 JSON value and create time.

    Expects ``nest_transactions(..., keep_account_number=True)`` output. The account
    number is written as a JSON number and is the record key as decimal text. Money
    keeps two decimals; null fields are left out.
    """
    body = [
        F.col("_account_number").alias("account_number") if c == "account_number" else F.col(c)
        for c in (
            "transaction_id",
            "account_number",
            "account_holder",
            "transaction_type",
            "amount",
            "currency",
            "transaction_date",
            "merchant_name",
            "merchant_category",
            "location",
            "balance_after_transaction",
            "transaction_items",
            "shipping_info",
            "customer_feedback",
            "discount_applied",
        )
    ]
    return messages.select(
        "transaction_id",
        F.col("_account_number").cast("string").alias("key"),
        F.to_json(F.struct(*body)).alias("value"),
        F.col("created_at").alias("timestamp"),
    )
