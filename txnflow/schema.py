"""Schemas and column lists for transaction messages, summaries and the serving table.

A transaction message is one JSON document with 15 top-level fields. Its line items
are a list of 4-field records and its shipping block a 5-field record. Every field
is optional. Money is carried as ``decimal(18,2)`` from the moment it is parsed, so
sums are exact; the serving table stores it as ``double``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

# Top-level scalar fields that come before the item list, in message order.
HEADER_FIELDS = [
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
]

ITEM_FIELDS = ["item_id", "product_name", "quantity", "unit_price"]

SHIPPING_FIELDS = [
    "address",
    "shipping_method",
    "shipping_cost",
    "estimated_delivery",
    "tracking_number",
]

# The 15 top-level names of the fixed message schema, in message order.
MESSAGE_FIELDS = HEADER_FIELDS + [
    "transaction_items",
    "shipping_info",
    "customer_feedback",
    "discount_applied",
]

# Flat shipping columns; the shipping address is renamed on flattening.
SHIPPING_COLUMNS = ["shipping_address"] + SHIPPING_FIELDS[1:]

# The 18 non-item columns that identify one transaction summary row.
SUMMARY_KEY = HEADER_FIELDS + SHIPPING_COLUMNS + ["customer_feedback", "discount_applied"]

MEASURES = ["products_list", "total_price_spent", "total_quantity_bought"]

SUMMARY_COLUMNS = SUMMARY_KEY + MEASURES

# Key of the dedup step that keeps one summary row per transaction occurrence.
DEDUP_KEY = ["merchant_name", "transaction_date", "amount", "transaction_id"]

# Money fields, which parse strictly: only a JSON number is accepted.
MONEY_FIELDS = ["amount", "balance_after_transaction"]

ITEM_TYPE = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]
)

SHIPPING_TYPE = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("shipping_method", T.StringType()),
        T.StructField("shipping_cost", MONEY),
        T.StructField("estimated_delivery", T.StringType()),
        T.StructField("tracking_number", T.StringType()),
    ]
)

MESSAGE_TYPE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("account_holder", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("balance_after_transaction", MONEY),
        T.StructField("transaction_items", T.ArrayType(ITEM_TYPE)),
        T.StructField("shipping_info", SHIPPING_TYPE),
        T.StructField("customer_feedback", T.BooleanType()),
        T.StructField("discount_applied", T.BooleanType()),
    ]
)

# Name of the column that receives the text of a payload the JSON reader rejects.
MALFORMED_COLUMN = "_malformed"

# Names in the frame around a payload (see ``framed_schema``); payloads don't use them.
FRAME, CHECKSUM = "_txnflow_frame", "_txnflow_checksum"


def wire_schema() -> T.StructType:
    """Schema applied to the JSON text.

    Money is read as ``double`` here because Spark's decimal reader also accepts
    quoted numbers, while a quoted amount must parse to null. The double is then
    converted to ``decimal(18,2)`` through its shortest decimal text, which rounds
    half up exactly as a decimal read would.
    """
    money = T.DoubleType()
    item = T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("unit_price", money),
        ]
    )
    shipping = T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("shipping_method", T.StringType()),
            T.StructField("shipping_cost", money),
            T.StructField("estimated_delivery", T.StringType()),
            T.StructField("tracking_number", T.StringType()),
        ]
    )
    fields = []
    for f in MESSAGE_TYPE.fields:
        if f.name == "transaction_items":
            fields.append(T.StructField(f.name, T.ArrayType(item)))
        elif f.name == "shipping_info":
            fields.append(T.StructField(f.name, shipping))
        elif f.dataType == MONEY:
            fields.append(T.StructField(f.name, money))
        else:
            fields.append(T.StructField(f.name, f.dataType))
    return T.StructType(fields)


def framed_schema() -> T.StructType:
    """Schema of a list with a payload and an object that holds its checksum."""
    element = T.StructType([*wire_schema().fields, T.StructField(CHECKSUM, T.LongType())])
    return T.StructType([T.StructField(FRAME, T.ArrayType(element)), T.StructField(MALFORMED_COLUMN, T.StringType())])


def raw_schema() -> T.StructType:
    """Every top-level field as its raw JSON text; used to find values lost in parsing."""
    return T.StructType([T.StructField(n, T.StringType()) for n in MESSAGE_FIELDS])


# Records of a message topic, as a topic reader returns them.
TOPIC_RECORD_TYPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SUMMARY_TYPE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("account_holder", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("balance_after_transaction", MONEY),
        T.StructField("shipping_address", T.StringType()),
        T.StructField("shipping_method", T.StringType()),
        T.StructField("shipping_cost", MONEY),
        T.StructField("estimated_delivery", T.StringType()),
        T.StructField("tracking_number", T.StringType()),
        T.StructField("customer_feedback", T.BooleanType()),
        T.StructField("discount_applied", T.BooleanType()),
        T.StructField("products_list", T.StringType()),
        T.StructField("total_price_spent", TOTAL),
        T.StructField("total_quantity_bought", T.LongType()),
    ]
)

# The keyed serving table; transaction_id (lower-case UUID text) is its key.
SERVING_TYPE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("account_holder", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("balance_after_transaction", T.DoubleType()),
        T.StructField("shipping_address", T.StringType()),
        T.StructField("shipping_method", T.StringType()),
        T.StructField("shipping_cost", T.DoubleType()),
        T.StructField("estimated_delivery", T.DateType()),
        T.StructField("tracking_number", T.StringType()),
        T.StructField("customer_feedback", T.BooleanType()),
        T.StructField("discount_applied", T.BooleanType()),
        T.StructField("products_list", T.StringType()),
        T.StructField("total_price_spent", T.DoubleType()),
        T.StructField("total_quantity_bought", T.IntegerType()),
    ]
)

SERVING_COLUMNS = [f.name for f in SERVING_TYPE.fields]
