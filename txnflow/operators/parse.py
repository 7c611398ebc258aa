"""Parse topic records into messages, unnest and clean their items.

The payload is parsed once per record: ``from_json`` runs inside a generator so the
optimizer cannot copy it into each later predicate or projection. Parsing is
permissive: a malformed payload gives no message, a field of the wrong JSON type
gives null for that field only, unknown fields are ignored and names are
case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions import decode_utf8, money, strict_date_timestamp
from txnflow.schema import (
    CHECKSUM,
    FRAME,
    HEADER_FIELDS,
    ITEM_FIELDS,
    MALFORMED_COLUMN,
    MESSAGE_FIELDS,
    MONEY_FIELDS,
    SHIPPING_COLUMNS,
    SUMMARY_KEY,
    TOTAL,
    framed_schema,
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Columns of a record that travel with its parsed message.
RECORD_KEEP = ["partition", "offset", "timestamp"]


def _typed_items(items: Column) -> Column:
    def one(x: Column) -> Column:
        return F.when(
            x.isNotNull(),
            F.struct(
                x.getField("item_id").alias("item_id"),
                x.getField("product_name").alias("product_name"),
                x.getField("quantity").alias("quantity"),
                money(x.getField("unit_price")).alias("unit_price"),
            ),
        )

    return F.transform(items, one)


def _typed_shipping(s: Column) -> Column:
    return F.when(
        s.isNotNull(),
        F.struct(
            s.getField("address").alias("address"),
            s.getField("shipping_method").alias("shipping_method"),
            money(s.getField("shipping_cost")).alias("shipping_cost"),
            s.getField("estimated_delivery").alias("estimated_delivery"),
            s.getField("tracking_number").alias("tracking_number"),
        ),
    )


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record with its decoded payload, a JSON-object flag and parsed fields.

    ``is_object`` is true when the payload is one JSON object. Rows where it is
    false carry null fields. ``payload`` is the decoded text. Money fields are
    decimal(18,2); dates stay text. ``has_losses`` is true for an object in which some
    value became null because it had the wrong JSON type or was too large.
    """
    keep = list(RECORD_KEEP if keep is None else keep)
    # Decode once; the generator then parses the decoded text.
    decoded = records.select(*keep, decode_utf8("value").alias("payload"))
    # The payload becomes the first element of a list, and an object with its checksum the second.
    # If that is what is read back, the payload was one JSON value and nothing else: an unfinished
    # payload or more text behind the first value breaks or changes the list.
    check = F.xxhash64("payload")
    framed = F.concat(F.lit(f'{{"{FRAME}":['), "payload", F.lit(f',{{"{CHECKSUM}":'), check.cast("string"), F.lit("}]}"))
    parsed = decoded.select(
        *keep, "payload", F.inline(F.array(F.struct(F.from_json(framed, framed_schema(), JSON_OPTIONS).alias("_f"), check.alias("_check"))))
    )
    elements = F.col(f"_f.{FRAME}")
    complete = (F.size(elements) == 2) & (elements.getItem(1).getField(CHECKSUM) == F.col("_check")) & elements.getItem(0).isNotNull()
    parsed = parsed.select(
        *keep,
        "payload",
        elements.getItem(0).alias("_m"),
        F.col(f"_f.{MALFORMED_COLUMN}").isNotNull().alias("_flagged"),
        F.coalesce(complete, F.lit(False)).alias("is_object"),
    )
    m = F.col("_m")
    fields, overflows = [], F.lit(False)
    for name in MESSAGE_FIELDS:
        c = m.getField(name)
        if name in MONEY_FIELDS:
            overflows = overflows | (c.isNotNull() & money(c).isNull())
            c = money(c)
        elif name == "transaction_items":
            overflows = overflows | F.coalesce(F.exists(c, lambda x: x["unit_price"].isNotNull() & money(x["unit_price"]).isNull()), F.lit(False))
            c = _typed_items(c)
        elif name == "shipping_info":
            cost = c.getField("shipping_cost")
            overflows = overflows | (cost.isNotNull() & money(cost).isNull())
            c = _typed_shipping(c)
        fields.append(F.when(F.col("is_object"), c).alias(name))
    losses = F.col("is_object") & (F.col("_flagged") | overflows)
    return parsed.select(*keep, "payload", "is_object", losses.alias("has_losses"), *fields)


def parse_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record whose payload is one JSON object, its 15 fields as columns."""
    keep = list(RECORD_KEEP if keep is None else keep)
    return parse_records(records, keep).where("is_object").select(*keep, *MESSAGE_FIELDS)


def filter_valid(messages: DataFrame) -> DataFrame:
    """Messages that carry a transaction type; values are kept as sent."""
    return messages.where(F.col("transaction_type").isNotNull())


def has_items(messages: DataFrame) -> DataFrame:
    """Messages with at least one element in their item list."""
    return messages.where(F.size("transaction_items") > 0)


def valid_messages(messages: DataFrame) -> DataFrame:
    """The messages a summary counts: a transaction type and at least one item."""
    return has_items(filter_valid(messages))


def coerce_types(messages: DataFrame) -> DataFrame:
    """transaction_date text to the timestamp of its 00:00 UTC; invalid dates to null."""
    return messages.withColumn("transaction_date", strict_date_timestamp("transaction_date"))


def fill_defaults(messages: DataFrame) -> DataFrame:
    """A missing amount or balance after transaction becomes 0.00; nothing else changes."""
    return messages.withColumns(
        {
            "amount": F.coalesce("amount", F.lit(0).cast("decimal(18,2)")),
            "balance_after_transaction": F.coalesce(
                "balance_after_transaction", F.lit(0).cast("decimal(18,2)")
            ),
        }
    )


def explode_items(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item, with its 0-based position ``item_pos``.

    Messages whose list is null or empty give no rows; a null element gives one row
    of null item fields. Columns come as partition, offset, item_pos, the other
    columns named in ``keep``, then the four item fields.
    """
    keep = ["partition", "offset"] if keep is None else keep
    position = [c for c in ("partition", "offset") if c in keep]
    rest = [c for c in keep if c not in position]
    return messages.select(
        *keep,
        F.posexplode("transaction_items").alias("item_pos", "_item"),
    ).select(
        *position,
        F.col("item_pos").cast("int").alias("item_pos"),
        *rest,
        *[F.col("_item").getField(n).alias(n) for n in ("item_id", "product_name", "quantity", "unit_price")],
    )


def flatten_transactions(messages: DataFrame) -> DataFrame:
    """Item rows with their message header and shipping block as 22 plain columns."""
    header = [c for c in HEADER_FIELDS]
    shipping = F.col("shipping_info")
    flat = messages.select(
        "partition",
        "offset",
        *header,
        shipping.getField("address").alias("shipping_address"),
        shipping.getField("shipping_method").alias("shipping_method"),
        shipping.getField("shipping_cost").alias("shipping_cost"),
        shipping.getField("estimated_delivery").alias("estimated_delivery"),
        shipping.getField("tracking_number").alias("tracking_number"),
        "customer_feedback",
        "discount_applied",
        "transaction_items",
    )
    after = [*SHIPPING_COLUMNS, "customer_feedback", "discount_applied"]
    items = explode_items(flat, ["partition", "offset", *header, *after])
    return items.select("partition", "offset", "item_pos", *header, *ITEM_FIELDS, *after)


def line_totals(items: DataFrame) -> DataFrame:
    """Line total unit_price x quantity, exact in decimal; null when either is null."""
    return items.withColumn(
        "total_item_price", (F.col("unit_price") * F.col("quantity")).cast(TOTAL)
    )


def summary_header(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 18 header columns of each message, cleaned: date as UTC midnight, money defaults.

    ``transaction_items`` and the columns in ``keep`` are carried along.
    """
    keep = [] if keep is None else keep
    cleaned = fill_defaults(coerce_types(messages))
    s = F.col("shipping_info")
    return cleaned.select(
        *keep,
        *HEADER_FIELDS,
        s.getField("address").alias("shipping_address"),
        s.getField("shipping_method").alias("shipping_method"),
        s.getField("shipping_cost").alias("shipping_cost"),
        s.getField("estimated_delivery").alias("estimated_delivery"),
        s.getField("tracking_number").alias("tracking_number"),
        "customer_feedback",
        "discount_applied",
        "transaction_items",
    )


__all__ = [
    "SUMMARY_KEY",
    "coerce_types",
    "explode_items",
    "fill_defaults",
    "filter_valid",
    "flatten_transactions",
    "has_items",
    "line_totals",
    "parse_messages",
    "parse_records",
    "summary_header",
    "valid_messages",
]
