"""Column expressions shared by the operators. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from txnflow.functions.columns import (
    decode_utf8,
    is_uuid,
    money,
    strict_date,
    strict_date_timestamp,
    utc_date,
)
from txnflow.functions.items import (
    item_quantity_total,
    item_price_total,
    product_names,
)

__all__ = [
    "decode_utf8",
    "is_uuid",
    "money",
    "strict_date",
    "strict_date_timestamp",
    "utc_date",
    "item_quantity_total",
    "item_price_total",
    "product_names",
]
