"""Plain-Python versions of message parsing and the summaries, for tests.

They follow the rules stated in the operators' docstrings, one record at a time
with Python's json module, and share no code with the Spark implementation.
"""

from __future__ import annotations

import datetime
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

CENT = Decimal("0.01")
TEXT_FIELDS = [
    "transaction_id",
    "account_number",
    "account_holder",
    "transaction_type",
    "currency",
    "transaction_date",
    "merchant_name",
    "merchant_category",
    "location",
]


def text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v)


def money(v):
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return None
    return Decimal(v).quantize(CENT, ROUND_HALF_UP)


def integer(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def boolean(v):
    return v if isinstance(v, bool) else None


def parse(payload: bytes | None):
    """The parsed message as a dict, or None when the payload is not one JSON object."""
    if payload is None:
        return None
    try:
        o = json.loads(payload.decode("utf-8", "replace"), parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    m = {k: text(o.get(k)) for k in TEXT_FIELDS}
    m["amount"] = money(o.get("amount"))
    m["balance_after_transaction"] = money(o.get("balance_after_transaction"))
    items = o.get("transaction_items")
    if isinstance(items, list):
        out = []
        for e in items:
            if e is None:
                out.append(None)
            elif isinstance(e, dict):
                out.append(
                    {
                        "item_id": text(e.get("item_id")),
                        "product_name": text(e.get("product_name")),
                        "quantity": integer(e.get("quantity")),
                        "unit_price": money(e.get("unit_price")),
                    }
                )
            else:
                out = None
                break
        m["transaction_items"] = out
    else:
        m["transaction_items"] = None
    s = o.get("shipping_info")
    m["shipping_info"] = (
        {
            "address": text(s.get("address")),
            "shipping_method": text(s.get("shipping_method")),
            "shipping_cost": money(s.get("shipping_cost")),
            "estimated_delivery": text(s.get("estimated_delivery")),
            "tracking_number": text(s.get("tracking_number")),
        }
        if isinstance(s, dict)
        else None
    )
    m["customer_feedback"] = boolean(o.get("customer_feedback"))
    m["discount_applied"] = boolean(o.get("discount_applied"))
    return m


def date_ts(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return datetime.datetime.strptime(s, "%Y-%m-%d").replace(tzinfo=datetime.timezone.utc)
    except ValueError:
        return None


def header(m):
    s = m["shipping_info"] or {}
    zero = Decimal("0.00")
    return (
        m["transaction_id"],
        m["account_number"],
        m["account_holder"],
        m["transaction_type"],
        m["amount"] if m["amount"] is not None else zero,
        m["currency"],
        date_ts(m["transaction_date"]),
        m["merchant_name"],
        m["merchant_category"],
        m["location"],
        m["balance_after_transaction"] if m["balance_after_transaction"] is not None else zero,
        s.get("address"),
        s.get("shipping_method"),
        s.get("shipping_cost"),
        s.get("estimated_delivery"),
        s.get("tracking_number"),
        m["customer_feedback"],
        m["discount_applied"],
    )


def valid(m):
    return m is not None and m["transaction_type"] is not None and bool(m["transaction_items"])


def distinct_records(rows):
    """rows: dicts with partition, offset, value; one per (partition, offset)."""
    out = {}
    for r in rows:
        out[(r["partition"], r["offset"])] = r
    return out


def summaries(records, key):
    """Group valid messages by ``key(message)``: (names multiset, total, quantity)."""
    groups = defaultdict(lambda: [[], None, None])
    for r in records.values():
        m = parse(r["value"])
        if not valid(m):
            continue
        g = groups[key(m)]
        for it in m["transaction_items"]:
            it = it or {}
            if it.get("product_name") is not None:
                g[0].append(it["product_name"])
            if it.get("unit_price") is not None and it.get("quantity") is not None:
                g[1] = (g[1] or 0) + it["unit_price"] * it["quantity"]
            if it.get("quantity") is not None:
                g[2] = (g[2] or 0) + it["quantity"]
    return {k: (pieces(",".join(v[0])), v[1], v[2]) for k, v in groups.items()}


def pieces(products_list):
    """A products list as a sorted tuple of its comma-separated pieces."""
    return tuple(sorted(products_list.split(","))) if products_list else ()
