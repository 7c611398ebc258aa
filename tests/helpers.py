"""Small helpers to build topic records in tests."""

from __future__ import annotations

import copy
import datetime
import json

from txnflow.schema import TOPIC_RECORD_TYPE

T0 = datetime.datetime(2024, 3, 2, 12, 0, tzinfo=datetime.timezone.utc)


def base_message() -> dict:
    """A well-formed message; every value in it is made up for the tests."""
    return {
        "transaction_id": "abcdef01-0000-4000-8000-00000000000a",
        "account_number": 42,
        "account_holder": "Holder One",
        "transaction_type": "deposit",
        "amount": 100.50,
        "currency": "USD",
        "transaction_date": "2024-03-01",
        "merchant_name": "Shop",
        "merchant_category": "Retail",
        "location": "Town",
        "balance_after_transaction": 2000.25,
        "transaction_items": [
            {"item_id": "a", "product_name": "pen", "quantity": 2, "unit_price": 1.50},
            {"item_id": "b", "product_name": "ink", "quantity": 1, "unit_price": 10.25},
        ],
        "shipping_info": {
            "address": "1 Main St\nTown",
            "shipping_method": "Express",
            "shipping_cost": 5.00,
            "estimated_delivery": "2024-03-08",
            "tracking_number": "11111111-0000-4000-8000-000000000001",
        },
        "customer_feedback": True,
        "discount_applied": False,
    }


def msg(**changes) -> dict:
    m = copy.deepcopy(base_message())
    for k, v in changes.items():
        if v is DROP:
            m.pop(k, None)
        else:
            m[k] = v
    return m


DROP = object()


def payload(m) -> bytes | None:
    if m is None:
        return None
    if isinstance(m, (bytes, bytearray)):
        return bytes(m)
    if isinstance(m, str):
        return m.encode("utf-8")
    return json.dumps(m).encode("utf-8")


def records(spark, payloads, partition=0, start=0, times=None):
    """A topic-record DataFrame with one record per payload, at consecutive offsets."""
    rows = []
    for i, p in enumerate(payloads):
        ts = times[i] if times else T0 + datetime.timedelta(seconds=i)
        rows.append((None, payload(p), "test-topic", partition, start + i, ts, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_TYPE)
