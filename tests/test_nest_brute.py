"""Nested messages against a plain-Python nesting of the pending tables."""

import os

import pyarrow.parquet as pq
import pytest

from txnflow.plans import batch


def expected_nesting(d):
    headers = pq.read_table(os.path.join(d, "pending_txns.parquet")).to_pylist()
    items = pq.read_table(os.path.join(d, "pending_items.parquet")).to_pylist()
    unique = {}
    for it in items:
        unique[it["item_id"]] = it
    by_txn = {}
    for it in unique.values():
        by_txn.setdefault(it["transaction_id"].lower(), []).append(it)
    out = {}
    for h in headers:
        its = sorted(by_txn.get(h["transaction_id"].lower(), []), key=lambda x: (x["line_no"], x["item_id"]))
        ship = [h["shipping_address"], h["shipping_method"], h["shipping_cost"], h["estimated_delivery"], h["tracking_number"]]
        out[h["transaction_id"]] = (
            None if h["account_number"] is None else str(h["account_number"]),
            h["amount"],
            None if h["transaction_date"] is None else h["transaction_date"].isoformat(),
            [(i["item_id"], i["product_name"], i["quantity"], i["unit_price"]) for i in its],
            None
            if all(v is None for v in ship)
            else (ship[0], ship[1], ship[2], None if ship[3] is None else ship[3].isoformat(), ship[4]),
        )
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_nest_matches_plain_python(spark, data_dir, tables):
    d = os.path.join(data_dir, tables)
    got = {
        r.transaction_id: (
            r.account_number,
            r.amount,
            r.transaction_date,
            [tuple(i) for i in r.transaction_items],
            None if r.shipping_info is None else tuple(r.shipping_info),
        )
        for r in batch.nest_transactions(spark, d).collect()
    }
    assert got == expected_nesting(d)
