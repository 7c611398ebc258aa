"""Replayed streams give one result, however the topic is cut into files and batches."""

import os
from collections import Counter

from tests.helpers import msg, records
from tests.test_streaming import same
from txnflow import operators as op
from txnflow.plans import batch, streams


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_watermark_results_repeat(spark, small):
    for job in (streams.stream_late_data, streams.stream_daily_account_stats):
        first = rows(job(spark, small, period_days=30))
        assert first and first == rows(job(spark, small, period_days=30))


def test_account_products(spark):
    def item(name, quantity, price):
        return {"item_id": "x", "product_name": name, "quantity": quantity, "unit_price": price}

    sent = [
        msg(account_number=1, transaction_items=[item("a,b", 2, 1.5), item("", 1, 2), None, item("a,b", None, 9)]),
        msg(account_number=1, transaction_items=[item("a,b", 1, 1.5)]),
        msg(account_number=1, transaction_type=None),
        msg(account_number=2, transaction_items=[]),
    ]
    found = op.account_products(op.parse_messages(records(spark, sent).union(records(spark, sent))), record_copies=True)
    got = {(r.account_number, r.product_name): (r["items"], r.total_price_spent, r.total_quantity_bought) for r in found.collect()}
    assert got == {("1", "a,b"): (3, 4.5, 3), ("1", ""): (1, 2, 1), ("1", None): (1, None, None)}


def test_account_products_stream_and_totals(spark, small):
    products = batch.account_products(spark, small)
    assert same(products, streams.stream_account_products(spark, small, records_per_batch=150))
    totals = products.groupBy("account_number").agg({"total_price_spent": "sum", "total_quantity_bought": "sum"})
    whole = batch.account_summary(spark, small).select("account_number", "total_price_spent", "total_quantity_bought")
    assert rows(totals.select("account_number", "sum(total_price_spent)", "sum(total_quantity_bought)")) == rows(whole)
