import datetime
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import msg, records
from txnflow import operators as op
from txnflow.plans import batch
from txnflow.schema import SUMMARY_KEY


def summary_of(spark, payloads, fn=op.transaction_summary):
    return fn(op.parse_messages(records(spark, payloads))).collect()


def measures(r):
    return (brute.pieces(r.products_list), r.total_price_spent, r.total_quantity_bought)


E1 = (("ink", "pen"), Decimal("13.25"), 3)


def test_e1_base(spark):
    [r] = summary_of(spark, [msg()])
    assert measures(r) == E1
    assert r.account_number == "42"


@pytest.mark.parametrize("items", [[], None])
def test_e2_no_items_no_row(spark, items):
    assert summary_of(spark, [msg(transaction_items=items)]) == []


def test_e3_no_type_no_row(spark):
    assert summary_of(spark, [msg(transaction_type=None)]) == []


def test_e5_null_id_kept(spark):
    [r] = summary_of(spark, [msg(transaction_id=None)])
    assert r.transaction_id is None and measures(r) == E1


def test_e6_bad_date_kept_null(spark):
    [r] = summary_of(spark, [msg(transaction_date="2024-02-30")])
    assert r.transaction_date is None and measures(r) == E1


def test_e7_null_shipping(spark):
    [r] = summary_of(spark, [msg(shipping_info=None)])
    assert (r.shipping_address, r.shipping_method, r.shipping_cost, r.estimated_delivery, r.tracking_number) == (
        None,
    ) * 5
    assert measures(r) == E1


def test_e8_quoted_quantity(spark):
    m = msg()
    m["transaction_items"][0]["quantity"] = "2"
    [r] = summary_of(spark, [m])
    assert measures(r) == (("ink", "pen"), Decimal("10.25"), 1)


def test_e10_money_defaults(spark):
    m = msg(amount=None, balance_after_transaction=None)
    m["shipping_info"]["shipping_cost"] = None
    [r] = summary_of(spark, [m])
    assert (r.amount, r.balance_after_transaction, r.shipping_cost) == (Decimal("0.00"), Decimal("0.00"), None)


def test_e10_null_and_zero_amount_are_one_group(spark):
    rows = summary_of(spark, [msg(amount=None), msg(amount=0)])
    assert len(rows) == 1
    assert rows[0].total_quantity_bought == 6


def test_e11_null_quantity(spark):
    m = msg()
    m["transaction_items"][1]["quantity"] = None
    [r] = summary_of(spark, [m])
    assert measures(r) == (("ink", "pen"), Decimal("3.00"), 2)


def test_e12_null_name(spark):
    m = msg()
    m["transaction_items"][0]["product_name"] = None
    [r] = summary_of(spark, [m])
    assert measures(r) == (("ink",), Decimal("13.25"), 3)


def test_e13_all_null_items(spark):
    [r] = summary_of(spark, [msg(transaction_items=[None])])
    assert (r.products_list, r.total_price_spent, r.total_quantity_bought) == ("", None, None)


def test_e14_sent_twice_counts_twice_unless_deduped(spark):
    [r] = summary_of(spark, [msg(), msg()])
    assert measures(r) == (("ink", "ink", "pen", "pen"), Decimal("26.50"), 6)
    [d] = summary_of(spark, [msg(), msg()], op.transaction_summary_dedup)
    assert measures(d) == E1


def test_e15_new_amount_gives_two_rows(spark):
    rows = summary_of(spark, [msg(), msg(amount=7.00)])
    assert len(rows) == 2 and all(measures(r) == E1 for r in rows)
    # A re-send differing in one field is a different message for dedup as well.
    assert len(summary_of(spark, [msg(), msg(amount=7.00)], op.transaction_summary_dedup)) == 2


def test_message_summary_sums_to_transaction_summary(spark, small):
    per_message = batch.message_summary(spark, small)
    merged = op.summary.summarize(per_message, SUMMARY_KEY).select(*SUMMARY_KEY, "total_price_spent", "total_quantity_bought")
    direct = batch.transaction_summary(spark, small).select(*SUMMARY_KEY, "total_price_spent", "total_quantity_bought")
    assert merged.exceptAll(direct).count() == 0 and direct.exceptAll(merged).count() == 0


def test_within_row_measures_equal_explode_and_group(spark, small):
    flat = op.line_totals(op.flatten_transactions(op.valid_messages(batch.topic_messages(spark, small))))
    exploded = flat.groupBy("partition", "offset").agg(
        F.sum("total_item_price").alias("t"), F.sum("quantity").alias("q")
    )
    within = batch.message_summary(spark, small).select(
        "partition", "offset", F.col("total_price_spent").alias("t"), F.col("total_quantity_bought").alias("q")
    )
    assert exploded.exceptAll(within).count() == 0 and within.exceptAll(exploded).count() == 0


def _spark_summary(rows, key_cols):
    out = {}
    for r in rows:
        d = r.asDict()
        if d.get("transaction_date") is not None:
            d["transaction_date"] = d["transaction_date"].replace(tzinfo=datetime.timezone.utc)
        out[tuple(d[c] for c in key_cols)] = measures(r)
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_transaction_summary_matches_brute_force(spark, data_dir, tables):
    d = os.path.join(data_dir, tables)
    recs = brute.distinct_records(pq.read_table(f"{d}/txn_topic.parquet").to_pylist())
    expected = brute.summaries(recs, brute.header)
    got = _spark_summary(batch.transaction_summary(spark, d).collect(), SUMMARY_KEY)
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_account_summary_matches_brute_force(spark, data_dir, tables):
    d = os.path.join(data_dir, tables)
    recs = brute.distinct_records(pq.read_table(f"{d}/txn_topic.parquet").to_pylist())
    expected = brute.summaries(recs, lambda m: (m["account_number"],))
    got = _spark_summary(batch.account_summary(spark, d).collect(), ["account_number"])
    assert got == expected


def test_summary_does_not_depend_on_partitioning(spark, small):
    a = batch.transaction_summary(spark, small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = batch.transaction_summary(spark, small)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
