import json
from decimal import Decimal

from pyspark.sql import functions as F

from txnflow import operators as op
from txnflow.plans import batch
from txnflow.schema import MESSAGE_FIELDS
from txnflow.sources.topic import RECORD_COLUMNS


def test_nest_orders_items_and_drops_strays(spark):
    headers = spark.createDataFrame(
        [("ABC", 12, None, None, Decimal("1.00")), ("def", None, None, None, None)],
        "transaction_id string, account_number bigint, shipping_address string, shipping_method string, shipping_cost decimal(12,2)",
    ).select(
        "*",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("account_holder", "string"), ("transaction_type", "string"), ("amount", "decimal(12,2)"),
            ("currency", "string"), ("transaction_date", "date"), ("merchant_name", "string"),
            ("merchant_category", "string"), ("location", "string"), ("balance_after_transaction", "decimal(12,2)"),
            ("estimated_delivery", "date"), ("tracking_number", "string"), ("customer_feedback", "boolean"),
            ("discount_applied", "boolean"), ("created_at", "timestamp")]],
    )
    items = spark.createDataFrame(
        [
            ("i2", "abc", 2, "b", 1, Decimal("2.00")),
            ("i1", "abc", 1, "a", 1, Decimal("1.00")),
            ("i1", "abc", 1, "a", 1, Decimal("1.00")),
            ("i3", "zzz", 1, "stray", 1, Decimal("1.00")),
        ],
        "item_id string, transaction_id string, line_no int, product_name string, quantity int, unit_price decimal(12,2)",
    )
    got = {r.transaction_id: r for r in op.nest_transactions(headers, items).collect()}
    assert [i.item_id for i in got["ABC"].transaction_items] == ["i1", "i2"]
    assert got["ABC"].account_number == "12"
    assert got["ABC"].shipping_info.shipping_cost == Decimal("1.00")
    assert got["def"].transaction_items == [] and got["def"].shipping_info is None


def test_produced_messages_parse_back_to_nested_rows(spark, small):
    """Exact round trip: encode each pending transaction, parse it as a topic record."""
    nested = batch.nest_transactions(spark, small)
    produced = batch.produce_transaction_messages(spark, small)
    as_records = produced.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        "timestamp",
    ).select(*RECORD_COLUMNS)
    parsed = op.parse_messages(as_records).select(*MESSAGE_FIELDS)
    assert parsed.count() == nested.count()
    assert parsed.exceptAll(nested).count() == 0 and nested.exceptAll(parsed).count() == 0


def test_produced_values_are_json_with_numeric_account(spark, small):
    for r in batch.produce_transaction_messages(spark, small).limit(20).collect():
        body = json.loads(r.value)
        if r.key is not None:
            assert body["account_number"] == int(r.key)
