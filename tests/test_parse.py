from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import DROP, msg, records
from txnflow import operators as op


def parsed(spark, payloads):
    return op.parse_messages(records(spark, payloads)).orderBy("offset").collect()


def test_well_formed_message(spark):
    [r] = parsed(spark, [msg()])
    assert r.transaction_id == "abcdef01-0000-4000-8000-00000000000a"
    assert r.account_number == "42"  # a JSON number in a text field keeps its text
    assert r.amount == Decimal("100.50")
    assert r.transaction_items[0].product_name == "pen"
    assert r.transaction_items[1].unit_price == Decimal("10.25")
    assert r.shipping_info.address == "1 Main St\nTown"
    assert r.transaction_date == "2024-03-01"


def test_unparseable_payloads_give_no_row(spark):
    good = msg()
    bad = [
        None,
        b"",
        b'{"transaction_id": "x", "amount": 1',  # truncated
        b"ping",
        b"[" + b'{"transaction_id": "x"}' + b"]",  # an array, not an object
        b"null",
        b'"text"',
    ]
    rows = parsed(spark, [good, *bad])
    assert [r.offset for r in rows] == [0]


def test_wrong_types_null_only_that_field(spark):
    m = msg(amount="100.50", customer_feedback="true", discount_applied=1)
    m["transaction_items"][0]["quantity"] = "2"
    m["shipping_info"]["shipping_cost"] = "5.00"
    [r] = parsed(spark, [m])
    assert r.amount is None
    assert r.customer_feedback is None
    assert r.discount_applied is None
    assert r.transaction_items[0].quantity is None
    assert r.transaction_items[0].product_name == "pen"
    assert r.shipping_info.shipping_cost is None
    assert r.shipping_info.shipping_method == "Express"
    assert r.transaction_type == "deposit"


def test_names_are_case_sensitive_and_unknown_fields_ignored(spark):
    m = msg(currency=DROP)
    m["Currency"] = "USD"
    m["channel"] = "web"
    [r] = parsed(spark, [m])
    assert r.currency is None
    assert r.merchant_name == "Shop"


def test_money_rounds_half_up_and_keeps_sign(spark):
    payloads = [
        b'{"amount": 1234.565, "balance_after_transaction": -2.005}',
        b'{"amount": 0.125, "balance_after_transaction": 5234.1150}',
        b'{"amount": 1e30}',
    ]
    rows = parsed(spark, payloads)
    assert (rows[0].amount, rows[0].balance_after_transaction) == (Decimal("1234.57"), Decimal("-2.01"))
    assert (rows[1].amount, rows[1].balance_after_transaction) == (Decimal("0.13"), Decimal("5234.12"))
    assert rows[2].amount is None  # does not fit decimal(18,2)


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up payload with an invalid byte inside a name and inside a key.
    p = b'{"tr\xe4nsaction_id": "x", "merchant_name": "Caf\xc3\xa9 \xff", "transaction_type": "deposit"}'
    [r] = parsed(spark, [p])
    assert r.transaction_id is None
    assert r.merchant_name == "Café �"


def test_null_items_are_kept_in_order(spark):
    m = msg(transaction_items=[None, {"product_name": "a"}, None])
    [r] = parsed(spark, [m])
    assert r.transaction_items[0] is None
    assert r.transaction_items[1].product_name == "a"
    assert len(r.transaction_items) == 3


def test_coerce_types_strict_dates(spark):
    dates = ["2024-03-01", "2024-02-30", "2024/03/01", "01-03-2024", "2024-03-01 10:00", "", None, "2024-3-1"]
    df = op.coerce_types(op.parse_messages(records(spark, [msg(transaction_date=d) for d in dates])))
    got = [r.transaction_date for r in df.orderBy("offset").collect()]
    assert got[0] is not None and got[0].strftime("%Y-%m-%d %H:%M") == "2024-03-01 00:00"
    assert got[1:] == [None] * 7


def test_coerce_types_is_utc_midnight_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = op.coerce_types(op.parse_messages(records(spark, [msg()])))
        [r] = df.select(F.unix_seconds("transaction_date").alias("s")).collect()
        assert r.s == 1709251200  # 2024-03-01T00:00:00Z
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fill_defaults_only_money(spark):
    m = msg(amount=None, balance_after_transaction=DROP)
    m["shipping_info"]["shipping_cost"] = None
    [r] = op.fill_defaults(op.parse_messages(records(spark, [m]))).collect()
    assert r.amount == Decimal("0.00")
    assert r.balance_after_transaction == Decimal("0.00")
    assert r.shipping_info.shipping_cost is None


def test_filter_valid_keeps_odd_case(spark):
    payloads = [msg(transaction_type="Deposit"), msg(transaction_type="withdrawal "), msg(transaction_type=None)]
    df = op.filter_valid(op.parse_messages(records(spark, payloads)))
    assert sorted(r.transaction_type for r in df.collect()) == ["Deposit", "withdrawal "]


def test_explode_and_line_totals(spark):
    m = msg()
    m["transaction_items"].append({"product_name": "x", "quantity": None, "unit_price": 3})
    m["transaction_items"].append(None)
    payloads = [m, msg(transaction_items=[]), msg(transaction_items=None)]
    items = op.explode_items(op.parse_messages(records(spark, payloads)))
    rows = op.line_totals(items).orderBy("offset", "item_pos").collect()
    assert [(r.offset, r.item_pos) for r in rows] == [(0, 0), (0, 1), (0, 2), (0, 3)]
    assert [r.total_item_price for r in rows] == [Decimal("3.00"), Decimal("10.25"), None, None]


def test_flatten_renames_address_and_nulls_missing_block(spark):
    df = op.flatten_transactions(op.parse_messages(records(spark, [msg(), msg(shipping_info=None)])))
    rows = df.orderBy("offset", "item_pos").collect()
    assert rows[0].shipping_address == "1 Main St\nTown"
    assert rows[-1].shipping_address is None and rows[-1].tracking_number is None
    assert len(df.columns) == 25


def test_payload_is_parsed_once(spark):
    df = op.transaction_summary(op.parse_messages(records(spark, [msg()])))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_scan_reads_only_needed_columns(spark, small):
    from txnflow.plans import batch

    plan = batch.transaction_summary(spark, small)._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "value:binary" in read_schema
    assert "topic" not in read_schema and "timestampType" not in read_schema
