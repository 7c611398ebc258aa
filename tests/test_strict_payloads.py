"""Only one whole JSON object is a message, and odd values of one message harm no other."""

import json

from txnflow import operators as op
from txnflow.plans.streams import CSV_OPTIONS, read_summary_csv
from txnflow.schema import SUMMARY_TYPE

HEADER = {"transaction_id": "00000000-0000-4000-8000-000000000001", "transaction_type": "deposit"}


def records(spark, payloads):
    rows = [(0, k, p.encode()) for k, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary").selectExpr("*", "timestamp'2026-10-01' AS timestamp")


def message(*items):
    return json.dumps(HEADER | {"transaction_items": list(items)})


def test_only_one_json_object_is_a_message(spark):
    good = message({"product_name": "a"})
    payloads = [good, good + " \n", good + " trailing", good + good, good + "]", good + " ]}", good + "}", good + ',"check":{}', good[:-1], good[:-3], '"x":' + good, good + ',"message":' + good, '{"amount": NaN}', "[" + good + "]", "5"]
    assert {r.offset for r in op.parse_messages(records(spark, payloads)).collect()} == {0, 1}


def test_amounts_beyond_the_money_type_count_as_lost(spark):
    # Made-up payloads with amounts that no account holds.
    payloads = [json.dumps(HEADER | {"amount": 1e30, "transaction_items": [{"unit_price": -1e17}, {"unit_price": 1}], "shipping_info": {"shipping_cost": 1e17}})]
    lost = {r.field: r.lost for r in op.parse_loss_report(op.parse_records(records(spark, payloads))).collect() if r.lost}
    assert lost == {"amount": 1, "transaction_items.unit_price": 1, "shipping_info.shipping_cost": 1}


def test_a_payload_is_parsed_and_checked_once(spark):
    plan = op.transaction_summary(op.parse_messages(records(spark, ["{}"])))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and "json_array_length" not in plan and "json_object_keys" not in plan


def test_flat_columns_follow_the_message(spark):
    flat = op.flatten_transactions(op.parse_messages(records(spark, [message({"product_name": "a"})])))
    assert flat.columns[13:20] == ["balance_after_transaction", "item_id", "product_name", "quantity", "unit_price", "shipping_address", "shipping_method"]


def test_empty_names_are_kept_when_messages_merge(spark):
    payloads = [message({"product_name": ""}), message({"product_name": "a"}), message({"product_name": None})]
    assert op.transaction_summary(op.parse_messages(records(spark, payloads))).first().products_list == ",a"
    assert op.message_summary(op.parse_messages(records(spark, payloads[2:]))).first().products_list == ""


def test_line_breaks_survive_csv(spark, scratch):
    names = ["a\rb", "a\r\nb", "a\nb", 'a"b', "", None]
    row = {f.name: None for f in SUMMARY_TYPE.fields}
    rows = [tuple((row | {"merchant_name": n, "location": "x"}).values()) for n in names]
    spark.createDataFrame(rows, SUMMARY_TYPE).write.options(**CSV_OPTIONS).csv(scratch)
    assert {r.merchant_name for r in read_summary_csv(spark, scratch).collect()} == set(names)
