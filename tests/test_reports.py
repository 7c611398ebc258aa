import datetime
import os

import pyarrow.parquet as pq

from tests import brute
from tests.helpers import T0, msg, records
from txnflow import operators as op
from txnflow.plans import batch

UID = "abcdef01-0000-4000-8000-00000000000a"


def test_validate_reasons_in_order(spark):
    payloads = [
        b"{truncated",
        msg(transaction_items=[], transaction_type=None),
        msg(transaction_type=None, transaction_id=None),
        msg(transaction_id="abc"),
        msg(transaction_id=UID.upper()),
        msg(),
    ]
    got = {r.offset: (r.reason, r.value) for r in op.validate_messages(op.parse_records(records(spark, payloads))).collect()}
    assert {k: v[0] for k, v in got.items()} == {0: "unparseable", 1: "no_items", 2: "no_type", 3: "bad_id"}
    assert got[0][1] == "{truncated"


def test_validate_matches_brute_force(spark, small):
    recs = brute.distinct_records(pq.read_table(os.path.join(small, "txn_topic.parquet")).to_pylist())
    import re

    uuid = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
    expected = {}
    for k, r in recs.items():
        m = brute.parse(r["value"])
        if m is None:
            expected[k] = "unparseable"
        elif not m["transaction_items"]:
            expected[k] = "no_items"
        elif m["transaction_type"] is None:
            expected[k] = "no_type"
        elif m["transaction_id"] is None or not uuid.fullmatch(m["transaction_id"]):
            expected[k] = "bad_id"
    got = {(r.partition, r.offset): r.reason for r in batch.validate_messages(spark, small).collect()}
    assert got == expected


def test_unknown_fields_counted_once_per_record(spark):
    m = msg()
    m["Currency"] = "USD"
    m["channel"] = "web"
    payloads = [m, b'{"channel": 1, "channel": 2}', msg(), b"[1]"]
    got = {r.field: r.records for r in op.unknown_field_report(op.parse_records(records(spark, payloads))).collect()}
    assert got == {"Currency": 1, "channel": 2}


def test_parse_loss_counts_typed_nulls(spark):
    m = msg(amount="100.50", account_number=7, customer_feedback=None)
    m["transaction_items"][0]["quantity"] = "2"
    m["transaction_items"].append(None)
    m["shipping_info"]["shipping_cost"] = "5"
    m2 = msg(transaction_items={"not": "a list"}, shipping_info="nowhere")
    got = {r.field: r.lost for r in op.parse_loss_report(op.parse_records(records(spark, [m, m2]))).collect()}
    assert len(got) == 24
    assert got["amount"] == 1
    assert got["account_number"] == 0  # a number in a text field is kept
    assert got["customer_feedback"] == 0  # JSON null is not a loss
    assert got["transaction_items.quantity"] == 1
    assert got["transaction_items"] == 1
    assert got["shipping_info"] == 1
    assert got["shipping_info.shipping_cost"] == 1
    assert sum(got.values()) == 5


def test_redelivery_report(spark):
    later = T0 + datetime.timedelta(minutes=5)
    payloads = [msg(), msg(), msg(transaction_id=UID.upper()), msg(transaction_id="ffffffff-0000-4000-8000-000000000002")]
    [r] = op.redelivery_report(op.parse_messages(records(spark, payloads, times=[T0, later, later, T0]))).collect()
    assert (r.transaction_id, r.copies, r.versions) == (UID, 3, 2)
    assert r.first_seen.replace(tzinfo=datetime.timezone.utc) == T0


def test_lateness_profile(spark):
    payloads = [msg(transaction_date="2024-03-01"), msg(transaction_date="2024-03-04"), msg(transaction_date="bad")]
    got = {r.lag_days: r.records for r in op.lateness_profile(op.parse_messages(records(spark, payloads))).collect()}
    assert got == {1: 1, -2: 1, None: 1}


def test_offset_gaps_count_copies_once(spark):
    df = records(spark, [msg()] * 3, partition=0, start=10).unionByName(records(spark, [msg()], partition=0, start=20))
    df = df.unionByName(records(spark, [msg()], partition=0, start=10))
    [r] = op.offset_gap_report(df).collect()
    assert (r.records, r.min_offset, r.max_offset, r.missing) == (4, 10, 20, 7)


def _brute_reasons(recs):
    import re

    uuid = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
    out = {}
    for k, r in recs.items():
        m = brute.parse(r["value"])
        if m is None:
            out[k] = "unparseable"
        elif not m["transaction_items"]:
            out[k] = "no_items"
        elif m["transaction_type"] is None:
            out[k] = "no_type"
        elif m["transaction_id"] is None or not uuid.fullmatch(m["transaction_id"]):
            out[k] = "bad_id"
    return out


def test_quarantine_summary_matches_brute_force(spark, small):
    from collections import Counter

    recs = brute.distinct_records(pq.read_table(os.path.join(small, "txn_topic.parquet")).to_pylist())
    reasons = _brute_reasons(recs)
    expected = Counter(
        (reason, recs[k]["timestamp"].astimezone(datetime.timezone.utc).date()) for k, reason in reasons.items()
    )
    got = {(r.reason, r.day): r.records for r in batch.quarantine_summary(spark, small).collect()}
    assert got == dict(expected)


def test_end_of_day_balance_matches_brute_force(spark, data_dir):
    for tables in ("sf0.001", "odd"):
        d = os.path.join(data_dir, tables)
        recs = brute.distinct_records(pq.read_table(os.path.join(d, "txn_topic.parquet")).to_pylist())
        best = {}
        for (p, o), r in recs.items():
            m = brute.parse(r["value"])
            if not brute.valid(m):
                continue
            day = brute.date_ts(m["transaction_date"])
            if day is None:
                continue
            key = (m["account_number"], day.date())
            order = (r["timestamp"], p, o)
            n, prev = best.get(key, (0, None))
            if prev is None or order > prev[0]:
                prev = (order, m["balance_after_transaction"])
            best[key] = (n + 1, prev)
        expected = {k: (v[1][1], v[0]) for k, v in best.items()}
        got = {
            (r.account_number, r.day): (r.balance_after_transaction, r.transactions)
            for r in batch.end_of_day_balance(spark, d).collect()
        }
        assert got == expected, tables
