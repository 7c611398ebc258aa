"""Data-quality reports against plain-Python versions over the small table sets."""

import collections
import datetime
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import brute
from txnflow.plans import batch
from txnflow.schema import ITEM_FIELDS, MESSAGE_FIELDS, SHIPPING_FIELDS


def _utc(ts):
    return ts.astimezone(datetime.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def expected_reports(recs):
    lost, unknown, red, lag = collections.Counter(), collections.Counter(), {}, collections.Counter()
    for (p, o), r in recs.items():
        m = brute.parse(r["value"])
        if m is None:
            continue
        raw = json.loads(r["value"].decode("utf-8", "replace"), parse_float=Decimal)
        for k in set(raw):
            if k not in MESSAGE_FIELDS:
                unknown[k] += 1
        for k in MESSAGE_FIELDS:
            if raw.get(k) is not None and m[k] is None:
                lost[k] += 1
        items = raw.get("transaction_items")
        if isinstance(items, list):
            for i, e in enumerate(items):
                if isinstance(e, dict):
                    t = m["transaction_items"][i] if m["transaction_items"] is not None else None
                    for f in ITEM_FIELDS:
                        if e.get(f) is not None and (t is None or t.get(f) is None):
                            lost["transaction_items." + f] += 1
        s = raw.get("shipping_info")
        if isinstance(s, dict):
            for f in SHIPPING_FIELDS:
                if s.get(f) is not None and (m["shipping_info"] is None or m["shipping_info"].get(f) is None):
                    lost["shipping_info." + f] += 1
        if m["transaction_id"] is not None:
            g = red.setdefault(m["transaction_id"].lower(), [0, set(), None, None])
            ts = _utc(r["timestamp"])
            g[0] += 1
            g[1].add(repr(m))
            g[2] = ts if g[2] is None or ts < g[2] else g[2]
            g[3] = ts if g[3] is None or ts > g[3] else g[3]
        dt = brute.date_ts(m["transaction_date"])
        lag[None if dt is None else (r["timestamp"].astimezone(datetime.timezone.utc).date() - dt.date()).days] += 1
    redeliveries = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in red.items() if v[0] >= 2}
    return lost, dict(unknown), redeliveries, dict(lag)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reports_match_plain_python(spark, data_dir, tables):
    d = os.path.join(data_dir, tables)
    recs = brute.distinct_records(pq.read_table(os.path.join(d, "txn_topic.parquet")).to_pylist())
    lost, unknown, redeliveries, lag = expected_reports(recs)
    got_lost = {r.field: r.lost for r in batch.parse_loss_report(spark, d).collect()}
    assert got_lost == {k: lost.get(k, 0) for k in got_lost} and len(got_lost) == 24
    assert {r.field: r.records for r in batch.unknown_field_report(spark, d).collect()} == unknown
    got_red = {
        r.transaction_id: (r.copies, r.versions, _utc(r.first_seen), _utc(r.last_seen))
        for r in batch.redelivery_report(spark, d).collect()
    }
    assert got_red == redeliveries
    assert {r.lag_days: r.records for r in batch.lateness_profile(spark, d).collect()} == lag
