"""Versions, balance chains, product pairs and corrected totals against plain Python over the small table sets."""

import itertools
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from txnflow import operators as op
from txnflow.functions.columns import UUID_PATTERN
from txnflow.operators.ordered import with_previous
from txnflow.plans import batch, streams
from txnflow.schema import TOPIC_RECORD_TYPE
from txnflow.streaming.corrections import category_changes

TABLES = pytest.mark.parametrize("tables", ["sf0.001", "odd"])


def accepted(folder):
    """Per lower-case id, its accepted messages in record order, each with its record."""
    import re

    by_id = defaultdict(list)
    for r in brute.distinct_records(pq.read_table(os.path.join(folder, "txn_topic.parquet")).to_pylist()).values():
        m = brute.parse(r["value"])
        if brute.valid(m) and re.match(UUID_PATTERN.replace(r"\z", r"\Z"), m["transaction_id"] or ""):
            by_id[m["transaction_id"].lower()].append((r, m))
    for rows in by_id.values():
        rows.sort(key=lambda x: (x[0]["timestamp"], x[0]["partition"], x[0]["offset"]))
    return by_id


def utc(ts):
    return ts and ts.timestamp()


@TABLES
def test_history_matches_plain_python(spark, data_dir, tables):
    folder, want = os.path.join(data_dir, tables), set()
    for key, rows in accepted(folder).items():
        versions = [list(g) for _, g in itertools.groupby(rows, key=lambda x: repr(x[1] | {"transaction_id": None}))]
        for k, group in enumerate(versions):
            r, m = group[0]
            names = ",".join(i["product_name"] for i in m["transaction_items"] if i and i["product_name"] is not None)
            end = versions[k + 1][0][0]["timestamp"] if k + 1 < len(versions) else None
            want.add((key, k + 1, utc(r["timestamp"]), utc(end), len(group), *brute.header(m)[1:6], names))
    got = batch.transaction_history(spark, folder)
    rows = [(r.transaction_id, r.version, utc(r.valid_from), utc(r.valid_to), r.records, r.account_number, r.account_holder, r.transaction_type, r.amount, r.currency, r.products_list) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def topic(spark, rows):
    """Records (second, offset, message) of made-up payments."""
    return spark.createDataFrame([(0, o, json.dumps(m).encode(), s) for s, o, m in rows], "partition int, offset long, value binary, s long").withColumn("timestamp", F.timestamp_seconds("s"))


def payment(number, **fields):
    return {"transaction_id": f"00000000-0000-4000-8000-{number:012}", "transaction_type": "deposit", "transaction_items": [{"product_name": "a"}]} | fields


def test_a_return_to_earlier_content_is_a_version(spark):
    a, b = payment(1, amount=1), payment(1, amount=2)
    upper = {**a, "transaction_id": a["transaction_id"].upper()}
    rows = [(1, 0, a), (1, 1, upper), (1, 1, upper), (5, 2, b), (5, 3, a), (9, 4, payment(1, amount=1, transaction_items=[None]))]
    got = op.transaction_history(op.parse_records(topic(spark, rows))).orderBy("version").collect()
    assert [(r.version, utc(r.valid_from), utc(r.valid_to), r.records, r.amount) for r in got] == [
        (1, 1, 5, 2, 1), (2, 5, 5, 1, 2), (3, 5, 9, 1, 1), (4, 9, None, 1, 1)
    ]


def test_history_sorts_once(spark, small):
    plan = batch.transaction_history(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


@TABLES
def test_balance_breaks_match_plain_python(spark, data_dir, tables):
    folder, chains, want = os.path.join(data_dir, tables), defaultdict(list), set()
    for key, rows in accepted(folder).items():
        r, m = rows[0]
        if None not in (m["account_number"], m["amount"], m["balance_after_transaction"]):
            chains[m["account_number"]].append((r["timestamp"], r["partition"], r["offset"], key, m))
    for chain in chains.values():
        chain.sort(key=lambda x: x[:3])
        for before, (_, _, _, key, m) in zip(chain, chain[1:]):
            change = m["balance_after_transaction"] - before[4]["balance_after_transaction"]
            fits = {"deposit": [m["amount"]], "withdrawal": [-m["amount"]]}.get(m["transaction_type"].strip(" ").lower(), [m["amount"], -m["amount"]])
            if change not in fits:
                want.add((key, before[3], before[4]["balance_after_transaction"]))
    got = [(r.transaction_id, r.previous_transaction_id, r.previous_balance) for r in batch.balance_breaks(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_a_balance_that_follows_is_no_break(spark):
    steps = [("deposit", 10, 110), ("Withdrawal ", 20, 90), ("transfer", 5, 95), ("transfer", 5, 90), ("deposit", 10, 80)]
    rows = [(k, k, payment(k, account_number=7, transaction_type=t, amount=a, balance_after_transaction=b)) for k, (t, a, b) in enumerate(steps)]
    assert [r.offset for r in op.balance_breaks(op.parse_records(topic(spark, rows))).collect()] == [4]


def test_a_large_group_is_scanned_in_ranges(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 > 0, 0).otherwise(F.col("id")).alias("key"), (F.col("id") * 7 % 20_000).alias("at"))
    groups, want = defaultdict(list), set()
    for r in rows.collect():
        groups[r.key].append(r.at)
    for key, ats in groups.items():
        ats.sort()
        want |= set(zip([key] * len(ats), ats, [None, *ats]))
    # Otherwise Spark joins ranges as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scanned = with_previous(rows.repartition(6), "key", ["at"], ["at"])
        got = {(r.key, r.at, r._previous and r._previous.at) for r in scanned.collect()}
        spread = rows.repartitionByRange("key", "at").where("key = 0").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == want and spread > 4


@TABLES
def test_product_pairs_match_plain_python(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    baskets = [{i["product_name"] for _, m in rows for i in m["transaction_items"] if i} - {None} for rows in accepted(folder).values()]
    baskets = [b for b in baskets if b]
    single = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    n = len(baskets)
    want = {(a, b, c, single[a], single[b], round(c * n / (single[a] * single[b]), 9)) for (a, b), c in pairs.items() if 1000 * c >= n}
    got = batch.products_bought_together(spark, folder).collect()
    assert {(*r[:5], round(r.lift, 9)) for r in got} == want and len(got) == len(want)


def test_support_is_exact(spark):
    rows = [(k, k, payment(k, transaction_items=[{"product_name": p} for p in ("a", "b", None, "a")[: 4 if k < 3 else 1]])) for k in range(10)]
    parsed = op.parse_records(topic(spark, rows))
    assert op.products_bought_together(parsed, Decimal("0.3")).count() == 1
    assert op.products_bought_together(parsed, Decimal("0.30001")).count() == 0


@pytest.mark.parametrize("tables,records_per_batch", [("sf0.001", 60), ("sf0.001", None), ("odd", 1500)])
def test_corrected_totals_match_the_newest_versions(spark, data_dir, tables, records_per_batch):
    folder, want = os.path.join(data_dir, tables), defaultdict(lambda: [Decimal(0), 0])
    for rows in accepted(folder).values():
        m = rows[-1][1]
        total = want[m["merchant_category"], m["currency"]]
        total[0] += m["amount"] or 0
        total[1] += 1
    got = streams.stream_corrected_totals(spark, folder, records_per_batch).collect()
    assert {(r.merchant_category, r.currency): [r.total_amount, r.transaction_count] for r in got} == dict(want)


def test_corrected_totals_call_no_python_per_transaction(spark, small):
    records = spark.readStream.schema(TOPIC_RECORD_TYPE).parquet(f"{small}/txn_topic.parquet")
    plan = category_changes(records)._jdf.queryExecution().analyzed().toString().lower()
    assert "python" not in plan and "pandas" not in plan
