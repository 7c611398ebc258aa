"""Double payments, unusual payments and merchant profiles against plain Python."""

import os
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.test_history import TABLES, accepted, payment, topic, utc
from txnflow import operators as op
from txnflow.plans import batch


def similar_earlier(payments, days=3, tolerance=Decimal("0.01")):
    """(id, earlier id) by comparing all pairs; a payment is (position, id, texts, amount), with the time first in the position."""
    out = set()
    for at, key, texts, amount in payments:
        before = [
            (b_at, b_key) for b_at, b_key, b_texts, b_amount in payments
            if b_at < at and b_texts == texts and at[0] - b_at[0] <= days * 86400 and abs(amount - b_amount) <= tolerance * max(abs(amount), abs(b_amount))
        ]
        if before:
            out.add((key, max(before)[1]))
    return out


@TABLES
def test_double_payments_match_all_pairs(spark, data_dir, tables):
    folder, groups = os.path.join(data_dir, tables), defaultdict(list)
    for key, rows in accepted(folder).items():
        r, m = rows[0]
        texts = (m["account_number"], m["merchant_name"], m["currency"])
        if None not in (*texts, m["amount"]):
            groups[texts].append(((utc(r["timestamp"]), r["partition"], r["offset"]), key, texts, m["amount"]))
    want = set().union(*map(similar_earlier, groups.values()))
    got = batch.possible_double_payments(spark, folder).collect()
    assert {(r.transaction_id, r.earlier_transaction_id) for r in got} == want and len(got) == len(want)


def test_double_payments_at_the_limits(spark):
    amounts = [0, 0, 100, 101, 101.01, 101.02, -100, -99, -98.99, 0.01, 0.02, 1e9, 1.01e9, 99.99]
    steps = [0, 1, 86400, 3 * 86400, 3 * 86400 + 1]
    made = [(a, (k * 7 + j) * 1000 + s) for k, a in enumerate(amounts) for j, s in enumerate(steps)]
    made += [(50, s) for s in (0, 3 * 86400, 6 * 86400 + 1)]
    rows = [(s, k, payment(k, account_number=1, merchant_name="m", currency="EUR", amount=a)) for k, (a, s) in enumerate(made)]
    payments = [((s, 0, k), m["transaction_id"], "", Decimal(str(m["amount"]))) for s, k, m in rows]
    got = op.possible_double_payments(op.parse_records(topic(spark, rows))).collect()
    assert {(r.transaction_id, r.earlier_transaction_id) for r in got} == similar_earlier(payments) and len(got) > 20


@pytest.mark.parametrize("tables,factor,least", [("sf0.001", 10, 20), ("sf0.001", 2, 3), ("odd", 2, 2)])
def test_unusual_payments_match_plain_python(spark, data_dir, tables, factor, least):
    folder, groups = os.path.join(data_dir, tables), defaultdict(list)
    for key, rows in accepted(folder).items():
        m = rows[-1][1]
        if None not in (m["account_number"], m["currency"], m["amount"]):
            groups[m["account_number"], m["currency"]].append((key, m["amount"]))
    want = set()
    for paid in groups.values():
        middle = median(a for _, a in paid)
        if len(paid) >= least and middle > 0:
            want |= {(key, a, len(paid), float(middle)) for key, a in paid if a > factor * middle}
    got = op.unusual_payments(batch.archived_records(spark, folder), factor, least).collect()
    assert {(r.transaction_id, r.amount, r.payments, r.median_amount) for r in got} == want and len(got) == len(want)


@TABLES
def test_profiles_keep_their_bounds(spark, data_dir, tables):
    folder, groups = os.path.join(data_dir, tables), defaultdict(list)
    for r in batch.dedup_transactions(spark, folder).where("transaction_date is not null").collect():
        groups[r.merchant_name, r.currency, r.transaction_date.date().replace(day=1)].append(r)
    got = {(r.merchant_name, r.currency, r.period_start): r for r in batch.merchant_profile(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        check(got[key], [r.account_number for r in rows], [float(r.amount) for r in rows if r.amount is not None])


def check(profile, accounts, amounts):
    n = len(set(accounts) - {None})
    assert profile.transactions == len(accounts) and abs(profile.accounts - n) <= max(1, 0.05 * n)
    for q, value in ((0.5, profile.median_amount), (0.95, profile.p95_amount)):
        if amounts:
            assert value in amounts
            assert sum(a < value for a in amounts) <= (q + 0.02) * len(amounts) and sum(a <= value for a in amounts) >= (q - 0.02) * len(amounts)


def test_profiles_of_a_large_merchant_merge_over_any_period(spark):
    rows = spark.range(60_000).select(
        F.lit("m").alias("merchant_name"), F.lit(None).cast("string").alias("currency"), (F.col("id") * 7919 % 9000).cast("string").alias("account_number"),
        F.timestamp_seconds(F.col("id") % 50 * 86400).alias("transaction_date"), (F.col("id") * F.col("id") % 10_007).cast("decimal(18,2)").alias("amount"),
    )
    [whole] = op.merged_profiles(op.daily_profiles(rows), F.lit("1970-01-01").cast("date")).collect()
    made = rows.collect()
    check(whole, [r.account_number for r in made], [float(r.amount) for r in made])
